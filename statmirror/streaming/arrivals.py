"""Streaming jobs triggered by object store notifications for population documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statmirror.functions.times import MICROS_PER_MINUTE, epoch_micros, time_bucket
from statmirror.scratch import releasing_scratch
from statmirror.streaming.keyed_table import KeyedTable
from statmirror.streaming.notifications import QUEUE_TIMEOUT_MINUTES, is_creation
from statmirror.streaming.runner import StreamRun

WATCHED_PREFIX = "data/population/"

_BURST_SCHEMA = (
    "object_key string, slot bigint, first_event_time timestamp_ntz, "
    "last_event_time timestamp_ntz, landings bigint, deliveries bigint"
)


def filter_watched_arrivals(
    events: DataFrame, prefix: str = WATCHED_PREFIX
) -> DataFrame:
    """Return object-created events under ``prefix``, filling null message IDs with ``Unknown``."""
    return events.filter(is_creation() & F.col("object_key").startswith(prefix)).select(
        F.coalesce("message_id", F.lit("Unknown")).alias("message_id"),
        "event_name",
        "object_key",
        "event_time",
        "delivered_at",
    )


def record_arrivals(arrivals: DataFrame, run: StreamRun) -> DataFrame:
    """Append every arrival to a table exactly once, and return that table."""
    table_path = run.path("arrivals")
    run.write(
        arrivals.sparkSession,
        arrivals.writeStream.format("parquet").option("path", table_path),
    )
    return arrivals.sparkSession.read.schema(arrivals.schema).parquet(table_path)


def refresh_on_arrival(
    arrivals: DataFrame, refresh: Callable[[], object], run: StreamRun
) -> DataFrame:
    """Call ``refresh`` once per non-empty micro-batch and return the message IDs processed so far.

    A batch is marked as processed only after its refresh succeeds. Scratch tables are deleted
    after each refresh so that they do not accumulate in a long-running stream.
    """
    processed_table = KeyedTable(
        arrivals.sparkSession, run.path("handled"), "message_id string", ["message_id"]
    )

    def process_batch(batch: DataFrame) -> None:
        if not batch.isEmpty():
            with releasing_scratch(arrivals.sparkSession):
                refresh()
            processed_table.upsert(batch.distinct())

    run.for_each_batch(arrivals.select("message_id"), process_batch)
    return processed_table.read()


def track_bursts(arrivals: DataFrame, run: StreamRun) -> DataFrame:
    """Sessionize each key's landings into bursts, using the queue timeout as the maximum gap.

    Spark's session windows require a watermark, which would drop a late event that merges two
    bursts. Instead, the stream counts deliveries per landing, and each micro-batch recomputes
    the bursts for its affected keys.
    """
    spark = arrivals.sparkSession
    landing_keys = ["object_key", "event_time"]
    counts = arrivals.groupBy(*landing_keys).agg(F.count("*").alias("deliveries"))
    landings_table = KeyedTable(
        spark, run.path("landings"), counts.schema, landing_keys
    )
    bursts_table = KeyedTable(
        spark, run.path("bursts"), _BURST_SCHEMA, ["object_key", "slot"]
    )

    def update_bursts(batch: DataFrame) -> None:
        affected_keys = landings_table.upsert(batch).select("object_key")
        bursts_table.upsert(_bursts_by_slot(landings_table.read(affected_keys)))

    run.for_each_batch(counts, update_bursts)
    return bursts_table.read().filter(F.col("landings").isNotNull()).drop("slot")


def _bursts_by_slot(landings: DataFrame) -> DataFrame:
    """Return one row per key and time slot, with each burst's aggregates on its first slot.

    The slot width equals the timeout, so all landings in a slot belong to one burst and even a
    hot key has only ten rows per hour to sort. A burst's remaining slots have null aggregates,
    which overwrite stale results when bursts merge.
    """
    slots = landings.groupBy(
        "object_key",
        time_bucket(F.col("event_time"), QUEUE_TIMEOUT_MINUTES).alias("slot"),
    ).agg(
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        F.count("*").alias("landings"),
        F.sum("deliveries").alias("deliveries"),
    )
    key_window = Window.partitionBy("object_key").orderBy("slot")
    previous_end = F.lag("last_event_time").over(key_window)
    gap_micros = epoch_micros(F.col("first_event_time")) - epoch_micros(previous_end)
    is_burst_start = gap_micros.isNull() | (
        gap_micros > QUEUE_TIMEOUT_MINUTES * MICROS_PER_MINUTE
    )
    burst_window = Window.partitionBy("object_key", "burst")
    agg_funcs = {"last_event_time": F.max, "landings": F.sum, "deliveries": F.sum}
    burst_aggregates = {
        name: F.when(F.col("opens"), agg(name).over(burst_window))
        for name, agg in agg_funcs.items()
    }
    return (
        slots.withColumn("opens", is_burst_start)
        .withColumn("burst", F.count_if("opens").over(key_window))
        .withColumns(burst_aggregates)
    )
