"""Streaming monitors for the sync log written by mirror runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statmirror.functions.numbers import floor_to_multiple
from statmirror.functions.times import MICROS_PER_MINUTE, epoch_micros
from statmirror.functions.urls import url_host
from statmirror.operators.relational import project, union_by_name, top_per_group
from statmirror.operators.sync_log import is_outcome
from statmirror.streaming.keyed_table import KeyedTable
from statmirror.streaming.notifications import QUEUE_TIMEOUT_MINUTES, is_creation
from statmirror.streaming.runner import StreamRun, cached, deduplicate_stream

_COPY_COLUMNS = ["entry_id", "target_key", "logged_at"]


def monitor_host_failures(
    log: DataFrame, run: StreamRun, window: str = "5 minutes"
) -> DataFrame:
    """Track entries, failures and failure rate per host and window, including all late data."""
    entries = log.select(
        "entry_id", url_host(F.col("url")).alias("host"), "outcome", "logged_at"
    )
    counts = (
        deduplicate_stream(entries, ["entry_id"])
        .groupBy("host", F.window("logged_at", window))
        .agg(
            F.count("*").alias("entries"),
            F.count_if(is_outcome("failed")).alias("failed"),
        )
        .select(
            "host",
            F.col("window.start").alias("window_start"),
            "entries",
            "failed",
            (F.col("failed") / F.col("entries")).alias("failure_share"),
        )
    )
    keys = ["host", "window_start"]
    table = KeyedTable(log.sparkSession, run.path("windows"), counts.schema, keys)
    run.for_each_batch(counts, table.upsert)
    return table.read()


def confirm_copies(log: DataFrame, events: DataFrame, run: StreamRun) -> DataFrame:
    """Return each logged copy with its confirmation status and first notification delivery time.

    A copy is confirmed by a creation event for its key within the queue timeout of ``logged_at``.
    A stream-stream outer join requires a watermark and would drop late rows, so both sides are
    stored in tables and each micro-batch recomputes the matches for its affected keys.
    """
    spark = log.sparkSession
    copies = log.filter(is_outcome("copied")).select(*_COPY_COLUMNS)
    notifications = project(
        events.filter(is_creation() & F.col("object_key").isNotNull()),
        "event_time",
        target_key="object_key",
        first_delivered_at="delivered_at",
    )
    combined = union_by_name(copies, notifications)
    event_keys = ["target_key", "event_time"]
    order_by = [F.asc("first_delivered_at")]
    events_table = KeyedTable(
        spark, run.path("notices"), notifications.schema, event_keys, order_by
    )
    copy_keys = ["target_key", "entry_id"]
    copies_table = KeyedTable(
        spark, run.path("copies"), combined.drop("event_time").schema, copy_keys
    )

    def process_batch(batch: DataFrame) -> None:
        is_copy = F.isnotnull("entry_id")
        affected_keys = batch.select("target_key")
        with cached(batch):
            events_table.upsert(
                top_per_group(batch.filter(~is_copy), event_keys, order_by)
            )
            affected_copies = (
                union_by_name(batch.filter(is_copy), copies_table.read(affected_keys))
                .select(*_COPY_COLUMNS)
                .distinct()
            )
            copies_table.upsert(
                add_first_delivery_time(
                    affected_copies, events_table.read(affected_keys)
                )
            )

    run.for_each_batch(combined, process_batch)
    is_confirmed = F.isnotnull("first_delivered_at").alias("confirmed")
    return copies_table.read().select(
        *_COPY_COLUMNS, is_confirmed, "first_delivered_at"
    )


def add_first_delivery_time(
    copies: DataFrame,
    notifications: DataFrame,
    tolerance_minutes: int = QUEUE_TIMEOUT_MINUTES,
) -> DataFrame:
    """Add the earliest ``first_delivered_at`` among each copy's matching notifications.

    A notification matches if it has the same key and its ``event_time`` is within
    ``tolerance_minutes`` of the copy's ``logged_at``.

    A range join would pair every copy of a hot key with every notification for that key. Instead,
    time is bucketed into slots as wide as a copy's range, so each range spans the end of one slot
    and the start of the next. A running minimum from each end of every slot covers both parts.
    Only distinct timestamps are used, so slot size is bounded by the timestamp resolution.
    """
    tolerance_micros = tolerance_minutes * MICROS_PER_MINUTE
    direction = F.col("direction")
    time_micros = F.coalesce(
        epoch_micros(F.col("event_time")),
        epoch_micros(F.col("logged_at")) + direction * tolerance_micros,
    )
    # Notifications have a null logged_at and sort first on ties, making the range bounds inclusive.
    running_window = (
        Window.partitionBy(
            "target_key",
            "direction",
            floor_to_multiple(time_micros, 2 * tolerance_micros),
        )
        .orderBy(time_micros * direction, "logged_at")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    join_keys = ["target_key", "logged_at"]
    first_deliveries = (
        union_by_name(copies.select(*join_keys).distinct(), notifications)
        .withColumn("direction", F.explode(F.lit([-1, 1]).cast("array<bigint>")))
        .withColumn(
            "first_delivered_at", F.min("first_delivered_at").over(running_window)
        )
        .filter(F.col("logged_at").isNotNull())
        .groupBy(*join_keys)
        .agg(F.min("first_delivered_at").alias("first_delivered_at"))
    )
    return copies.join(first_deliveries, join_keys)
