"""Process object store notifications, which are delivered at least once and in any order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmirror.operators.relational import top_per_group
from statmirror.streaming.keyed_table import KeyedTable
from statmirror.streaming.runner import StreamRun, deduplicate_stream

# Visibility timeout: the queue redelivers any message that is not processed within this time.
QUEUE_TIMEOUT_MINUTES = 6


def is_creation() -> Column:
    """Return a predicate matching events for created or overwritten objects."""
    return F.col("event_name").startswith("ObjectCreated:")


def is_removal() -> Column:
    """Return a predicate matching events for deleted objects."""
    return F.col("event_name").startswith("ObjectRemoved:")


def count_redeliveries(events: DataFrame, run: StreamRun) -> DataFrame:
    """Return distinct delivery and message counts, and first and last delivery times, per change.

    Streaming aggregations do not support exact distinct counts. Instead, each event is exploded
    into a delivery row and a message row, which are deduplicated and then counted. This avoids
    keeping a set of values in state for each change.
    """
    change_keys = ["event_name", "object_key", "event_time"]
    # The row with a null delivery time represents the message itself.
    delivery_times = F.array("delivered_at", F.lit(None))
    exploded_events = events.filter(F.col("object_key").isNotNull()).select(
        *change_keys, "message_id", F.explode(delivery_times).alias("delivered_at")
    )
    counts = (
        deduplicate_stream(exploded_events)
        .groupBy(*change_keys)
        .agg(
            F.count("delivered_at").alias("deliveries"),
            F.count_if(F.isnull("delivered_at") & F.isnotnull("message_id")).alias(
                "messages"
            ),
            F.min("delivered_at").alias("first_delivered_at"),
            F.max("delivered_at").alias("last_delivered_at"),
        )
    )
    table = KeyedTable(
        events.sparkSession, run.path("changes"), counts.schema, change_keys
    )
    run.for_each_batch(counts, table.upsert)
    return table.read()


def maintain_inventory(events: DataFrame, run: StreamRun) -> DataFrame:
    """Maintain and return the object inventory based on each key's latest event.

    Removals take precedence on ties and are kept as tombstones, so a late creation event cannot
    restore a deleted key. The table resolves conflicting events, so the stream is stateless.
    """
    changes = events.filter(
        F.col("object_key").isNotNull() & (is_creation() | is_removal())
    ).select(
        "object_key",
        "size_bytes",
        F.col("event_time").alias("modified_at"),
        is_removal().alias("removed"),
    )
    keys = ["object_key"]
    order_by = [F.desc("modified_at"), F.desc("removed"), F.desc("size_bytes")]
    table = KeyedTable(
        events.sparkSession, run.path("inventory"), changes.schema, keys, order_by
    )
    run.for_each_batch(
        changes, lambda batch: table.upsert(top_per_group(batch, keys, order_by))
    )
    return table.read().filter(~F.col("removed")).drop("removed")
