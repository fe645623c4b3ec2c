"""Report staleness relative to the series file. Reports refresh only when a document lands."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statmirror.functions.times import epoch_micros, time_bucket
from statmirror.operators.relational import union_by_name
from statmirror.operators.skew import Lookup, join_lookup

_KEYS = ["series_key", "landing_key"]


def find_stale_periods(
    roots: DataFrame, changes: DataFrame, refreshes: DataFrame
) -> DataFrame:
    """Return one row per root and refresh that picks up changes, plus one for any pending changes.

    ``changes`` has ``series_key`` and ``changed_at``, and ``refreshes`` has ``landing_key`` and
    ``refreshed_at``. Duplicates are ignored. Periods are computed once per distinct key pair.
    """
    roots = Lookup.measure(roots.select("root_id", *_KEYS))
    key_pairs = Lookup(roots.rows.select(_KEYS).distinct(), roots.size_bytes)
    keyed_changes = join_lookup(changes.distinct(), key_pairs, ["series_key"])
    stale_from = F.min("changed_at")
    stale_micros = epoch_micros(F.col("refreshed_at")) - epoch_micros(stale_from)
    periods = (
        with_next_refresh(keyed_changes, refreshes.distinct())
        .groupBy(*_KEYS, "refreshed_at")
        .agg(
            stale_from.alias("stale_from"),
            F.count("*").alias("changes"),
            F.call_function("div", stale_micros, F.lit(1_000_000)).alias(
                "stale_seconds"
            ),
        )
    )
    return join_lookup(periods, roots, _KEYS).select(
        "root_id", "stale_from", "changes", "refreshed_at", "stale_seconds"
    )


def with_next_refresh(changes: DataFrame, refreshes: DataFrame) -> DataFrame:
    """Add the earliest ``refreshed_at`` at or after each change, matching on ``landing_key``.

    This as-of join uses a union and windows. Each one-minute bucket of a key is scanned in reverse
    time order, seeded with the earliest refresh of any later bucket, so even a hot key is
    distributed across many tasks.
    """
    event_time = F.coalesce("changed_at", "refreshed_at")
    bucket_keys = ["landing_key", "minute"]
    events = union_by_name(changes, refreshes).withColumn(
        "minute", time_bucket(event_time, 1)
    )
    later_buckets_window = Window.partitionBy("landing_key").orderBy(F.desc("minute"))
    later_buckets_window = later_buckets_window.rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry_rows = (
        events.groupBy(bucket_keys)
        .agg(F.min("refreshed_at").alias("refreshed_at"))
        .withColumn("refreshed_at", F.min("refreshed_at").over(later_buckets_window))
    )
    descending_window = Window.partitionBy(bucket_keys).orderBy(event_time.desc())
    return (
        union_by_name(events, carry_rows)
        .withColumn("refreshed_at", F.min("refreshed_at").over(descending_window))
        .filter(F.col("changed_at").isNotNull())
    )
