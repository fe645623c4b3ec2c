"""Skew-aware joins, window functions and medians.

Two session settings select the execution strategy. They affect performance, never the result:

``spark.statmirror.broadcastBytes``
    The maximum measured size of a lookup table that is broadcast.
``spark.statmirror.hotKeyRows``
    The row count above which a key is distributed across multiple tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from copy import copy
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from statmirror.functions.keys import prefix_at_depth, path_depth
from statmirror.functions.times import epoch_seconds
from statmirror.scratch import materialize_measured

BROADCAST_BYTES_SETTING = "spark.statmirror.broadcastBytes"
HOT_KEY_ROWS_SETTING = "spark.statmirror.hotKeyRows"
DEFAULTS = {BROADCAST_BYTES_SETTING: 32 * 1024 * 1024, HOT_KEY_ROWS_SETTING: 250_000}

# Number of hash buckets used to count keys. Bucketing minimizes the shuffle and bounds the result
# size. A key that collides with a hot key is also treated as hot, which is harmless.
KEY_BUCKETS = 8192

# The median search first finds the bucket of 2**16 consecutive values, then the value within it.
MEDIAN_BUCKET_BITS = 16

# Estimated row size of a lookup table with a single 64-bit column.
NUMBER_ROW_BYTES = 40


def count_keys(rows: DataFrame, *key_sets: Sequence[str]) -> list[dict[int, int]]:
    """Count rows per hash bucket for each set of key columns, in a single scan."""
    buckets = F.array(*(_key_bucket(rows, keys) for keys in key_sets))
    bucket_counts = (
        rows.select(F.posexplode(buckets)).groupBy("pos", "col").count().collect()
    )
    return [
        {
            bucket: count
            for position, bucket, count in bucket_counts
            if position == key_set_index
        }
        for key_set_index in range(len(key_sets))
    ]


def tasks_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    counts: dict[int, int] | None = None,
    most_rows: float = math.inf,
) -> Column | None:
    """Return the number of tasks needed for each row's key, or None if there are no hot keys.

    Runs a job to count the keys unless ``counts`` from :func:`count_keys` is provided.
    ``most_rows`` caps the session's limit on rows per key in a single task.
    """
    bucket = _key_bucket(rows, keys)
    if counts is None:
        counts = dict(rows.groupBy(bucket).count().collect())
    limit = min(_get_int_setting(rows, HOT_KEY_ROWS_SETTING), most_rows)
    rows_per_task = max(limit, 2 * sum(counts.values()) / KEY_BUCKETS)
    task_counts = [
        math.ceil(counts.get(i, 1) / rows_per_task) for i in range(KEY_BUCKETS)
    ]
    if max(task_counts) == 1:
        return None
    return F.get(F.from_json(F.lit(str(task_counts)), "array<int>"), bucket)


@dataclass(frozen=True)
class Lookup:
    """The smaller side of a join, with an upper bound on its in-memory size."""

    rows: DataFrame
    size_bytes: int

    @classmethod
    def measure(cls, rows: DataFrame) -> Lookup:
        """Materialize ``rows`` and measure their size in the same pass."""
        return cls(*materialize_measured(rows, "lookup", size_bytes(rows)))


def join_lookup(
    rows: DataFrame, lookup: DataFrame | Lookup, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table on a key that may be skewed in ``rows``, such as a year or a root.

    The lookup is measured first. A small one is broadcast to avoid shuffling ``rows``; a
    large one uses a salted join. ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"A lookup cannot be joined as {how!r}.")
    if not isinstance(lookup, Lookup):
        lookup = Lookup.measure(lookup)
    if lookup.size_bytes <= _get_int_setting(rows, BROADCAST_BYTES_SETTING):
        return rows.join(F.broadcast(lookup.rows), list(on), how)
    return _salted_join(rows, lookup.rows, list(on), how)


def prefilter_by_key_hash(
    rows: DataFrame, keys_df: DataFrame, key: str, count: int
) -> DataFrame:
    """Drop rows whose ``key`` hash is not in ``keys_df``, before an exact join or aggregation.

    Broadcasts ``count`` hashes and needs no shuffle. If they exceed the broadcast threshold,
    ``rows`` is returned unfiltered.
    """
    if count * NUMBER_ROW_BYTES > _get_int_setting(rows, BROADCAST_BYTES_SETTING):
        return rows
    hashes = keys_df.select(F.xxhash64(key).alias("_wanted"))
    return rows.join(F.broadcast(hashes), F.xxhash64(key) == F.col("_wanted"), "semi")


@dataclass(frozen=True)
class PrefixLookup:
    """A lookup whose ``column`` holds path prefixes ending in ``/``, with their distinct depths."""

    owners: Lookup
    column: str
    depths: list[int]

    @classmethod
    def measure(cls, df: DataFrame, column: str) -> PrefixLookup:
        """Materialize ``df`` and collect its size and prefix depths in the same pass."""
        depths = F.collect_set(path_depth(F.col(column)))
        df, size, depths = materialize_measured(df, "prefixes", size_bytes(df), depths)
        return cls(Lookup(df, size), column, list(depths))

    def join(self, rows: DataFrame, path_col: str) -> DataFrame:
        """Join each row to every lookup row whose prefix matches the start of ``path_col``.

        Paths are truncated to each of the few distinct prefix depths, making this an equi-join.
        """
        candidates = (
            rows.withColumn("_depth", F.explode(F.lit(self.depths).cast("array<int>")))
            .filter(F.col("_depth").between(1, path_depth(F.col(path_col))))
            .withColumn(self.column, prefix_at_depth(F.col(path_col), F.col("_depth")))
        )
        return join_lookup(candidates.drop("_depth"), self.owners, [self.column])


def join_on_prefix(
    rows: DataFrame, path_col: str, lookup: DataFrame, prefix_col: str
) -> DataFrame:
    """Join ``lookup`` where ``path_col`` starts with ``prefix_col``, which must end in ``/``."""
    return PrefixLookup.measure(lookup, prefix_col).join(rows, path_col)


class SkewAwareWindow:
    """Window functions over each key's preceding rows, ordered by time with an id as tiebreaker.

    A non-hot key is a single window partition. A hot key is split into one-second buckets: each
    bucket is aggregated, and a running aggregate over the earlier buckets is carried into it as
    its initial state. Hot keys are detected once, from the ``rows`` passed to the constructor.

    ``group`` is a subset of the key columns by which :meth:`gather` co-locates rows, since similar
    rows compress well in a shuffle. The keys of a group that is hot, or larger than an average
    task, are distributed by a ``_salt`` column. To aggregate the repartitioned rows without another
    shuffle, group by the ``keys`` attribute, which includes the salt.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        time_col: str,
        id_col: str,
        group: Sequence[str] = (),
    ):
        self._time = time_col
        self._order = [time_col, id_col]
        self._group = list(group or keys)
        self._salt = {}
        key_counts = None
        if group:
            key_counts, group_counts = count_keys(rows, keys, group)
            num_partitions = int(
                rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            rows_per_task = sum(group_counts.values()) // num_partitions + 1
            group_tasks = tasks_per_key(
                rows, group, group_counts, most_rows=rows_per_task
            )
            if group_tasks is not None:
                self._salt = {"_salt": F.when(group_tasks > 1, F.hash(*keys))}
        self._tasks = tasks_per_key(rows, keys, key_counts)
        self.keys = [*keys, *self._salt]

    def split(self, rows: DataFrame) -> list[tuple[SkewAwareWindow, DataFrame]]:
        """Return a ``(window, rows)`` pair for the non-hot keys and, if any, one for the hot keys.

        Processing them separately lets non-hot keys skip the extra shuffles that hot keys need.
        """
        if self._tasks is None:
            return [(self, rows)]
        is_hot = self._tasks > 1
        non_hot_window = copy(self)
        non_hot_window._tasks = None
        return [(non_hot_window, rows.filter(~is_hot)), (self, rows.filter(is_hot))]

    def gather(self, rows: DataFrame) -> DataFrame:
        """Add any salt and, if no key is hot, repartition so deduplication shares the shuffle."""
        rows = rows.withColumns(self._salt)
        return (
            rows.repartition(*self._group, *self._salt) if self._tasks is None else rows
        )

    def with_previous(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Add ``previous``: the time, id and ``columns`` of the key's preceding row, if any."""
        rows = rows.withColumn("previous", F.struct(*self._order, *columns))
        return self._look_back(rows, "previous", F.max, F.lag("previous").over)

    def with_count_before(
        self, rows: DataFrame, name: str, condition: Column
    ) -> DataFrame:
        """Add column ``name``: the count of the key's preceding rows that match ``condition``."""

        def count(window: WindowSpec) -> Column:
            return F.coalesce(
                F.sum(name).over(_preceding_rows_window(window)), F.lit(0)
            )

        return self._look_back(
            rows.withColumn(name, condition.cast("bigint")), name, F.sum, count
        )

    def _look_back(
        self,
        rows: DataFrame,
        name: str,
        agg_fn: Callable[[str], Column],
        window_fn: Callable[[WindowSpec], Column],
    ) -> DataFrame:
        keys = self.keys
        if self._tasks is None:
            return rows.withColumn(name, window_fn(_ordered_window(keys, *self._order)))

        is_hot = self._tasks > 1
        rows = rows.withColumn(
            "_second", F.when(is_hot, epoch_seconds(F.col(self._time)))
        )
        carry_rows = (
            rows.filter(is_hot)
            .groupBy(*keys, "_second")
            .agg(agg_fn(name).alias(name))
            .withColumn(
                name,
                agg_fn(name).over(
                    _preceding_rows_window(_ordered_window(keys, "_second"))
                ),
            )
        )
        # A carry row has a null timestamp, so it sorts before the input rows in its bucket.
        return (
            rows.unionByName(carry_rows, allowMissingColumns=True)
            .withColumn(
                name, window_fn(_ordered_window([*keys, "_second"], *self._order))
            )
            .filter(F.col(self._time).isNotNull())
            .drop("_second")
        )


def exact_median(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute an integer column's exact ``median`` per group, keeping each group distributed."""
    counts = (
        rows.filter(F.col(column).isNotNull())
        .groupBy(*keys, column)
        .agg(F.count("*").alias("_rows"))
        .withColumn("_bucket", F.shiftright(column, MEDIAN_BUCKET_BITS))
    )
    # Each bucket or value covers the rank range from _before to _before + _rows. With an even
    # count the midpoint can fall on the boundary of two ranges, in which case both are included.
    contains_midpoint = F.col("_half").between(
        F.col("_before"), F.col("_before") + F.col("_rows")
    )

    def count_preceding(partition_cols: Sequence[str], order_col: str) -> Column:
        return F.coalesce(
            F.sum("_rows").over(
                _preceding_rows_window(_ordered_window(partition_cols, order_col))
            ),
            F.lit(0),
        )

    median_buckets = (
        counts.groupBy(*keys, "_bucket")
        .agg(F.sum("_rows").alias("_rows"))
        .withColumn("_before", count_preceding(keys, "_bucket"))
        .withColumn("_half", F.sum("_rows").over(Window.partitionBy(*keys)) / 2)
        .filter(contains_midpoint)
        .drop("_rows")
    )
    return (
        counts.join(median_buckets, [*keys, "_bucket"])
        .withColumn(
            "_before", F.col("_before") + count_preceding([*keys, "_bucket"], column)
        )
        .filter(contains_midpoint)
        .groupBy(*keys)
        .agg(F.avg(column).alias("median"))
    )


def hashable_row(rows: DataFrame) -> Column:
    """Return all columns as a struct, or as JSON if any contains a map, which Spark cannot hash."""
    has_map = any("map<" in data_type for _, data_type in rows.dtypes)
    return F.to_json(F.struct("*")) if has_map else F.struct("*")


def _salted_join(
    rows: DataFrame, lookup: DataFrame, on: list[str], how: str
) -> DataFrame:
    """Join with hot keys salted across tasks, replicating their lookup rows for each salt value.

    The salt is a hash of the row, so partitioning is deterministic across task retries.
    """
    num_tasks = tasks_per_key(rows, on)
    # Force a sort-merge join: Spark may broadcast a large lookup that looks small when compressed.
    lookup = lookup.hint("merge")
    if num_tasks is None:
        return rows.join(lookup, on, how)
    salted = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(hashable_row(rows)), num_tasks).cast("int")
    )
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_tasks - 1))
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def _key_bucket(rows: DataFrame, keys: Sequence[str]) -> Column:
    typed_keys = [F.col(key).cast(rows.schema[key].dataType) for key in keys]
    return F.pmod(F.xxhash64(*typed_keys), F.lit(KEY_BUCKETS)).cast("int")


def _ordered_window(partition_cols: Sequence[str], *order_cols: str) -> WindowSpec:
    return Window.partitionBy(*partition_cols).orderBy(*order_cols)


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def size_bytes(rows: DataFrame, condition: Column | None = None) -> Column:
    """Return an aggregate upper bound on the in-memory size of the rows matching ``condition``.

    Each row is estimated as its byte length as a string plus a fixed overhead per column.
    """
    row_bytes = F.octet_length(F.struct("*").cast("string")).cast("bigint") + 16 * len(
        rows.columns
    )
    return F.coalesce(
        F.sum(row_bytes if condition is None else F.when(condition, row_bytes)),
        F.lit(0),
    )


def _get_int_setting(rows: DataFrame, name: str) -> int:
    return int(rows.sparkSession.conf.get(name, str(DEFAULTS[name])))
