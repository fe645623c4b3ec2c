"""Generic DataFrame operations with the null handling and ordering that the reports rely on."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statmirror.functions.numbers import sample_stddev
from statmirror.operators.skew import join_lookup


def named(name: str) -> Column:
    """Return the column with this exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def project(rows: DataFrame, *columns: str, **renames: str) -> DataFrame:
    """Select ``columns`` in order, followed by each alias given as ``new_name="old_name"``."""
    renamed = [named(old).alias(new) for new, old in renames.items()]
    return rows.select(*map(named, columns), *renamed)


def filter_equals(rows: DataFrame, **values: Any) -> DataFrame:
    """Filter to rows where every given column equals its value (case-sensitive)."""
    for name, value in values.items():
        rows = rows.filter(named(name) == value)
    return rows


def filter_between(
    rows: DataFrame, column: str, lower_bound: Any, upper_bound: Any
) -> DataFrame:
    """Filter to rows where ``column`` is between the bounds, inclusive."""
    return rows.filter(named(column).between(lower_bound, upper_bound))


def join_on_key(
    left: DataFrame, right: DataFrame, on: Sequence[str] = ("year",), how: str = "inner"
) -> DataFrame:
    """Join a large table to a lookup table. Duplicate keys fan out; null keys never match."""
    return join_lookup(left, right, [on] if isinstance(on, str) else on, how)


def with_hash(rows: DataFrame, key: str) -> DataFrame:
    """Add a ``_hash`` of the string column ``key``, to be listed before it in join or window keys.

    Spark sorts on an eight-byte prefix and falls back to a full row comparison when prefixes are
    equal, as they are for nearly all URLs and paths. A leading hash avoids that fallback.
    """
    return rows.withColumn("_hash", F.xxhash64(key))


def group_sum(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Sum ``value_col`` per group. Null keys form groups, and an all-null group sums to null."""
    return rows.groupBy(*keys).agg(F.sum(value_col).alias(value_col))


def column_mean(rows: DataFrame, column: str) -> DataFrame:
    """Return a single row with the mean of the column's non-null values."""
    return rows.agg(F.avg(named(column).cast("double")).alias(f"mean_{column}"))


def column_stddev(rows: DataFrame, column: str) -> DataFrame:
    """Return a single row with the sample standard deviation (null for fewer than two values)."""
    return rows.agg(sample_stddev(named(column)).alias(f"stddev_{column}"))


def distinct_keys(rows: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct combinations of ``columns``, treating null as a distinct value."""
    return project(rows, *columns).distinct()


def rank_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    top_n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so skewed groups stay small.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= top_n)


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return exactly one row per group: the first according to ``order_by``."""
    return rank_per_group(rows, keys, order_by, 1, "_rank").drop("_rank")


def latest_per_group(
    rows: DataFrame, keys: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Deduplicate to the latest row per group, ordering on ``by`` descending with nulls last."""
    return top_per_group(rows, keys, [F.desc_nulls_last(name) for name in by])


def sort_rows(
    rows: DataFrame, by: Sequence[str], ascending: bool | Sequence[bool] = True
) -> DataFrame:
    """Sort by multiple columns, each in its own direction, with nulls last."""
    directions = [ascending] * len(by) if isinstance(ascending, bool) else ascending
    order_by = [
        named(name).asc_nulls_last() if is_ascending else named(name).desc_nulls_last()
        for name, is_ascending in zip(by, directions, strict=True)
    ]
    return rows.orderBy(*order_by)


def first_rows(
    rows: DataFrame,
    limit: int,
    by: Sequence[str],
    ascending: bool | Sequence[bool] = True,
) -> DataFrame:
    """Return the first ``limit`` rows in :func:`sort_rows` order, without a full sort."""
    return sort_rows(rows, by, ascending).limit(limit)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cast_decimals_to_double(rows: DataFrame) -> DataFrame:
    """Cast all decimal columns to double. Intended as the final step of a report."""
    decimal_cols = [
        name for name, data_type in rows.dtypes if data_type.startswith("decimal")
    ]
    return rows.withColumns({name: named(name).cast("double") for name in decimal_cols})
