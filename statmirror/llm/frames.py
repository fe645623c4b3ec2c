"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from statmirror.llm.arrays import lists_to_matrix, matrix_to_lists
from statmirror.scratch import materialize
from statmirror.session import changed_settings, apply_default_settings
from statmirror.tasks import ship_package

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# The JVM and Python hold several copies of each batch. Spark's 64 MB default is no faster here.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "6m"}

# Number of low bits that monotonically_increasing_id() uses for the row number in a partition.
ROW_NUMBER_BITS = 33


def doc_id() -> Column:
    """Return ``doc_id`` cast to bigint."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def hash_to_uniform(column: str) -> Column:
    """Hash the column to a deterministic pseudo-random value in (0, 1]."""
    return (F.shiftrightunsigned(F.xxhash64(column), 11) + 1) / 2**53


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def prepare_python_tasks(spark: SparkSession) -> None:
    """Ship this package to executors and set a small Arrow batch size unless one is configured."""
    ship_package(spark)
    apply_default_settings(spark, BATCH_SETTINGS)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Pass each partition's Arrow batches to ``func``, which yields columns matching ``schema``."""
    prepare_python_tasks(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def sum_matrices(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum the matrices that ``func`` yields, first within each partition and then by matrix row.

    Only the final sum is collected to the driver, regardless of the number of partitions.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        total = sum(func(batches))
        if np.ndim(total):
            yield np.arange(shape[0]), matrix_to_lists(total)

    def sum_by_row(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        total = np.zeros(shape)
        for batch in batches:
            np.add.at(total, batch["line"].to_numpy(), lists_to_matrix(batch["cells"]))
        nonzero_rows = np.flatnonzero(total.any(axis=1))
        yield nonzero_rows, matrix_to_lists(total[nonzero_rows])

    schema = "line bigint, cells array<double>"
    partial_sums = map_partitions(df, sum_partition, schema).repartition("line")
    matrix = np.zeros(shape)
    for row_idx, values in map_partitions(partial_sums, sum_by_row, schema).collect():
        matrix[row_idx] = values
    return matrix


def with_exclusive_cumsum(
    df: DataFrame, name: str, value: Column, key: str, hash_col: str, *tiebreakers: str
) -> DataFrame:
    """Add column ``name`` with the sum of ``value`` over preceding rows with the same ``key``.

    Rows are ordered by ``hash_col``, a 64-bit hash, and then by ``tiebreakers``. The leading hash
    bits split each group into roughly one bucket per shuffle partition, and each bucket is offset
    by the sum of the preceding buckets. This spreads even a skewed group across all tasks.
    """

    def sum_preceding(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("_value").over(preceding_rows), F.lit(0))

    bucket_keys = [key, "_stretch"]
    bucket_bits = int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ).bit_length()
    df = df.withColumns(
        {"_value": value, "_stretch": F.shiftright(hash_col, 64 - bucket_bits)}
    )
    bucket_sums = df.groupBy(*bucket_keys).agg(F.sum("_value").alias("_value"))
    offsets = bucket_sums.select(
        *bucket_keys, sum_preceding([key], ["_stretch"]).alias("_carried")
    )
    return (
        df.join(offsets, bucket_keys)
        .withColumn(
            name,
            F.col("_carried") + sum_preceding(bucket_keys, [hash_col, *tiebreakers]),
        )
        .drop("_value", "_stretch", "_carried")
    )


def with_row_index(df: DataFrame, name: str, order_by: Column) -> DataFrame:
    """Add a zero-based row index in the given order. Only partition row counts are collected."""
    indexed = df.orderBy(order_by).withColumn(name, F.monotonically_increasing_id())
    indexed = materialize(indexed, "positions")
    partition_id = F.shiftright(name, ROW_NUMBER_BITS).cast("int")
    counts = dict(indexed.groupBy(partition_id).count().collect())
    sizes = (counts.get(i, 0) for i in range(max(counts, default=0)))
    offsets = F.from_json(
        F.lit(str([0, *itertools.accumulate(sizes)])), "array<bigint>"
    )
    return indexed.withColumn(
        name, F.get(offsets, partition_id) + F.col(name) % 2**ROW_NUMBER_BITS
    )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which Spark deletes each action's shuffle files as soon as it finishes.

    For passes that materialize their output, peak shuffle disk usage is that of the largest pass.
    """
    return changed_settings(spark, {SHUFFLE_CLEANUP_SETTING: "true"})
