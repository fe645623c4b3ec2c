"""Distribute work across executors, especially per-row I/O such as requests and file writes."""

from __future__ import annotations

import io
import math
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from statmirror.scratch import materialize, scratch_folder
from statmirror.sources import folders

# Flush buffered results at this size so that large payloads do not accumulate in memory.
FLUSH_BYTES = 32 * 1024 * 1024

# Target row count for tasks that read, write or inspect one object per row.
CALLS_PER_TASK = 5_000

_CONTEXTS_WITH_PACKAGE: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors without installing it there."""
    package_dir = Path(__file__).parent
    # If the path is not a directory, the package came from an archive shipped with --py-files.
    if spark.sparkContext in _CONTEXTS_WITH_PACKAGE or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )

    path = f"{scratch_folder(spark, package_dir.name)}.zip"
    folders.write_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(folders.qualify_path(spark, path))
    _CONTEXTS_WITH_PACKAGE.add(spark.sparkContext)


def bytes_per_core(scan: DataFrame) -> int:
    """Return the input bytes per core for a plain file scan, using Spark's existing file listing."""
    total_bytes = int(scan._jdf.queryExecution().analyzed().stats().sizeInBytes())
    return total_bytes // scan.sparkSession.sparkContext.defaultParallelism


def repartition_for_parallelism(
    df: DataFrame, *columns: str, tasks: float = 0
) -> DataFrame:
    """Repartition into one partition per core, or ``tasks`` partitions if that is larger.

    Spark sizes partitions by data volume, which does not reflect the processing cost per row.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(num_cores, math.ceil(tasks)), *columns)


def split_into_batches(
    df: DataFrame, num_batches: int, *columns: str
) -> list[DataFrame]:
    """Hash-partition ``df`` by ``columns`` into ``num_batches`` separately readable DataFrames."""
    if num_batches <= 1:
        return [df]
    # Salt the hash with the batch count so that a batch splits evenly into sub-batches or tasks.
    batch_id = F.pmod(F.xxhash64(F.lit(num_batches), *columns), F.lit(num_batches))
    partitioned = df.withColumn("_wave", batch_id).hint("rebalance", "_wave")
    materialized = materialize(partitioned, "waves", partition_by="_wave")
    return [
        materialized.where(F.col("_wave") == i).drop("_wave")
        for i in range(num_batches)
    ]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run a few independent Spark actions concurrently and return their results in order."""
    # Each thread needs its own copy of the caller's job group and context.
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
        return [future.result() for future in futures]


def call_per_row(
    df: DataFrame,
    func: Callable[..., Mapping[str, Any]],
    arguments: Sequence[str],
    adds: str,
    drops: Sequence[str] = (),
) -> DataFrame:
    """Call ``func`` with each row's ``arguments`` columns and append the columns it returns.

    ``adds`` is the DDL schema of the new columns; any missing from a result are null. Input columns
    in ``drops`` are left out of the output. Spark may rerun a task, so ``func`` must be idempotent.
    """
    ship_package(df.sparkSession)
    result_schema = StructType.fromDDL(adds)
    arrow_schema = to_arrow_schema(result_schema)
    passthrough_cols = [name for name in df.columns if name not in drops]
    binary_cols = [
        field.name for field in result_schema if field.dataType == BinaryType()
    ]

    def append_results(
        batch: pa.RecordBatch, results: list[Mapping[str, Any]]
    ) -> pa.RecordBatch:
        result_batch = pa.RecordBatch.from_pylist(results, schema=arrow_schema)
        return pa.record_batch(
            batch.select(passthrough_cols).columns + result_batch.columns,
            passthrough_cols + arrow_schema.names,
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results, buffered_bytes = [], 0
            columns = [_to_python_values(batch[name]) for name in arguments]
            for num_processed, args in enumerate(zip(*columns), start=1):
                result = func(*args)
                results.append(result)
                for name in binary_cols:
                    buffered_bytes += len(result.get(name) or b"")
                if buffered_bytes >= FLUSH_BYTES or num_processed == batch.num_rows:
                    yield append_results(
                        batch.slice(num_processed - len(results), len(results)), results
                    )
                    results, buffered_bytes = [], 0

    return df.mapInArrow(
        process_partition,
        StructType(
            [df.schema[name] for name in passthrough_cols] + result_schema.fields
        ),
    )


def _to_python_values(column: pa.Array) -> Iterable:
    """Convert an Arrow array to Python values.

    Bulk conversion is several times faster, but large arrays are converted lazily to avoid
    copying all their data at once.
    """
    if column.nbytes >= FLUSH_BYTES:
        return (scalar.as_py() for scalar in column)
    is_string_or_binary = column.type in (pa.string(), pa.binary())
    return (
        column.to_numpy(zero_copy_only=False)
        if is_string_or_binary
        else column.to_pylist()
    )
