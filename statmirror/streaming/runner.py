"""Utilities for running checkpointed streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from statmirror.session import STATE_SETTINGS, changed_settings, apply_default_settings


@dataclass(frozen=True)
class StreamRun:
    """Storage location and trigger configuration for a streaming query.

    ``folder`` holds the checkpoint and output tables; reusing it resumes from the checkpoint.
    By default, the query processes all available data and stops. If ``every`` is set to a trigger
    interval, such as ``"1 minute"``, it runs until stopped.
    """

    folder: str
    every: str | None = None

    def path(self, name: str) -> str:
        """Return the path of ``name`` under this stream's folder."""
        return f"{self.folder}/{name}"

    def write(self, spark: SparkSession, writer: DataStreamWriter) -> None:
        """Start a query whose sink is already configured and wait for it to terminate.

        Failures propagate, and the failed batch is replayed on restart. The state store defaults
        to RocksDB unless the session configures another provider.
        """
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", self.path("checkpoint")).trigger(
            **trigger
        )
        apply_default_settings(spark, STATE_SETTINGS)
        writer.start().awaitTermination()

    def for_each_batch(
        self, stream: DataFrame, handler: Callable[[DataFrame], object]
    ) -> None:
        """Pass each micro-batch of new or updated rows to ``handler``, which must be idempotent."""

        def process_with_aqe(batch: DataFrame, _: int) -> None:
            # Spark disables AQE for streaming plans, but the writes need it to split skewed buckets.
            with changed_settings(
                batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}
            ):
                handler(batch)

        writer = stream.writeStream.outputMode("update").foreachBatch(process_with_aqe)
        self.write(stream.sparkSession, writer)


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate a stream without a watermark, removing duplicates however late they arrive.

    If ``keys`` is given, rows with the same key are assumed to be identical.

    Spark's streaming deduplication has no partial aggregation and would shuffle all duplicates of
    a row to one task, so each Arrow batch is first deduplicated map-side.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(keys)


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch while it is written to several tables, and unpersist it on exit."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()
