"""Materialize intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
import warnings
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from statmirror.sources import folders

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_TABLES_TO_RELEASE: ContextVar[list[str]] = ContextVar("tables_to_release")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the cluster's shared checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return f"{_shared_folder(spark)}/statmirror-{app_id}/{label}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, label: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads it.

    This truncates the lineage, prevents later actions from repeating side effects, and gives
    the optimizer accurate size statistics.
    """
    path = scratch_folder(df.sparkSession, label)
    df.write.parquet(path, mode="errorifexists", partitionBy=partition_by)
    _TABLES_TO_RELEASE.get([]).append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_measured(df: DataFrame, label: str, *metrics: Column) -> tuple:
    """Return the materialized DataFrame followed by aggregate metrics observed in the same pass."""
    observation = Observation()
    aliased_metrics = [metric.alias(str(index)) for index, metric in enumerate(metrics)]
    materialized_df = materialize(df.observe(observation, *aliased_metrics), label)
    metric_values = observation.get
    return materialized_df, *(
        metric_values[str(index)] for index in range(len(metrics))
    )


@contextmanager
def releasing_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that :func:`materialize` created within this context.

    Nothing else is deleted. DataFrames that read those tables must not be used afterwards.
    """
    table_paths: list[str] = []
    token = _TABLES_TO_RELEASE.set(table_paths)
    try:
        yield
    finally:
        _TABLES_TO_RELEASE.reset(token)
        for table_path in table_paths:
            file_system, hadoop_path = folders.resolve_hadoop_path(spark, table_path)
            file_system.delete(hadoop_path, True)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    is_cluster = sc.master.partition("[")[0] != "local"
    if not checkpoint_dir:
        if is_cluster:
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="statmirror-"))
        checkpoint_dir = sc.getCheckpointDir()
    if is_cluster and checkpoint_dir.startswith("file:"):
        warnings.warn(
            f"{checkpoint_dir} must be one folder, mounted on every machine.",
            stacklevel=1,
        )
    return checkpoint_dir.rstrip("/")
