"""Queries over the sync log of past mirror runs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from statmirror.operators import forecasting, sync_log
from statmirror.sources.tables import read_table

TRAINING_ENDS = datetime(2024, 3, 12)


def summarize_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Count the outcomes of each run and flag whether the run succeeded."""
    return sync_log.summarize_outcomes(read_table(spark, tables, "sync_log"))


def bandwidth_saved(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the download volume saved by the version check, per host and day."""
    return sync_log.compute_bandwidth_saved(read_table(spark, tables, "sync_log"))


def file_version_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return the mirrored versions of each file with their validity intervals."""
    return sync_log.build_version_history(read_table(spark, tables, "sync_log"))


def failure_streaks(spark: SparkSession, tables: str) -> DataFrame:
    """Find files that fail in consecutive runs, blocking their root's landing and reports."""
    return sync_log.failure_streaks(read_table(spark, tables, "sync_log"))


def mirror_lag(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the replication lag of changed files, per host."""
    return sync_log.compute_mirror_lag(read_table(spark, tables, "sync_log"))


def predict_file_changes(
    spark: SparkSession, tables: str, cutoff: datetime = TRAINING_ENDS
) -> DataFrame:
    """Predict the probability that each file needs copying, with a train/test split at ``cutoff``."""
    return forecasting.predict_file_changes(
        read_table(spark, tables, "sync_log"), cutoff
    )
