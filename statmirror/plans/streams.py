"""Streaming jobs that process all available data in their source tables and then stop.

When called again with the same ``run``, a query resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statmirror.jobs.reports import read_published_reports, refresh_reports
from statmirror.operators.documents import get_latest_document, latest_versions
from statmirror.operators.relational import cast_decimals_to_double, project
from statmirror.operators.series import parse_observations
from statmirror.operators.series_files import cut_into_blocks, split_lines
from statmirror.scratch import scratch_folder
from statmirror.sources.tables import read_documents, read_table, stream_table
from statmirror.streaming import arrivals, monitoring, notifications, series
from statmirror.streaming.runner import StreamRun


def arrival_stream(
    spark: SparkSession, tables: str, run: StreamRun | None = None
) -> DataFrame:
    """Return the store notifications for new population documents."""
    return arrivals.record_arrivals(
        _read_arrival_stream(spark, tables), run or _create_stream_run(spark)
    )


def refresh_on_arrival(
    spark: SparkSession, tables: str, run: StreamRun | None = None
) -> DataFrame:
    """Refresh the three reports when a population document lands and return the latest results."""
    run = run or _create_stream_run(spark)

    def split_latest_versions(versions_df: DataFrame) -> DataFrame:
        return cut_into_blocks(latest_versions(versions_df, "file_id"))

    def refresh() -> None:
        files = read_documents(spark, tables, "series_files", split_latest_versions)
        document = get_latest_document(read_table(spark, tables, "population_docs"))
        lines = split_lines(
            project(files, "content", "skipped_lines", path="object_key")
        )
        refresh_reports(
            lines, project(document, "body", path="object_key"), run.path("reports")
        )

    arrivals.refresh_on_arrival(_read_arrival_stream(spark, tables), refresh, run)
    return read_published_reports(spark, run.path("reports")).as_one_table()


def stream_arrival_bursts(
    spark: SparkSession, tables: str, run: StreamRun | None = None
) -> DataFrame:
    """Sessionize each document's arrivals into bursts that can share a report refresh."""
    return arrivals.track_bursts(
        _read_arrival_stream(spark, tables), run or _create_stream_run(spark)
    )


def stream_redeliveries(
    spark: SparkSession, tables: str, run: StreamRun | None = None
) -> DataFrame:
    """Return one row per store event, with its delivery count and first and last delivery times."""
    events = stream_table(spark, tables, "store_events")
    return notifications.count_redeliveries(events, run or _create_stream_run(spark))


def stream_store_inventory(
    spark: SparkSession, tables: str, run: StreamRun | None = None
) -> DataFrame:
    """Maintain an object inventory from store notifications, without listing the store."""
    events = stream_table(spark, tables, "store_events")
    return notifications.maintain_inventory(events, run or _create_stream_run(spark))


def stream_series_ingest(
    spark: SparkSession, tables: str, run: StreamRun | None = None
) -> DataFrame:
    """Incrementally update the table of current values as raw series files land."""
    files = read_documents(spark, tables, "series_files", cut_into_blocks, stream=True)
    return cast_decimals_to_double(
        series.ingest_series(files, run or _create_stream_run(spark))
    )


def stream_best_year(
    spark: SparkSession, tables: str, run: StreamRun | None = None
) -> DataFrame:
    """Update the best-year report as observations arrive."""
    observations = parse_observations(stream_table(spark, tables, "observations"))
    return cast_decimals_to_double(
        series.maintain_best_year_report(observations, run or _create_stream_run(spark))
    )


def stream_population_stats(
    spark: SparkSession, tables: str, run: StreamRun | None = None
) -> DataFrame:
    """Maintain population statistics for the latest version of each document."""
    documents = read_documents(spark, tables, "population_docs", stream=True)
    return series.maintain_population_stats(documents, run or _create_stream_run(spark))


def stream_copy_confirmations(
    spark: SparkSession, tables: str, run: StreamRun | None = None
) -> DataFrame:
    """Join logged copies to store notifications to identify writes with no notification."""
    log, events = (
        stream_table(spark, tables, name) for name in ("sync_log", "store_events")
    )
    return monitoring.confirm_copies(log, events, run or _create_stream_run(spark))


def stream_host_failures(
    spark: SparkSession, tables: str, run: StreamRun | None = None
) -> DataFrame:
    """Compute the failure rate per host in five-minute tumbling windows."""
    log = stream_table(spark, tables, "sync_log")
    return monitoring.monitor_host_failures(log, run or _create_stream_run(spark))


def _read_arrival_stream(spark: SparkSession, tables: str) -> DataFrame:
    return arrivals.filter_watched_arrivals(stream_table(spark, tables, "store_events"))


def _create_stream_run(spark: SparkSession) -> StreamRun:
    return StreamRun(scratch_folder(spark, "stream"))
