"""Queries that join series data with national population data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from statmirror.jobs import reports, wide_join
from statmirror.operators import series_population
from statmirror.operators.documents import get_latest_document, latest_versions
from statmirror.operators.relational import cast_decimals_to_double
from statmirror.plans import inputs
from statmirror.scratch import scratch_folder
from statmirror.sources.archive import parse_landing_metadata, restore_landed_files
from statmirror.sources.tables import read_documents, read_table
from statmirror.sources.versioned import write_csv_report
from statmirror.tasks import run_concurrently


def run_reports(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Build all three reports from the latest raw series files and population document."""
    paths = _restore_current_inputs(spark, tables)
    out = out or scratch_folder(spark, "reports")
    return reports.run_reports(spark, *paths, out).as_one_table()


def join_all_columns(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Join the latest raw inputs on year, keeping all fields, then write and reload the result."""
    paths = _restore_current_inputs(spark, tables)
    out = out or scratch_folder(spark, "joined")
    joined = wide_join.join_all_columns(spark, *paths, out).with_entries()
    return cast_decimals_to_double(
        parse_landing_metadata(joined, "file_id").drop("landed_at")
    )


def series_with_population(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    series_id: str = series_population.REPORT_SERIES_ID,
    period: str = series_population.REPORT_PERIOD,
) -> DataFrame:
    """Join one series and period with population on year and write the result as CSV."""
    series = inputs.observations(spark, tables)
    population = inputs.read_national_records(spark, tables)
    report = series_population.join_series_with_population(
        series, population, series_id, period
    )
    return cast_decimals_to_double(
        write_csv_report(report, out or scratch_folder(spark, "report"))
    )


def export_joined_report(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Join all observations with population on year, write the result as CSV and read it back."""
    report = series_population.join_all_series_with_population(
        inputs.observations(spark, tables), inputs.read_national_records(spark, tables)
    )
    return cast_decimals_to_double(
        write_csv_report(report, out or scratch_folder(spark, "report"))
    )


def population_join_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Count the series rows per year that the population join drops or duplicates."""
    return series_population.compute_join_coverage(
        inputs.observations(spark, tables), inputs.read_national_records(spark, tables)
    )


def best_year_per_capita(spark: SparkSession, tables: str) -> DataFrame:
    """Return the year with the highest per capita total for each series."""
    report = series_population.best_year_per_capita(
        inputs.read_current_values(spark, tables),
        inputs.read_national_records(spark, tables),
    )
    return cast_decimals_to_double(report)


def quarterly_wide_report(spark: SparkSession, tables: str) -> DataFrame:
    """Pivot quarterly values to one row per series and year, with that year's population."""
    report = series_population.pivot_quarters(
        inputs.read_current_values(spark, tables),
        inputs.read_national_records(spark, tables),
    )
    return cast_decimals_to_double(report)


def series_population_correlation(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the correlation between first-quarter values and population for each series."""
    return series_population.correlation(
        inputs.read_current_values(spark, tables),
        inputs.read_national_records(spark, tables),
    )


def _restore_current_inputs(spark: SparkSession, tables: str) -> list[str]:
    """Restore the latest series files and national population document and return their folders."""

    def restore_series() -> str:
        select_latest = partial(latest_versions, id_column="file_id")
        files = read_documents(spark, tables, "series_files", select_latest)
        return restore_landed_files(
            files, "file_id", "content", scratch_folder(spark, "landed")
        )

    def restore_population() -> str:
        document = get_latest_document(read_table(spark, tables, "population_docs"))
        return restore_landed_files(
            document, "doc_id", "body", scratch_folder(spark, "landed")
        )

    return run_concurrently(spark, restore_series, restore_population)
