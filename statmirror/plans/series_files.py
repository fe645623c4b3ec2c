"""Queries on newly landed series files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statmirror.jobs import ingest
from statmirror.operators import series_files, series_revisions
from statmirror.operators.relational import cast_decimals_to_double, project
from statmirror.plans import inputs
from statmirror.scratch import materialize, scratch_folder
from statmirror.sources.archive import parse_landing_metadata, restore_landed_files
from statmirror.sources.files import read_series_lines
from statmirror.sources.tables import read_documents
from statmirror.sources.versioned import VersionedTable, write_csv_report
from statmirror.tasks import run_concurrently


def read_series_files(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Load a folder of raw files with inconsistent headers into one typed table."""
    lines = _read_lines_from_folder(spark, tables)
    parsed = ingest.load_series(lines, out or scratch_folder(spark, "series"))
    return cast_decimals_to_double(
        series_files.loaded_rows(parsed, "file_id", "line_no")
    )


def infer_series_schemas(spark: SparkSession, tables: str) -> DataFrame:
    """List each file's raw and normalized column names and inferred types to show schema drift."""
    return series_files.infer_schemas(_read_blocks(spark, tables), "file_id")


def validate_series_files(spark: SparkSession, tables: str) -> DataFrame:
    """Return the validation status and invalid line counts for each file."""
    return series_files.validate_files(
        _parse_files(_read_blocks(spark, tables)), "file_id"
    )


def upsert_observations(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Upsert the landed files into the current values table and return the result."""
    out = out or scratch_folder(spark, "upsert")
    current_values = inputs.read_current_values(spark, tables)
    table = VersionedTable(spark, f"{out}/current_values", current_values.schema)
    _, lines = run_concurrently(
        spark,
        lambda: table.replace(current_values),
        lambda: _read_lines_from_folder(spark, tables),
    )
    return cast_decimals_to_double(ingest.upsert_series(table, lines, f"{out}/landed"))


def best_year_changes(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Write the best-year report with the landed files merged in and return the changed series."""
    parsed = series_files.reject_missing_keys(_parse_files(_read_blocks(spark, tables)))
    updates = series_files.loaded_rows(parsed, *series_revisions.LANDING_ORDER)
    merged = series_revisions.upsert(inputs.read_current_values(spark, tables), updates)
    best_years = materialize(series_revisions.compare_best_years(merged), "best-years")
    report = project(best_years, "series_id", year="new_year", value="new_value")
    write_csv_report(report, out or scratch_folder(spark, "best_year"))
    return cast_decimals_to_double(
        series_revisions.filter_changed_best_years(best_years)
    )


def _read_blocks(spark: SparkSession, tables: str) -> DataFrame:
    return read_documents(spark, tables, "series_files", series_files.cut_into_blocks)


def _parse_files(files: DataFrame) -> DataFrame:
    return series_files.parse_lines(series_files.split_lines(files))


def _read_lines_from_folder(spark: SparkSession, tables: str) -> DataFrame:
    files = read_documents(spark, tables, "series_files")
    folder = restore_landed_files(
        files, "file_id", "content", scratch_folder(spark, "landed")
    )
    return parse_landing_metadata(read_series_lines(spark, folder), "file_id")
