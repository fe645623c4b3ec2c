"""Reporting job: best year, population statistics, and one series joined with population."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmirror.operators.documents import flatten_records, parse_documents
from statmirror.operators.population import population_stats
from statmirror.operators.relational import cast_decimals_to_double, union_by_name
from statmirror.operators.series import FIRST_YEAR, LAST_YEAR, best_year_per_series
from statmirror.operators.series_files import (
    loaded_rows,
    parse_lines,
    get_rejected_lines,
)
from statmirror.operators.series_population import (
    REPORT_PERIOD,
    REPORT_SERIES_ID,
    join_series_with_population,
)
from statmirror.scratch import materialize
from statmirror.sources.files import read_series_lines, read_whole_files
from statmirror.sources.tables import empty_table
from statmirror.sources.versioned import CsvReport, report_problems, write_csv_report
from statmirror.tasks import run_concurrently

REPORT_SCHEMAS = {
    "best_year": "series_id string, year int, value double",
    "series_population": (
        "series_id string, year int, period string, value double, population bigint"
    ),
    "population_stats": (
        "mean_population double, stddev_population double, mean_text string, stddev_text string"
    ),
}

# Columns produced by the line parser that no report uses.
NON_REPORT_COLUMNS = ["footnote_codes", "is_short", "has_value_text"]


@dataclass(frozen=True)
class ReportSettings:
    """The series to join with population, and the year range for the population statistics."""

    series_id: str = REPORT_SERIES_ID
    period: str = REPORT_PERIOD
    first_year: int = FIRST_YEAR
    last_year: int = LAST_YEAR


DEFAULT_SETTINGS = ReportSettings()


class Reports(NamedTuple):
    """The three reports. Field names match their output directories."""

    best_year: DataFrame
    series_population: DataFrame
    population_stats: DataFrame

    def publish(self, out: str) -> Reports:
        """Overwrite the CSV reports under ``out``, then read them back and return them."""
        reports = self._asdict().items()
        write_tasks = [
            partial(write_csv_report, df, f"{out}/{name}") for name, df in reports
        ]
        return Reports(*run_concurrently(self.best_year.sparkSession, *write_tasks))

    def as_one_table(self) -> DataFrame:
        """Union the reports, tagged by a ``report`` column, without the formatted text columns."""
        reports = self._asdict().items()
        combined = union_by_name(
            *(df.withColumn("report", F.lit(name)) for name, df in reports)
        )
        columns = dict.fromkeys(
            [*self.series_population.columns, *self.population_stats.columns]
        )
        return cast_decimals_to_double(
            combined.select("report", *columns).drop("mean_text", "stddev_text")
        )


def run_reports(
    spark: SparkSession,
    series_path: str,
    population_path: str,
    out: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> Reports:
    """Read raw series files and a population document, and write the CSV reports under ``out``."""
    lines, documents = run_concurrently(
        spark,
        lambda: read_series_lines(spark, series_path),
        lambda: read_whole_files(spark, population_path).withColumnRenamed(
            "content", "body"
        ),
    )
    return refresh_reports(lines, documents, out, settings)


def refresh_reports(
    lines: DataFrame,
    documents: DataFrame,
    out: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> Reports:
    """Build and publish the reports from series lines and documents, each with a source ``path``.

    Rejected files, overlong lines and invalid documents are listed in ``out/rejected``.
    """
    parsed_lines, population = parse_inputs(lines, documents, out)
    return build_reports(
        loaded_rows(parsed_lines), flatten_records(population), settings
    ).publish(out)


def parse_inputs(
    lines: DataFrame, documents: DataFrame, out: str, all_columns: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Parse and materialize lines and documents, and list invalid input in ``out/rejected``."""
    records = parse_documents(documents, all_columns).select("path", "records")
    parsed_lines, population = run_concurrently(
        lines.sparkSession,
        lambda: materialize(parse_lines(lines).drop(*NON_REPORT_COLUMNS), "series"),
        lambda: materialize(records, "population"),
    )
    invalid_documents = population.filter(F.isnull("records")).select(
        "path", F.lit("invalid_document").alias("reason")
    )
    rejected = union_by_name(
        get_rejected_lines(parsed_lines, "path"), invalid_documents
    )
    report_problems(
        rejected, f"{out}/rejected", "Files and lines left out of the reports"
    )
    return parsed_lines, population


def build_reports(
    series: DataFrame,
    records: DataFrame,
    settings: ReportSettings = DEFAULT_SETTINGS,
    by: Sequence[str] = (),
) -> Reports:
    """Build the reports from typed series rows and population records, grouped by ``by``."""
    year_range = settings.first_year, settings.last_year
    stats = population_stats(records, *year_range, formatted=True, by=by)
    return Reports(
        best_year_per_series(series, by),
        join_series_with_population(
            series, records, settings.series_id, settings.period, by
        ),
        stats.drop("records"),
    )


def read_published_reports(spark: SparkSession, out: str) -> Reports:
    """Read the latest reports under ``out``. An unpublished report is an empty DataFrame."""
    tables = [
        CsvReport(spark, f"{out}/{name}", REPORT_SCHEMAS[name])
        for name in Reports._fields
    ]
    return Reports(
        *(
            table.read() if table.exists() else empty_table(spark, table.schema)
            for table in tables
        )
    )
