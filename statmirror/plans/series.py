"""Queries on the ingested series history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statmirror.operators import forecasting, series, series_quality, series_revisions
from statmirror.operators.relational import cast_decimals_to_double, distinct_keys
from statmirror.plans import inputs
from statmirror.scratch import scratch_folder
from statmirror.sources.tables import read_table
from statmirror.sources.versioned import write_table

LAST_LOADED_YEAR = 2023


def best_year_per_series(spark: SparkSession, tables: str) -> DataFrame:
    """Return the year with the highest total value for each series."""
    return cast_decimals_to_double(
        series.best_year_per_series(inputs.observations(spark, tables))
    )


def best_year_listing(spark: SparkSession, tables: str) -> DataFrame:
    """Return the first 20,000 rows of the best-year report, numbered in series ID order."""
    return series.best_year_listing(best_year_per_series(spark, tables))


def clean_observations(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Write the raw observations as a typed table, flagging rows with malformed numbers."""
    parsed = series.parse_and_flag_malformed(read_table(spark, tables, "observations"))
    return cast_decimals_to_double(
        write_table(parsed, out or scratch_folder(spark, "observations"))
    )


def distinct_series_periods(spark: SparkSession, tables: str) -> DataFrame:
    """Return the distinct periods for each series."""
    return distinct_keys(inputs.observations(spark, tables), "series_id", "period")


def yearly_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the total, row count and non-null value count per series and year."""
    return cast_decimals_to_double(
        series.yearly_totals(inputs.observations(spark, tables))
    )


def best_complete_year(spark: SparkSession, tables: str) -> DataFrame:
    """Return each series' best year from the latest values, excluding incomplete years."""
    return cast_decimals_to_double(
        series.best_complete_year(inputs.read_current_values(spark, tables))
    )


def top_series_per_year(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top ten series by total for each survey and year."""
    return cast_decimals_to_double(
        series.top_series_per_year(inputs.read_current_values(spark, tables))
    )


def series_range_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each series' mean, standard deviation, minimum and maximum from 2013 to 2018."""
    return cast_decimals_to_double(
        series.compute_range_stats(inputs.read_current_values(spark, tables))
    )


def year_over_year_change(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each value with the same period of the previous year."""
    return cast_decimals_to_double(
        series.compute_year_over_year(inputs.read_current_values(spark, tables))
    )


def observation_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize revisions to published values across releases."""
    history = series_revisions.build_revision_history(
        inputs.observations(spark, tables)
    )
    return cast_decimals_to_double(history)


def series_coverage_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Find ranges of missing periods in each series, which cause understated yearly totals."""
    return series_quality.find_coverage_gaps(inputs.read_current_values(spark, tables))


def annual_average_check(spark: SparkSession, tables: str) -> DataFrame:
    """Find published annual averages that differ from the mean of their quarters or months."""
    return cast_decimals_to_double(
        series_quality.find_annual_average_mismatches(
            inputs.read_current_values(spark, tables)
        )
    )


def series_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Find outliers relative to each series' median, such as misplaced decimal points."""
    return cast_decimals_to_double(
        series_quality.find_outliers(inputs.read_current_values(spark, tables))
    )


def approx_distinct_series(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the number of distinct series per year and period."""
    return series_quality.estimate_series_counts(inputs.observations(spark, tables))


def approx_value_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute approximate value quantiles per survey and year."""
    return series_quality.estimate_value_quantiles(inputs.observations(spark, tables))


def forecast_series(
    spark: SparkSession, tables: str, year: int = LAST_LOADED_YEAR
) -> DataFrame:
    """Forecast ``year`` from earlier years and return the forecasts with the published values."""
    return cast_decimals_to_double(
        forecasting.forecast_series(inputs.read_current_values(spark, tables), year)
    )
