"""Long-format time series: cleaning, current values, yearly totals and best-year selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statmirror.functions.numbers import (
    parse_value,
    parse_year,
    safe_divide,
    sample_stddev,
)
from statmirror.functions.reuse import prevent_filter_pushdown
from statmirror.functions.text import has_text, trim_space
from statmirror.operators.relational import (
    filter_between,
    first_rows,
    group_sum,
    latest_per_group,
    rank_per_group,
    top_per_group,
)

KEY_COLUMNS = ["series_id", "year", "period"]

# Period codes. Q05 and M13 are annual averages rather than periods within the year.
QUARTERS = [f"Q{number:02}" for number in range(1, 5)]
MONTHS = [f"M{number:02}" for number in range(1, 13)]
ANNUAL_PERIODS = ["A01"]
CALENDARS = [QUARTERS, MONTHS, ANNUAL_PERIODS]
ANNUAL_AVERAGES = {"Q05": QUARTERS, "M13": MONTHS}

# Default year range for the mean and standard deviation, and the row limit of the printed listing.
FIRST_YEAR, LAST_YEAR = 2013, 2018
LISTING_ROW_LIMIT = 20_000


def parse_observations(raw: DataFrame) -> DataFrame:
    """Trim the string columns and parse ``year`` and ``value``, using null if parsing fails."""
    string_cols = ["series_id", "period", "footnote_codes"]
    return raw.withColumns(
        {
            **{
                name: trim_space(F.col(name))
                for name in string_cols
                if name in raw.columns
            },
            "year": parse_year(F.col("year")),
            "value": parse_value(F.col("value")),
        }
    )


def parse_and_flag_malformed(raw: DataFrame) -> DataFrame:
    """Parse rows and flag them as ``malformed`` if a non-blank year or value fails to parse."""
    parsed = parse_observations(
        raw.withColumns({"_year": F.col("year"), "_value": F.col("value")})
    )
    is_malformed_year = F.col("year").isNull() & has_text(F.col("_year"))
    is_malformed_value = F.col("value").isNull() & has_text(F.col("_value"))
    return parsed.withColumn("malformed", is_malformed_year | is_malformed_value).drop(
        "_year", "_value"
    )


def has_full_key() -> Column:
    """Check that ``series_id``, ``year`` and ``period`` are all populated. Never returns null."""
    has_series_and_period = (F.col("series_id") != "") & (F.col("period") != "")
    return has_series_and_period.eqNullSafe(True) & F.col("year").isNotNull()


def select_rows_with_full_key(observations: DataFrame, *columns: str) -> DataFrame:
    """Select the key columns and ``columns`` from rows with a complete key."""
    return prevent_filter_pushdown(observations.select(*KEY_COLUMNS, *columns)).filter(
        has_full_key()
    )


def current_values(observations: DataFrame) -> DataFrame:
    """Return the latest released value per series, year and period. Ties take the largest value."""
    order_cols = ["released_at", "release_id", "value"]
    latest = latest_per_group(
        select_rows_with_full_key(observations, *order_cols), KEY_COLUMNS, order_cols
    )
    return latest.select(*KEY_COLUMNS, "value")


def repartition_by_series(current: DataFrame) -> DataFrame:
    """Repartition current values by ``series_id`` so that downstream steps share one shuffle.

    Skew is not a concern: however often a series was republished, it has already been deduplicated
    to one row per year and period.
    """
    return current.repartition("series_id")


def filter_period_values(current: DataFrame) -> DataFrame:
    """Drop nulls and annual averages, leaving the values that count toward a yearly total."""
    return current.filter(
        F.col("value").isNotNull() & ~F.col("period").isin(*ANNUAL_AVERAGES)
    )


def survey_code() -> Column:
    """Return the three-character ``series_id`` prefix that identifies the survey."""
    return F.substring("series_id", 1, 3).alias("survey")


def yearly_totals(series: DataFrame) -> DataFrame:
    """Compute the total, row count and non-null value count per series and year."""
    return series.groupBy("series_id", "year").agg(
        F.sum("value").alias("total"),
        F.count("*").alias("row_count"),
        F.count("value").alias("value_count"),
    )


def select_best_year(
    totals: DataFrame, metric_col: str = "value", by: Sequence[str] = ()
) -> DataFrame:
    """Return each series' top row by ``metric_col``, nulls last. Ties take the earliest year."""
    order_by = [F.desc_nulls_last(metric_col), F.asc_nulls_last("year")]
    return top_per_group(totals, [*by, "series_id"], order_by)


def best_year_per_series(series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum all rows per series and ``year``, and return each series' largest sum as ``value``.

    ``by`` lists additional grouping columns; each group is reported separately.
    """
    if dict(series.dtypes)["value"] in ("float", "double"):
        # NaN sorts above every number, so a single NaN would make its year rank first.
        series = series.withColumn("value", F.nanvl("value", F.lit(None)))
    return select_best_year(
        group_sum(series, [*by, "series_id", "year"], "value"), by=by
    )


def best_year_listing(
    best_years: DataFrame, lines: int = LISTING_ROW_LIMIT
) -> DataFrame:
    """Return the first ``lines`` best-year rows by ``series_id``, numbered in ``position``."""
    # The unpartitioned window is safe because it runs after the limit.
    position = F.row_number().over(Window.orderBy(F.asc_nulls_last("series_id")))
    return first_rows(best_years, lines, ["series_id"]).select(
        position.alias("position"), "*"
    )


def best_complete_year(current: DataFrame) -> DataFrame:
    """Return each series' best year among those with all four quarters, twelve months or A01."""

    def sum_if_complete(periods: list[str]) -> Column:
        value = F.when(F.col("period").isin(periods), F.col("value"))
        return F.when(F.count(value) == len(periods), F.sum(value))

    totals = (
        repartition_by_series(filter_period_values(current))
        .groupBy("series_id", "year")
        .agg(F.coalesce(*map(sum_if_complete, CALENDARS)).alias("value"))
        .filter(F.col("value").isNotNull())
        .withColumn(
            "complete_years", F.count("*").over(Window.partitionBy("series_id"))
        )
    )
    return select_best_year(totals)


def top_series_per_year(current: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` series by total for each survey and year, ranked in ``position``."""
    totals = group_sum(filter_period_values(current), ["series_id", "year"], "value")
    totals = totals.select(
        survey_code(), "year", "series_id", F.col("value").alias("total")
    )
    order_by = [F.desc("total"), F.asc("series_id")]
    ranked = rank_per_group(totals, ["survey", "year"], order_by, top_n, "position")
    return ranked.select("survey", "year", "position", "series_id", "total")


def compute_range_stats(
    current: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min and max per series over a year range."""
    values = filter_between(
        filter_period_values(current), "year", first_year, last_year
    )
    return values.groupBy("series_id").agg(
        F.count("*").alias("value_count"),
        safe_divide(F.sum("value"), F.count("*")).alias("mean_value"),
        sample_stddev(F.col("value")).alias("stddev_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def compute_year_over_year(current: DataFrame) -> DataFrame:
    """Add the same period's value from exactly one year earlier, and the year-over-year change."""
    window = Window.partitionBy("series_id", "period").orderBy("year")
    previous = F.when(
        F.lag("year").over(window) == F.col("year") - 1, F.lag("value").over(window)
    )
    return (
        current.filter(F.col("value").isNotNull())
        .withColumn("previous_value", previous)
        .withColumn("change", F.col("value") - F.col("previous_value"))
        .withColumn(
            "change_percent",
            safe_divide(100 * F.col("change"), F.abs("previous_value")),
        )
    )
