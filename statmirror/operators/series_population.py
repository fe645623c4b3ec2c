"""Reports that join time series to population data by year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmirror.functions.numbers import safe_divide, has_multiple_values
from statmirror.functions.reuse import prevent_filter_pushdown
from statmirror.operators.population import yearly_population
from statmirror.operators.relational import filter_equals, group_sum, join_on_key
from statmirror.operators.series import (
    KEY_COLUMNS,
    repartition_by_series,
    filter_period_values,
    select_best_year,
)

# Default series and period for the joined report.
REPORT_SERIES_ID = "PRS30006032"
REPORT_PERIOD = "Q01"

_WIDE_COLUMNS = {
    "Q01": "q1",
    "Q02": "q2",
    "Q03": "q3",
    "Q04": "q4",
    "Q05": "annual_average",
}


def join_series_with_population(
    series: DataFrame,
    population_records: DataFrame,
    series_id: str = REPORT_SERIES_ID,
    period: str = REPORT_PERIOD,
    by: Sequence[str] = (),
) -> DataFrame:
    """Join the rows of one series and period to all population records for the same year."""
    filtered = filter_equals(series, series_id=series_id, period=period)
    joined = join_on_key(
        filtered, population_records.select(*by, "year", "population"), [*by, "year"]
    )
    return joined.select(*by, *KEY_COLUMNS, "value", "population")


def join_all_series_with_population(
    observations: DataFrame, population_records: DataFrame
) -> DataFrame:
    """Join every observation to all population records for the same year."""
    left_cols = [*KEY_COLUMNS, "value", "footnote_codes", "release_id"]
    right_cols = ["nation_id", "nation", "population"]
    joined = join_on_key(
        prevent_filter_pushdown(observations.select(*left_cols)),
        population_records.select("year", *right_cols),
    )
    return joined.select(*left_cols, *right_cols)


def compute_join_coverage(
    series: DataFrame, population_records: DataFrame
) -> DataFrame:
    """Return the join's input and output row counts and match status for each year."""
    combined = series.select("year", F.lit(True).alias("is_series")).unionByName(
        population_records.select("year", F.lit(False).alias("is_series"))
    )
    counts = combined.groupBy("year").agg(
        F.count_if("is_series").alias("observation_rows"),
        F.count_if(~F.col("is_series")).alias("population_records"),
    )
    left_count = F.col("observation_rows")
    right_count = F.col("population_records")
    is_null_year = F.isnull("year")
    status = (
        F.when(is_null_year, "no_year")
        .when(right_count == 0, "no_population")
        .when(left_count == 0, "no_series")
        .when(right_count > 1, "multiplied")
        .otherwise("matched")
    )
    joined_count = F.when(is_null_year, 0).otherwise(left_count * right_count)
    return counts.withColumns({"joined_rows": joined_count, "status": status})


def best_year_per_capita(
    current: DataFrame, population_records: DataFrame
) -> DataFrame:
    """Return the year with the largest total per million people for each series."""
    totals = group_sum(
        repartition_by_series(filter_period_values(current)),
        ["series_id", "year"],
        "value",
    )
    per_capita = _with_population(totals, population_records, "inner").select(
        "series_id",
        "year",
        F.col("value").alias("total"),
        "population",
        safe_divide(F.col("value") * 1_000_000, F.col("population")).alias(
            "per_million"
        ),
    )
    return select_best_year(per_capita, "per_million")


def pivot_quarters(current: DataFrame, population_records: DataFrame) -> DataFrame:
    """Pivot quarters and the annual average to one row per series and year, and add population."""
    period = F.col("period")
    pivot_exprs = [
        F.max(F.when(period == code, F.col("value"))).alias(name)
        for code, name in _WIDE_COLUMNS.items()
    ]
    pivoted = (
        current.filter(period.isin(*_WIDE_COLUMNS))
        .groupBy("series_id", "year")
        .agg(*pivot_exprs)
    )
    joined = _with_population(pivoted, population_records, "left")
    return joined.select(*pivoted.columns, "population")


def correlation(
    current: DataFrame,
    population_records: DataFrame,
    period: str = REPORT_PERIOD,
    min_years: int = 3,
) -> DataFrame:
    """Compute the Pearson correlation between each series' ``period`` values and population.

    The correlation is null if either variable is constant.
    """
    joined = _with_population(
        filter_equals(current, period=period).dropna(), population_records, "inner"
    )
    value = F.col("value")
    population = F.col("population")
    both_vary = has_multiple_values(value) & has_multiple_values(population)
    stddev_product = F.when(both_vary, F.stddev_pop(value) * F.stddev_pop(population))
    correlations = joined.groupBy("series_id").agg(
        F.count("*").alias("years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        safe_divide(F.covar_pop(value, population), stddev_product).alias(
            "correlation"
        ),
    )
    return correlations.filter(F.col("years") >= min_years)


def _with_population(
    rows: DataFrame, population_records: DataFrame, how: str
) -> DataFrame:
    """Join the yearly population to ``rows`` using a broadcast join.

    Years have four digits, so the broadcast side has at most 10,000 rows of two numeric columns.
    """
    return rows.join(F.broadcast(yearly_population(population_records)), "year", how)
