"""Data quality checks and profiling for time series."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statmirror.functions.numbers import safe_divide
from statmirror.functions.reuse import prevent_filter_pushdown
from statmirror.operators.series import (
    ANNUAL_AVERAGES,
    CALENDARS,
    KEY_COLUMNS,
    repartition_by_series,
    select_rows_with_full_key,
    filter_period_values,
    survey_code,
)

# Scale factor: values are published to three decimal places.
THOUSANDTHS = 1000

# 2**14 HyperLogLog registers give a standard error of 0.8%, so a 5% error is six standard errors.
SKETCH_SIZE_LOG2 = 14

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
QUANTILE_ACCURACY = 1_000


def find_coverage_gaps(current: DataFrame) -> DataFrame:
    """Find ranges of missing quarters, months or years between a series' non-null values."""
    periods_per_year = F.col("per_year")
    period_index = F.col("slot")
    previous_index = F.col("before")
    window = Window.partitionBy("series_id", "calendar").orderBy("slot")
    gaps = (
        current.filter(
            F.col("value").isNotNull() & F.col("period").isin(*chain(*CALENDARS))
        )
        .withColumn("calendar", _calendar())
        .withColumn("per_year", _periods_per_year())
        .withColumn(
            "slot",
            F.col("year") * periods_per_year
            + F.substring("period", 2, 2).cast("int")
            - 1,
        )
        .withColumn("before", F.lag("slot").over(window))
        .filter(period_index - previous_index > 1)
    )

    def decode_period_index(index: Column, prefix: str) -> list[Column]:
        period = F.format_string("%s%02d", "calendar", index % periods_per_year + 1)
        year = (index / periods_per_year).cast("int")
        return [year.alias(f"{prefix}_year"), period.alias(f"{prefix}_period")]

    return gaps.select(
        "series_id",
        *decode_period_index(previous_index + 1, "from"),
        *decode_period_index(period_index - 1, "to"),
        (period_index - previous_index - 1).alias("missing"),
    )


def find_annual_average_mismatches(current: DataFrame) -> DataFrame:
    """Find published annual averages that differ from a complete year's mean by more than 0.001."""
    is_average = F.col("period").isin(*ANNUAL_AVERAGES)
    is_subannual = F.col("period").isin(*chain(*ANNUAL_AVERAGES.values()))
    # Repartition first: each year's periods are spread across the input partitions, so a partial
    # aggregation would keep a buffer in memory for nearly every row.
    yearly_stats = (
        repartition_by_series(
            current.filter(F.col("value").isNotNull() & (is_average | is_subannual))
        )
        .groupBy("series_id", "year", _calendar().alias("calendar"))
        .agg(
            F.max(F.when(is_average, F.col("value"))).alias("published"),
            F.sum(F.when(is_subannual, F.col("value"))).alias("total"),
            F.count_if(is_subannual).cast("int").alias("members"),
        )
    )
    # Multiply both sides by the period count instead of dividing, to keep the comparison exact.
    period_count = F.col("members")
    scaled_diff = F.col("published") * period_count - F.col("total")
    is_mismatch = (period_count == _periods_per_year()) & (
        F.abs(scaled_diff) * THOUSANDTHS > period_count
    )
    return yearly_stats.filter(is_mismatch).select(
        "series_id",
        "year",
        F.format_string("%s%02d", "calendar", period_count + 1).alias("period"),
        "published",
        safe_divide(F.col("total"), period_count).alias("computed"),
        safe_divide(scaled_diff, period_count).alias("difference"),
    )


def find_outliers(
    current: DataFrame, mad_threshold: int = 10, min_values: int = 12
) -> DataFrame:
    """Find values more than ``mad_threshold`` median absolute deviations from the series median.

    Values are scaled to whole thousandths, which a double represents exactly.
    """
    window = Window.partitionBy("series_id")
    scaled = (F.col("value") * THOUSANDTHS).cast("double")
    abs_deviation = F.abs(scaled - F.col("median"))
    return (
        repartition_by_series(filter_period_values(current))
        .withColumns(
            {
                "values": F.count("*").over(window),
                "median": F.median(scaled).over(window),
            }
        )
        .filter(F.col("values") >= min_values)
        .withColumn("deviation", F.median(abs_deviation).over(window))
        .filter(
            (F.col("deviation") > 0)
            & (abs_deviation > mad_threshold * F.col("deviation"))
        )
        .select(
            *KEY_COLUMNS,
            "value",
            (F.col("median") / THOUSANDTHS).alias("median"),
            (F.col("deviation") / THOUSANDTHS).alias("deviation"),
        )
    )


def estimate_series_counts(observations: DataFrame) -> DataFrame:
    """Compute the exact row count and approximate distinct series count per year and period."""
    sketch = F.hll_sketch_agg("series_id", SKETCH_SIZE_LOG2)
    return (
        select_rows_with_full_key(observations)
        .groupBy("year", "period")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_estimate(sketch).alias("series_estimate"),
        )
    )


def estimate_value_quantiles(observations: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of ``value`` per survey and year."""
    levels = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    values = prevent_filter_pushdown(
        observations.select(survey_code(), "year", F.col("value").cast("double"))
    )
    quantiles = F.percentile_approx("value", list(levels.values()), QUANTILE_ACCURACY)
    return (
        values.dropna()
        .filter(F.col("survey") != "")
        .groupBy("survey", "year")
        .agg(
            F.count("*").alias("value_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(levels)),
        )
    )


def _calendar() -> Column:
    return F.substring("period", 1, 1)


def _periods_per_year() -> Column:
    return F.coalesce(
        *(
            F.when(F.col("calendar") == periods[0][0], len(periods))
            for periods in CALENDARS
        )
    )
