"""Forecast series values and file changes, each evaluated on held-out data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statmirror.operators.series import repartition_by_series, filter_period_values
from statmirror.operators.skew import Lookup, join_lookup
from statmirror.operators.sync_log import is_outcome, deduplicate_entries

# Bounds on the correlation between checks of the same file. At 0 a file's own history would be
# ignored, and at 1 a single check would determine its probability.
_MIN_CORRELATION, _MAX_CORRELATION = 0.01, 0.9


def symmetric_error(forecast: Column, actual: Column) -> Column:
    """Return the symmetric relative error, from 0 to 1, or 0 if both values are 0."""
    scale = F.abs(forecast) + F.abs(actual)
    return F.when(scale == 0, 0.0).otherwise(
        F.try_divide(F.abs(forecast - actual), scale)
    )


def forecast_series(observations: DataFrame, year: int) -> DataFrame:
    """Forecast ``year`` from earlier years, for each period with a value in the previous year.

    Each series uses whichever of three models has the lowest historical error:

    * drift: the period's last value, extrapolated by the series' median yearly change;
    * robust drift: the median of its last three values, extrapolated likewise, to ignore a spike;
    * level: the median of the whole series, for series that only fluctuate around it.

    ``actual`` is the observed value for ``year``, if known. It is not used in the forecast.
    """
    series_window = Window.partitionBy("series_id")
    year_window = Window.partitionBy("series_id", "period").orderBy("year")
    past, trend_offset = F.col("past"), F.col("rise")
    slope = (past - F.lag(past).over(year_window)) / (
        F.col("year") - F.lag("year").over(year_window)
    )
    median_slope = F.coalesce(F.median("step").over(series_window), F.lit(0.0))
    # "rise" is the trend offset from a row's year to the forecast year. "moved" holds the row's
    # value and its three lags, each with its own trend offset added.
    history = (
        repartition_by_series(filter_period_values(observations))
        .filter(F.col("year") <= year)
        .withColumn("past", F.when(F.col("year") < year, F.col("value").cast("double")))
        .withColumns({"step": slope, "actual": F.lead("value").over(year_window)})
        .withColumns(
            {
                "rise": median_slope * (year - F.col("year")),
                "level": F.median(past).over(series_window),
            }
        )
        .withColumn(
            "moved",
            F.array(
                *(F.lag(past + trend_offset, lag).over(year_window) for lag in range(4))
            ),
        )
    )

    def predict_all(start_lag: int, offset: Column) -> Column:
        """Return each model's prediction from lag ``start_lag`` on, less ``offset`` for drift."""
        lagged = [F.col("moved")[lag] for lag in range(start_lag, start_lag + 3)]
        median = (
            lagged[0] + lagged[1] + lagged[2] - F.greatest(*lagged) - F.least(*lagged)
        )
        predictions = F.array(
            lagged[0] - offset, F.coalesce(median, lagged[0]) - offset, "level"
        )
        return F.when(lagged[0].isNotNull(), predictions)

    def score_model(model_index: int) -> Column:
        error = F.avg(symmetric_error(F.col("fits")[model_index], past)).over(
            series_window
        )
        return F.struct(error.alias("error"), F.lit(model_index).alias("model"))

    return (
        history.withColumn("fits", predict_all(1, trend_offset))
        .withColumn("model", F.least(*map(score_model, range(3)))["model"])
        .filter(F.col("year") == year - 1)
        .withColumn("forecast", F.get(predict_all(0, F.lit(0)), "model"))
        .select("series_id", "period", "forecast", "actual")
    )


def predict_file_changes(log: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the ``probability`` that a file needs copying, for each check from ``cutoff`` on.

    The model is beta-binomial: a file's copy rate before the cutoff is shrunk toward the global
    rate. The prior strength is estimated from the variation between files. ``changed`` is the
    observed outcome.
    """
    before_cutoff = F.col("logged_at") < F.lit(cutoff.isoformat()).cast("timestamp_ntz")
    checks = log.filter(is_outcome("copied", "skipped"))
    train_checks, test_checks = (
        deduplicate_entries(
            checks.filter(condition), "url", is_outcome("copied").alias("changed")
        )
        for condition in (before_cutoff, ~before_cutoff)
    )
    file_stats = train_checks.groupBy("url").agg(
        F.count("*").cast("double").alias("checks"),
        F.count_if("changed").cast("double").alias("copies"),
    )
    history = Lookup.measure(file_stats)
    prior_mean, prior_weight = _fit_prior(history.rows)
    probability = (F.col("copies") + prior_mean * prior_weight) / (
        F.col("checks") + prior_weight
    )
    with_history = join_lookup(test_checks, history, ["url"])
    return with_history.select(
        "entry_id", "url", "changed", probability.alias("probability")
    )


def _fit_prior(file_stats: DataFrame) -> tuple[float, float]:
    """Estimate the prior's mean copy rate and pseudo-count by the method of moments."""
    checks, copies = F.col("checks"), F.col("copies")
    copy_rate, pair_rate = file_stats.agg(
        F.try_divide(F.sum(copies), F.sum(checks)),
        F.try_divide(F.sum(copies * (copies - 1)), F.sum(checks * (checks - 1))),
    ).first()
    if pair_rate is None or copy_rate in (0, 1):
        return copy_rate or 0.0, 1.0
    correlation = (pair_rate - copy_rate**2) / (copy_rate * (1 - copy_rate))
    return copy_rate, 1 / min(max(correlation, _MIN_CORRELATION), _MAX_CORRELATION) - 1
