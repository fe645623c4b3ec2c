"""Test that estimates meet their error bounds and models beat baselines on held-out data."""

from __future__ import annotations

import math
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from statmirror.operators import forecasting
from statmirror.plans import crawl, inputs, inputs_sql, series, sync_log
from statmirror.sources.tables import read_table
from tests.support import assert_rows, run_sql

CHECKS = (
    f"(SELECT * FROM {inputs_sql.LOG_ENTRIES} WHERE outcome IN ('copied', 'skipped'))"
)
TRAINING = f"(SELECT * FROM {CHECKS} WHERE logged_at < '2024-03-12')"


def groups(tables: str, sql: str) -> dict:
    return {tuple(key): values for *key, values in run_sql(tables, sql)[1]}


def assert_quantiles(
    values: list, estimates: tuple, levels: list[float], tolerance: float
) -> None:
    assert list(estimates) == sorted(estimates)
    for estimate, level in zip(estimates, levels, strict=True):
        assert estimate in values
        assert sum(value < estimate for value in values) <= (level + tolerance) * len(
            values
        )
        assert sum(value <= estimate for value in values) >= (level - tolerance) * len(
            values
        )


def test_approx_distinct_series_is_within_five_percent(spark, tables):
    exact = groups(
        tables,
        f"SELECT year, period, list(series_id) FROM {inputs_sql.KEYED_OBSERVATIONS} GROUP BY ALL",
    )
    rows = series.approx_distinct_series(spark, tables).collect()
    assert sorted(row[:2] for row in rows) == sorted(exact)
    for year, period, row_count, estimate in rows:
        distinct_count = len(set(exact[year, period]))
        assert row_count == len(exact[year, period])
        assert estimate >= 1 and abs(estimate - distinct_count) <= max(
            2, 0.05 * distinct_count
        )


def test_value_quantile_rank_error_is_within_one_percent(spark, tables):
    exact = groups(
        tables,
        f"""SELECT series_id[:3], year, list(value::DOUBLE) FROM {inputs_sql.OBSERVATIONS}
            WHERE series_id <> '' AND year IS NOT NULL AND value IS NOT NULL GROUP BY ALL""",
    )
    rows = series.approx_value_quantiles(spark, tables).collect()
    assert sorted(row[:2] for row in rows) == sorted(exact)
    for row in rows:
        assert row.value_count == len(exact[row[:2]])
        assert_quantiles(exact[row[:2]], row[3:], [0.05, 0.5, 0.95], 0.01)


def test_latency_percentile_rank_error_is_within_tolerance(spark, tables):
    exact = groups(
        tables,
        """SELECT split_part(url, '/', 3), method, list(elapsed_ms) FROM file_replies
           WHERE elapsed_ms IS NOT NULL GROUP BY ALL""",
    )
    rows = crawl.approx_reply_latency(spark, tables).collect()
    assert sorted(row[:2] for row in rows) == sorted(exact)
    for row in rows:
        latencies, timeout_ms = exact[row[:2]], (
            30_000 if row.method == "GET" else 15_000
        )
        assert (row.replies, row.at_timeout) == (
            len(latencies),
            sum(ms >= timeout_ms for ms in latencies),
        )
        assert_quantiles(latencies, row[4:], [0.5, 0.95, 0.99], 0.002)


def test_forecast_is_finite_for_every_period_with_recent_value(spark, tables):
    forecasts_df = series.forecast_series(spark, tables)
    _, expected = run_sql(
        tables,
        f"""SELECT series_id, period, max(value) FILTER (year = 2023)
            FROM {inputs_sql.PERIOD_VALUES} GROUP BY ALL HAVING bool_or(year = 2022)""",
    )
    assert_rows(forecasts_df.drop("forecast"), expected)
    assert all(math.isfinite(row.forecast) for row in forecasts_df.collect())


def test_forecasts_outperform_naive_baseline(spark, sample_tables):
    def symmetric_error(forecast: float, actual: float) -> float:
        return abs(forecast - actual) / (abs(forecast) + abs(actual) or 1)

    prior_year_values = groups(
        sample_tables,
        f"""SELECT series_id, period, value::DOUBLE FROM {inputs_sql.PERIOD_VALUES}
            WHERE year = 2022""",
    )
    rows = series.forecast_series(spark, sample_tables).dropna().collect()
    baseline_error = fmean(
        symmetric_error(prior_year_values[row[:2]], row.actual) for row in rows
    )
    assert len(rows) >= 1000
    assert (
        fmean(symmetric_error(row.forecast, row.actual) for row in rows)
        <= 0.9 * baseline_error
    )


def test_forecasts_have_no_target_year_leakage(spark, awkward):
    current_df = inputs.read_current_values(spark, awkward)
    with_target_year_df, without_target_year_df = (
        forecasting.forecast_series(df, 2023).drop("actual")
        for df in (current_df, current_df.filter("year < 2023"))
    )
    assert_rows(with_target_year_df, without_target_year_df.collect())


def test_forecast_extrapolates_linear_trend(spark):
    rows = [("A", year, "A01", 2.0 * year) for year in (2015, 2016, 2019, 2021, 2022)]
    current_df = spark.createDataFrame(
        rows, "series_id string, year int, period string, value double"
    )
    assert forecasting.forecast_series(
        current_df, 2023
    ).first().forecast == pytest.approx(4046)


def test_predicts_probability_for_every_holdout_check_of_known_files(spark, tables):
    predictions_df = sync_log.predict_file_changes(spark, tables)
    _, expected = run_sql(
        tables,
        f"""SELECT entry_id, url, outcome = 'copied' FROM {CHECKS}
            WHERE logged_at >= '2024-03-12' AND url IN (SELECT url FROM {TRAINING})""",
    )
    assert_rows(
        predictions_df.filter("probability BETWEEN 0 AND 1").drop("probability"),
        expected,
    )


def test_change_predictions_outperform_base_rate(spark, sample_tables):
    _, [(base_rate,)] = run_sql(
        sample_tables, f"SELECT avg((outcome = 'copied')::INT) FROM {TRAINING}"
    )
    rows = sync_log.predict_file_changes(spark, sample_tables).collect()
    baseline_brier_score = fmean((base_rate - row.changed) ** 2 for row in rows)
    assert len(rows) >= 1000
    assert (
        fmean((row.probability - row.changed) ** 2 for row in rows)
        <= 0.8 * baseline_brier_score
    )


def test_change_predictions_have_no_label_leakage(spark, awkward):
    log_df = read_table(spark, awkward, "sync_log").filter(
        "outcome IN ('copied', 'skipped')"
    )
    is_holdout = F.expr("logged_at >= TIMESTAMP_NTZ '2024-03-12'")
    relabeled_df = log_df.withColumn(
        "outcome", F.when(is_holdout, "copied").otherwise(F.col("outcome"))
    )
    predictions_df, relabeled_predictions_df = (
        forecasting.predict_file_changes(df, sync_log.TRAINING_ENDS).drop("changed")
        for df in (log_df, relabeled_df)
    )
    assert_rows(predictions_df, relabeled_predictions_df.collect())
