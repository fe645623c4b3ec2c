"""Test edge-case handling and shuffle behavior of the series history checks."""

from __future__ import annotations

import re
from datetime import datetime

import pytest

from statmirror.operators.skew import HOT_KEY_ROWS_SETTING
from statmirror.plans import series
from statmirror.session import changed_settings
from tests.support import (
    assert_rows,
    get_physical_plan,
    measure_shuffle_bytes,
    write_tables,
)


def day(day_of_month: int) -> datetime:
    return datetime(2024, 1, day_of_month)


def line(series_id, year, period, value, release: int = 1) -> tuple:
    """Build a synthetic raw observation, using `release` as both the release ID and its day."""
    return series_id, year, period, value, None, release, day(release)


def make_quarterly_rows(series_id, year, *values) -> list[tuple]:
    return [line(series_id, year, f"Q0{n}", value) for n, value in enumerate(values, 1)]


def test_annual_average_check_aggregates_only_after_final_shuffle(spark, sample_tables):
    plan = get_physical_plan(series.annual_average_check(spark, sample_tables))
    last_stage, *earlier_stages = plan.split("Exchange hashpartitioning")
    assert "Aggregate" in last_stage and len(earlier_stages) <= 2
    assert not any("Aggregate" in stage for stage in earlier_stages)


def test_annual_average_check_uses_only_latest_numeric_values_with_complete_keys(
    spark, tmp_path
):
    mismatched_values = ("1", "2", "3", "4", "9")
    rows = [
        *make_quarterly_rows("twice", "2020", *mismatched_values) * 2,
        *make_quarterly_rows("corrected", "2020", *mismatched_values),
        line("corrected", "2020", "Q05", "2.501", release=2),
        *make_quarterly_rows("withdrawn", "2020", *mismatched_values),
        line("withdrawn", "2020", "Q02", None, release=2),
        *make_quarterly_rows("unreadable", "2020", "1", "2", "-", "4", "9"),
        *make_quarterly_rows(None, "2020", *mismatched_values),
        *make_quarterly_rows(" ", "2020", *mismatched_values),
        *make_quarterly_rows("twice", None, *mismatched_values),
        line("twice", "2020", None, "7"),
        line("twice", "2020", "q01", "7"),
        line("twice", "2020", "M13", "7"),
    ]
    mismatches_df = series.annual_average_check(
        spark, write_tables(tmp_path, observations=rows)
    )
    assert_rows(mismatches_df, [("twice", 2020, "Q05", 9.0, 2.5, 6.5)])


def test_revisions_use_one_shuffle_by_series_and_one_sort(spark, sample_tables):
    plan = get_physical_plan(series.observation_revisions(spark, sample_tables))
    assert re.search(
        r"Exchange hashpartitioning\(series_id#\d+, (_salt#\d+, )?\d+\)", plan
    )
    assert (
        plan.count("Exchange") == plan.count("Sort [") == 1
        and "HashAggregate" not in plan
    )


def test_hot_key_adds_no_shuffle_for_other_keys(spark, tmp_path):
    series_years = [
        (f"S{n // 30}", str(1990 + n % 30), *map(str, range(n, n + 4)))
        for n in range(9000)
    ]
    rows = [
        row for series_year in series_years for row in make_quarterly_rows(*series_year)
    ]
    rows += [
        line("hot", "2020", "Q01", str(n), release=1 + n % 20) for n in range(1000)
    ]
    tables = write_tables(tmp_path, observations=rows)

    def get_shuffle_bytes(hot_key_rows: int) -> int:
        with changed_settings(spark, {HOT_KEY_ROWS_SETTING: str(hot_key_rows)}):
            return measure_shuffle_bytes(
                spark, series.observation_revisions(spark, tables).collect
            )

    assert get_shuffle_bytes(hot_key_rows=900) < 1.2 * get_shuffle_bytes(
        hot_key_rows=len(rows)
    )


@pytest.mark.parametrize(
    "settings",
    [{"spark.sql.shuffle.partitions": "1"}, {}, {HOT_KEY_ROWS_SETTING: "3"}],
    ids=["whole series", "spread series", "hot keys"],
)
def test_edge_case_revisions_are_independent_of_skew_handling(
    spark, tmp_path, settings
):
    def make_release_rows(series_id, year, period, *values) -> list[tuple]:
        return [
            line(series_id, year, period, value, n) for n, value in enumerate(values, 1)
        ]

    rows = [
        *make_release_rows("A", "2020", "Q01", "1", "1.0", "4", "4") * 2,
        *make_release_rows("A", "2020", "Q02", None, "2", "-"),
        *make_release_rows("A", "2020", "Q03", None, "NaN"),
        *make_release_rows("B", "2020", "q1", "5", "3"),
        line(" B ", "2020", "q1", "7", release=2),
        line("B", "2020", "q1", None, release=2),
        line("C", "2020", "A01", "1"),
        ("C", "2020", "A01", "2", None, 0, day(1)),
        *make_release_rows(None, "2020", "Q01", "1", "2"),
        *make_release_rows("D", None, "Q01", "1", "2"),
        *make_release_rows("D", "2020", "", "1", "2"),
    ]
    with changed_settings(spark, settings):
        revisions_df = series.observation_revisions(
            spark, write_tables(tmp_path, observations=rows)
        )
    assert_rows(
        revisions_df,
        [
            ("A", 2020, "Q01", 4, 1, 1.0, 4.0, 3.0, day(3)),
            ("A", 2020, "Q02", 3, 2, None, None, None, day(3)),
            ("B", 2020, "q1", 2, 1, 5.0, 7.0, 2.0, day(2)),
            ("C", 2020, "A01", 2, 1, 2.0, 1.0, 1.0, day(1)),
        ],
    )
