"""Test cleaning, sorting and the three reports on datasets small enough to verify by hand."""

from __future__ import annotations

import pytest

from statmirror.operators import cleaning, relational
from statmirror.operators.population import population_stats
from statmirror.operators.series import best_year_listing, best_year_per_series
from statmirror.operators.series_population import join_series_with_population
from tests.support import assert_rows


@pytest.fixture
def series(spark):
    rows = [
        ("A", 2013, "Q01", 1.5),
        ("A", 2013, "Q02", 2.5),
        ("A", 2014, "Q01", 3.0),
        ("A", 2014, "Q02", 1.0),
        ("A", 2020, "Q01", 0.5),
        ("B", 2013, "Q01", -2.0),
        ("B", 2014, "Q01", None),
        ("B", 2015, "Q01", float("nan")),
        ("C", 2015, "Q01", 1.0),
        ("C", 2015, "Q05", 4.0),
        ("C", 2016, "Q01", 3.0),
        (None, 2016, "Q01", None),
    ]
    return spark.createDataFrame(
        rows, "series_id string, year int, period string, value double"
    )


@pytest.fixture
def population(spark):
    values = [990, 1000, 1010, 1030, 1060, 1100, 1150, 1200]
    return spark.createDataFrame(
        list(enumerate(values, 2012)), "year int, population bigint"
    )


def test_best_year_breaks_ties_by_earliest_year_and_ranks_missing_totals_last(series):
    expected = [
        ("A", 2013, 4.0),
        ("B", 2013, -2.0),
        ("C", 2015, 5.0),
        (None, 2016, None),
    ]
    assert_rows(best_year_per_series(series), expected)


def test_best_year_listing_respects_line_limit(series):
    listing_df = best_year_listing(best_year_per_series(series), lines=2)
    assert_rows(listing_df, [(1, "A", 2013, 4.0), (2, "B", 2013, -2.0)])


def test_population_stats_uses_sample_stddev(population):
    stats_df = population_stats(population, formatted=True)
    assert_rows(
        stats_df.select("records", "mean_text", "stddev_text"),
        [(6, "1,058.33", "57.76")],
    )
    assert_rows(population_stats(population, 2012, 2012), [(1, 990.0, None)])
    assert_rows(population_stats(population, 1900, 1901), [(0, None, None)])


def test_join_drops_years_without_population(series, population):
    joined_df = join_series_with_population(series, population, "A", "Q01")
    assert_rows(
        joined_df, [("A", 2013, "Q01", 1.5, 1000), ("A", 2014, "Q01", 3.0, 1010)]
    )


def test_clean_table_normalizes_column_names_and_values_idempotently(spark):
    raw_df = spark.createDataFrame(
        [("\t A ", "  ", None, 1)], "a string, b string, c string, d int"
    )
    cleaned_df = cleaning.clean_table(raw_df.toDF(" Nation ID ", "a  b", "x.y", "`N`"))
    for df in (cleaned_df, cleaning.clean_table(cleaned_df)):
        assert df.columns == ["nation_id", "a__b", "x.y", "`n`"]
        assert_rows(df, [("A", "", None, 1)])


def test_normalize_columns_rejects_name_collisions(spark):
    with pytest.raises(ValueError, match="'year'"):
        cleaning.normalize_columns(spark.createDataFrame([(1, 2)], ["Year", " year"]))


def test_sorting_puts_nulls_last_in_both_directions(spark):
    expected = [(1, 9), (1, 2), (1, None), (2, 0), (None, 5)]
    df = spark.createDataFrame(expected[::-1], "a int, b int")
    assert relational.sort_rows(df, ["a", "b"], [True, False]).collect() == expected
    assert (
        relational.first_rows(df, 2, ["a", "b"], [True, False]).collect()
        == expected[:2]
    )
