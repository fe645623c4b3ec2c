"""Test that physical plans keep the optimizations needed for large datasets."""

from __future__ import annotations

import re

import pytest

from statmirror.plans.catalog import named_queries
from tests.support import get_physical_plan

QUERIES = named_queries()

MAX_SHUFFLES = {
    "best_year_per_series": 2,
    "yearly_totals": 1,
    "distinct_series_periods": 1,
    "year_over_year_change": 2,
    "best_complete_year": 2,
    "observation_revisions": 1,
    "population_growth": 1,
    "project_population": 1,
    "series_coverage_gaps": 2,
    "series_outliers": 2,
    "forecast_series": 2,
    "validate_series_files": 2,
    "resolve_links": 1,
    "probe_versions": 1,
    "file_version_history": 1,
    "failure_streaks": 1,
    "duplicate_objects": 1,
}


@pytest.mark.parametrize(("name", "shuffles"), MAX_SHUFFLES.items())
def test_query_runs_in_jvm_within_shuffle_limit(spark, sample_tables, name, shuffles):
    plan = get_physical_plan(QUERIES[name](spark, sample_tables))
    assert not re.search("EvalPython|MapIn|Cartesian|NestedLoop|SinglePartition", plan)
    assert plan.count("Exchange hashpartitioning") <= shuffles


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("best_year_per_series", "footnote_codes"),
        ("series_outliers", "footnote_codes"),
        ("approx_distinct_series", "value"),
        ("probe_versions", "body"),
        ("classify_responses", "body"),
        ("summarize_outcomes", "url"),
    ],
)
def test_unused_columns_are_pruned(spark, sample_tables, name, column):
    schemas = re.findall(
        "ReadSchema: (.*)", get_physical_plan(QUERIES[name](spark, sample_tables))
    )
    assert schemas and not any(f"{column}:" in schema for schema in schemas)


def test_republished_observations_are_deduplicated_before_shuffle(spark, sample_tables):
    plan = get_physical_plan(QUERIES["series_range_stats"](spark, sample_tables))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)
