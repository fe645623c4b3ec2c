"""Test exact queries against SQL or Python references on sample, edge-case and empty tables."""

from __future__ import annotations

import importlib
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from statmirror.plans.catalog import named_queries
from statmirror.sources.tables import SCHEMAS
from tests.brute_force import ReferenceQueries, world
from tests.support import assert_matches_sql, assert_rows, write_tables

QUERIES = named_queries()

# These are tested separately because their results are approximate or only partly specified.
TESTED_ELSEWHERE = {
    "approx_distinct_series",
    "approx_value_quantiles",
    "approx_reply_latency",
    "forecast_series",
    "predict_file_changes",
    "copy_objects",
}
EXACT_QUERIES = [name for name in QUERIES if name not in TESTED_ELSEWHERE]

# These use a different plan for large lookup tables or skewed keys.
SIZE_AWARE_QUERIES = [
    "export_joined_report",
    "population_revisions",
    "observation_revisions",
    "crawl_coverage",
    "detect_moved_files",
    "audit_mirror",
    "file_version_history",
    "failure_streaks",
    "find_stale_reports",
    "join_all_columns",
]


def get_reference_sql(name: str) -> str | None:
    sql_module = importlib.import_module(f"{QUERIES[name].__module__}_sql")
    return getattr(sql_module, name.upper(), None)


def check(spark, name: str, tables: str) -> None:
    result_df = QUERIES[name](spark, tables)
    if hasattr(ReferenceQueries, name):
        assert_rows(result_df, getattr(world(tables), name)())
    else:
        assert_matches_sql(result_df, tables, get_reference_sql(name))


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ()))


@pytest.fixture(scope="module", params=["sample_tables", "awkward", "empty_tables"])
def checks(spark, request) -> dict[str, Future]:
    """Return completed futures for the selected checks, run concurrently as the jobs are small."""
    tables = request.getfixturevalue(request.param)
    selected_tests = [
        item for item in request.session.items if "checks" in item.fixturenames
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    with ThreadPoolExecutor(4) as executor:
        return {
            name: executor.submit(check, spark, name, tables) for name in query_names
        }


@pytest.mark.parametrize("name", SIZE_AWARE_QUERIES)
def test_large_data_plan_matches_reference(spark, awkward, as_if_large, name):
    check(spark, name, awkward)


@pytest.mark.parametrize("name", sorted(TESTED_ELSEWHERE))
def test_inexact_queries_handle_empty_tables(spark, empty_tables, name):
    assert QUERIES[name](spark, empty_tables).isEmpty()
