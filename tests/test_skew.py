"""Test that skew-aware operators return correct results and spread hot keys across partitions."""

from __future__ import annotations

import random
import statistics
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from statmirror.operators import skew
from statmirror.session import changed_settings
from tests.support import assert_rows, get_physical_plan


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame where half of the rows have key 0 and some have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 7 != 0, F.col("id") % 50)
    return spark.range(4000).select(key.alias("key"), "id")


@pytest.fixture
def lookup(spark):
    rows = [(0, "a"), (0, "b"), (1, "c"), (None, "d"), (99, "e")]
    return spark.createDataFrame(rows, "key bigint, name string")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(lopsided, lookup, as_if_large, how):
    salted_df = skew.join_lookup(lopsided, lookup, ["key"], how)
    assert "_salt" in get_physical_plan(salted_df)
    assert_rows(salted_df, lopsided.join(lookup, "key", how).collect())


def test_salted_join_spreads_hot_key_across_partitions(
    spark, lopsided, lookup, as_if_large
):
    with changed_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = skew.join_lookup(lopsided, lookup, ["key"]).select(
            "key", F.spark_partition_id()
        )
        assert joined_df.filter("key = 0").distinct().count() >= 4


def test_small_lookup_join_avoids_shuffle(lopsided, lookup):
    assert "hashpartitioning" not in get_physical_plan(
        skew.join_lookup(lopsided, lookup, ["key"])
    )


def test_prefix_join_matches_only_whole_path_segments(spark):
    keys = ["a/x", "a/b/x", "a2/x", "a", "a/", "/x", "a//x", "A/x", ""]
    prefixes = ["a/", "a/b/", "/", "a//", "z/"]
    keys_df = spark.createDataFrame([(key,) for key in keys], "key string")
    prefixes_df = spark.createDataFrame(
        [(prefix,) for prefix in prefixes], "prefix string"
    )
    assert_rows(
        skew.join_on_prefix(keys_df, "key", prefixes_df, "prefix"),
        [
            (prefix, key)
            for key in keys
            for prefix in prefixes
            if key.startswith(prefix)
        ],
    )


def test_window_lag_and_running_count_span_hot_key_buckets(spark, as_if_large):
    rng = random.Random(2)
    start = datetime(2024, 3, 1)
    timestamps = [start + timedelta(seconds=20 * rng.randrange(30)) for _ in range(300)]
    rows = [(rng.choice(["hot", f"cold{n}"]), ts, n) for n, ts in enumerate(timestamps)]
    df = spark.createDataFrame(rows, "key string, time timestamp_ntz, id bigint")
    window = skew.SkewAwareWindow(df, ["key"], "time", "id")
    df = window.with_previous(df).withColumn("previous", F.col("previous.id"))
    df = window.with_count_before(df, "even", F.col("id") % 2 == 0)

    def build_expected_row(row: tuple) -> tuple:
        prior_ids = [
            other[2] for other in sorted(rows) if other[0] == row[0] and other < row
        ]
        return (
            *row,
            prior_ids[-1] if prior_ids else None,
            sum(row_id % 2 == 0 for row_id in prior_ids),
        )

    assert_rows(df, map(build_expected_row, rows))


def test_window_colocates_small_groups_and_splits_skewed_group(spark, lopsided):
    df = lopsided.selectExpr(
        "key", "id % 101 AS part", "timestamp_seconds(id) AS time", "id"
    )
    with changed_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        window = skew.SkewAwareWindow(df, ["key", "part"], "time", "id", group=["key"])
        key_partitions_df = (
            window.gather(df).select("key", F.spark_partition_id()).distinct()
        )
        partitions_per_key = dict(key_partitions_df.groupBy("key").count().collect())
    assert partitions_per_key.pop(0) >= 4 and set(partitions_per_key.values()) == {1}


def test_medians_are_exact_within_and_across_buckets(spark):
    rng = random.Random(3)
    groups = {
        group: [rng.randint(-spread, spread) for _ in range(rng.randint(1, 12))]
        for group, spread in enumerate([2, 10**5, 10**11] * 40)
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    medians_df = skew.exact_median(
        spark.createDataFrame(rows, "g int, value bigint"), ["g"], "value"
    )
    assert_rows(
        medians_df,
        [(g, float(statistics.median(values))) for g, values in groups.items()],
    )
