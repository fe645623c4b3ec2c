from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from statmirror.llm.components import connected_components
from statmirror.llm.frames import with_row_index, with_exclusive_cumsum
from statmirror.llm.labels import deduplicate_labels, sample_examples
from statmirror.session import changed_settings
from tests.llm.support import labels, find_connected_components
from tests.support import assert_rows


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, node) for node in range(500, 800)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(150)
    ]
    component_by_node = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(
        spark.createDataFrame([*edges, (1, None)], "a long, b long")
    )
    assert_rows(
        result_df, [pair for pair in component_by_node.items() if pair[0] != pair[1]]
    )


def test_exclusive_cumsum_matches_window_sum(spark):
    df = spark.range(20_000).selectExpr(
        "id", "least(id % 9, 2) AS key", "xxhash64(id) AS draw"
    )
    expected_total = F.sum("id").over(
        Window.partitionBy("key").orderBy("draw")
    ) - F.col("id")
    result_df = with_exclusive_cumsum(df, "total", F.col("id"), "key", "draw")
    assert_rows(
        result_df.select("id", "total"), df.select("id", expected_total).collect()
    )


def test_row_index_is_contiguous_across_partitions(spark):
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        indexed_df = with_row_index(spark.range(1000), "position", F.desc("id"))
    assert_rows(indexed_df, [(row_id, 999 - row_id) for row_id in range(1000)])


def test_deduplicate_labels_drops_null_and_conflicting_labels(spark):
    rows = [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (None, 1), (4, 0), (4, None)]
    assert_rows(deduplicate_labels(labels(spark, rows)), [(1, 1), (4, 0)])


def test_balanced_sample_respects_limit_and_keeps_minority_class(spark):
    label_expr = "CASE WHEN id < 5 THEN 'rare' WHEN id < 500 THEN 'some' ELSE 'most' END AS label"
    df = spark.range(5000).selectExpr("id AS doc_id", "'a' AS text", label_expr)
    label_counts = Counter(
        row.label for row in sample_examples(df, df, 205, balanced=True).collect()
    )
    assert (
        label_counts.total() == 205
        and label_counts["rare"] == 5
        and 75 < label_counts["some"] < 125
    )
