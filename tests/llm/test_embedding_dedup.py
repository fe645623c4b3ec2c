from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from statmirror.llm import cover_tree, embedding_dedup, queries, queries_sql
from statmirror.llm.cover_tree import (
    CoverTree,
    chord_distance,
    find_similar_pairs,
    unit_vectors,
)
from statmirror.llm.embedding_dedup import (
    find_embedding_duplicates,
    find_duplicate_pairs,
)
from tests.llm.support import assert_matches_sql, find_connected_components
from tests.support import assert_rows

SCHEMA = "vec_id bigint, embedding array<double>"


def generate_clustered_vectors(seed, count, dimensions, n_clusters, noise):
    rng = np.random.default_rng(seed)
    centres = unit_vectors(rng.standard_normal((n_clusters, dimensions)))
    offsets = noise * rng.random((count, 1)) * rng.standard_normal((count, dimensions))
    return centres[rng.integers(n_clusters, size=count)] + offsets


def all_links(vectors, threshold=0.9):
    points = unit_vectors(vectors)
    return set(
        map(tuple, np.argwhere(np.triu(points @ points.T >= threshold, 1)).tolist())
    )


def test_query_matches_reference_sql(spark, sample_tables):
    result_df = queries.find_embedding_duplicates(spark, sample_tables)
    assert_matches_sql(result_df, sample_tables, queries_sql.EMBEDDING_DUPLICATES)


def test_counts_components_and_pairs_match_brute_force_across_blocks(spark):
    distinct = np.vstack(
        [
            generate_clustered_vectors(1, 400, 16, 30, 0.25),
            generate_clustered_vectors(2, 200, 16, 1, 0.05),
        ]
    )
    vectors = np.vstack([distinct, np.repeat(distinct[:1], 300, axis=0)])
    edges = all_links(vectors)
    components = find_connected_components(range(len(vectors)), edges)
    degrees = np.bincount(np.ravel(list(edges)), minlength=len(vectors)).tolist()

    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    expected = [
        (key, degrees[key], min_id, key == min_id) for key, min_id in components.items()
    ]
    assert_rows(find_embedding_duplicates(df, block_vectors=70), expected)
    assert_rows(find_duplicate_pairs(df, block_vectors=70), all_links(distinct))


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors * 2, 100),
        (1, [1.0, 0.0, 0.0, 0.0]),
        (2, [9.0, 3.0, 3.0, 1.0]),
        (3, [9.0, -3.0, -3.0, -1.000001]),
        (4, [1e300, 1e300]),
        (5, [1e-300, 1e-300]),
        (6, [-1.0, 0.0]),
        (6, [-1.0, -0.0]),
        (None, [1.0, 1.0]),
    ]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS kept", "2 AS cell")
    expected = [(key, 0, key, True) for key in [*range(100, 112), 3, None]]
    expected += [(1, 1, 1, True), (2, 1, 1, False), (4, 1, 4, True), (5, 1, 4, False)]
    assert_rows(find_embedding_duplicates(df), expected + [(6, 1, 6, True)] * 2)


def test_handles_empty_input(spark):
    assert find_embedding_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_index_prunes_distant_block_pairs(spark):
    df = spark.createDataFrame(
        list(enumerate(generate_clustered_vectors(3, 600, 32, 6, 0.02).tolist())),
        SCHEMA,
    )
    _, blocks, pair_batches = embedding_dedup.build_index(df, 0.9, block_vectors=30)
    assert (
        sum(pairs.count() for pairs in pair_batches) < math.comb(blocks.count(), 2) / 3
    )


@pytest.mark.parametrize(
    ("dimensions", "threshold"), [(2, 0.999), (3, 0.9), (8, 0.5), (64, 0.9)]
)
def test_dual_tree_traversal_finds_each_pair_once(dimensions, threshold):
    vectors = generate_clustered_vectors(dimensions, 900, dimensions, 12, 0.15)
    trees = CoverTree.build(vectors[:500]), CoverTree.build(vectors[500:])
    pairs = [
        pair
        for a, b in find_similar_pairs(*trees, threshold)
        for pair in zip(a, b + 500)
    ]
    assert sorted(pairs) == sorted(
        (a, b) for a, b in all_links(vectors, threshold) if a < 500 <= b
    )


def test_cover_tree_satisfies_nesting_covering_and_separation():
    tree = CoverTree.build(generate_clustered_vectors(5, 3000, 3, 50, 0.3))
    internal_nodes = np.flatnonzero(tree.sizes > cover_tree.LEAF_SIZE)
    assert len(internal_nodes) > 20
    for node in internal_nodes:
        children = tree.children([node])
        radius = 2 ** np.ceil(np.log2(tree.radii[node])) / 2
        assert tree.centres(children)[0] == tree.centres(node)
        assert tree.sizes[children].sum() == tree.sizes[node]
        assert (tree.radii[children] <= radius).all()
        centres = tree.points[tree.centres(children)]
        assert all(
            chord_distance(a @ b) > radius
            for a, b in itertools.combinations(centres, 2)
        )
