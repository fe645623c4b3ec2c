from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from statmirror.llm import minhash, queries, queries_sql
from statmirror.llm.minhash import (
    drop_near_duplicates,
    find_near_duplicates,
    compute_signature,
)
from tests.llm.support import (
    assert_matches_sql,
    documents,
    make_edge_case_rows,
    generate_text,
    find_connected_components,
)
from tests.support import assert_rows


def brute_force(rows, shingle_size=5):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        return {b" ".join(words[start : start + shingle_size]) for start in starts}

    shingle_sets = [(key, get_shingles(text)) for key, text in rows]
    edges = [
        (a, b)
        for (a, left), (b, right) in itertools.combinations(shingle_sets, 2)
        if None not in (a, b)
        and left
        and 9 * len(left & right) >= 4 * (len(left) + len(right))
    ]
    components = find_connected_components((key for key, _ in rows), edges)
    return [
        (key, len(shingles), components[key], key == components[key])
        for key, shingles in shingle_sets
    ]


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def test_query_matches_reference_sql(spark, sample_tables):
    result_df = queries.find_near_duplicates(spark, sample_tables)
    assert_matches_sql(result_df, sample_tables, queries_sql.NEAR_DUPLICATES)


def test_handles_edge_cases_threshold_boundary_and_transitive_matches(spark):
    words = generate_text(1, 600).split()
    rows = [
        (1, " ".join(words[:104])),
        (2, " ".join(words[:84])),
        (3, " ".join(words[21:104])),
    ]
    rows += [(4, "Two WORDS"), (5, "two\twords\n"), (6, "École"), (7, "école")]
    rows += [
        (100 - step, " ".join(words[200 + 10 * step :][:104])) for step in range(25)
    ]
    rows += make_edge_case_rows()
    assert_rows(find_near_duplicates(documents(spark, rows)), brute_force(rows))


def test_large_cluster_near_threshold_matches_brute_force(spark):
    rows = [
        (key, apply_random_edits(generate_text(2, 150), key, 1 + key % 4))
        for key in range(250)
    ]
    rows += [(key, rows[3][1]) for key in range(300, 450)]
    assert_rows(find_near_duplicates(documents(spark, rows)), brute_force(rows))


def test_borderline_cluster_members_avoid_all_pairs_comparison(spark, monkeypatch):
    original_confirm = minhash.confirm_links
    comparison_counts = []

    def count_and_confirm(edges, *args):
        comparison_counts.append(edges.distinct().count())
        return original_confirm(edges, *args)

    monkeypatch.setattr(minhash, "confirm_links", count_and_confirm)
    rows = [
        (key, apply_random_edits(generate_text(2, 150), key, 1 + key % 3))
        for key in range(3000)
    ]
    assert find_near_duplicates(documents(spark, rows)).filter("kept").count() == 1
    assert sum(comparison_counts) < 40 * len(rows)


def test_finds_duplicates_that_match_no_bucket_representative(spark, monkeypatch):
    sketch = minhash.sketch_texts

    def sketch_into_single_bucket(docs, similarity):
        return (
            sketch(docs, similarity)
            .drop("buckets")
            .selectExpr("*", "array(0L) AS buckets")
        )

    monkeypatch.setattr(minhash, "sketch_texts", sketch_into_single_bucket)
    rows = [
        (
            key,
            f"{generate_text(0, 60)} {apply_random_edits(generate_text(1 + key // 2, 80), key, 1)}",
        )
        for key in range(40)
    ]
    expected = brute_force(rows)
    assert sum(kept for *_, kept in expected) == 20
    assert_rows(find_near_duplicates(documents(spark, rows)), expected)


def test_drop_near_duplicates_preserves_all_columns(spark):
    docs = documents(
        spark,
        [(2, generate_text(1, 50)), (1, generate_text(1, 51)), (3, None), (None, "a")],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows(deduped_df, docs.filter("NOT doc_id <=> 2").collect())


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("size", [10, 100, 2000])
def test_signature_match_rate_approximates_jaccard_similarity(size):
    rng, matches = np.random.default_rng(size), []
    for _ in range(400):
        union = rng.integers(2**64, size=size, dtype=np.uint64)
        left = np.sort(union[: -size // 10])
        right = np.sort(union[size // 10 :])
        matches.append(compute_signature(left, 160) == compute_signature(right, 160))
    assert np.mean(matches) == pytest.approx(0.8, abs=0.01)
    assert np.reshape(matches, (400, 32, 5)).all(axis=2).any(axis=1).all()
