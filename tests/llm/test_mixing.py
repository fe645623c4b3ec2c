from __future__ import annotations

import itertools
from collections import Counter
from fractions import Fraction

import pytest

from statmirror.llm import queries
from statmirror.llm.inputs import plan_production_mixture
from statmirror.llm.mixing import named_weights, plan_mixture
from tests.llm.support import (
    documents,
    load,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_rows


def compute_exact_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, budget, targets = (
        dict(zip(sources, itertools.cycle([5, 2, 1]))),
        sum(sizes.values()),
        {},
    )
    budget = Fraction(3, 2) * budget
    while True:
        shares = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]


def assert_production_mix(shares, rows):
    shares, sizes = shares.collect(), Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    expected = [
        (doc_id, len(split_words(text)), sizes[source]) for doc_id, text, source in rows
    ]
    assert Counter(share[:3] for share in shares) == Counter(expected)
    for source, target in compute_exact_targets(sizes).items():
        source_shares = [share for share in shares if share.source == source]
        assert all(
            share.target == pytest.approx(float(target)) for share in source_shares
        )
        assert all(
            s.taken == s.copies * s["size"] and s.copies <= 2 for s in source_shares
        )
        assert (
            abs(sum(share.taken for share in source_shares) - target)
            <= max(s["size"] for s in source_shares) / 2
        )


def test_mix_sources_meets_targets_within_half_a_document(spark, sample_tables):
    rows = load(sample_tables, "documents", "doc_id", "text", "source")
    assert_production_mix(queries.mix_sources(spark, sample_tables), rows)


def test_mixture_handles_edge_cases_and_skew_deterministically(spark):
    sources = ["hot", "hot", "hot", "Z", "é", "😀", "￿", "", None]
    rows = [
        (doc_id, generate_text(doc_id, 5 + doc_id % 40), sources[doc_id % 9])
        for doc_id in range(900)
    ]
    rows += [(*row, "odd") for row in make_edge_case_rows()] + [
        (2000, None, "no words")
    ]
    docs = documents(spark, rows, "source")
    mixture = plan_production_mixture(docs)
    assert_production_mix(mixture.shares(), rows)
    shares = mixture.shares().collect()
    assert_rows(plan_production_mixture(docs.repartition(7)).shares(), shares)

    mixed_df = mixture.apply(docs)
    assert mixed_df.columns == docs.columns
    expected_ids = [(share.doc_id,) for share in shares for _ in range(share.copies)]
    assert_rows(mixed_df.select("doc_id"), expected_ids)


def test_excess_budget_respects_max_epochs_and_skips_unweighted_source(spark):
    docs = documents(spark, [(1, "a b", "x"), (2, "c", "y"), (3, "d", "z")], "source")
    mixture = plan_mixture(
        docs, named_weights({"x": 1, "y": 9}), budget=100, max_epochs=3
    )
    assert_rows(
        mixture.shares().select("target", "copies"), [(6.0, 3), (3.0, 3), (0.0, 0)]
    )


def test_handles_empty_input(spark):
    assert plan_production_mixture(documents(spark, [], "source")).shares().count() == 0
