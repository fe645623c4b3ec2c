"""Test the language, quality and toxicity models: holdout accuracy, components and edge cases."""

from __future__ import annotations

import itertools
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from statmirror.llm import inputs, queries
from statmirror.llm.block_max import BlockMaxIndex
from statmirror.llm.calibration import fit_calibration
from statmirror.llm.language_id import build_codewords, fit_language_model
from statmirror.llm.quality_classifier import FourierFeatures, classify_quality
from statmirror.llm.toxicity import fit_toxicity_model
from tests.llm.support import (
    documents,
    labels,
    load,
    make_edge_case_rows,
    generate_text,
)


def get_holdout_pairs(scored_df, prediction_col, y_true):
    rows = scored_df.collect()
    assert all(0 <= row.score <= 1 for row in rows)
    holdout_rows = [row for row in rows if row.held_out and row.doc_id in y_true]
    return [(row[prediction_col], y_true[row.doc_id]) for row in holdout_rows]


def validate_and_index_scores(scored_df, input_rows):
    """Assert that each input row has a score in [0, 1] and return the results by ``doc_id``."""
    results = scored_df.collect()
    assert Counter(row.doc_id for row in results) == Counter(
        row[0] for row in input_rows
    )
    assert all(0 <= row.score <= 1 for row in results)
    return {row.doc_id: row for row in results}


@pytest.fixture(scope="module")
def language_model(spark, sample_tables):
    docs = inputs.read(spark, sample_tables, "documents")
    return fit_language_model(
        docs, docs.selectExpr("doc_id", "lang AS label"), max_examples=200
    )


def test_language_id_holdout_accuracy(spark, sample_tables):
    y_true = dict(load(sample_tables, "documents", "doc_id", "lang"))
    pairs = get_holdout_pairs(
        queries.identify_languages(spark, sample_tables), "lang_pred", y_true
    )
    assert len(pairs) > 300 and np.mean([a == b for a, b in pairs]) >= 0.99


def test_error_correcting_code_tolerates_inverted_classifier(
    spark, sample_tables, language_model
):
    model = replace(
        language_model, weights=language_model.weights * [-1, 1, 1, 1, 1, 1, 1]
    )
    docs = inputs.read(spark, sample_tables, "documents").filter("n_chars > 200")
    accuracy_df = (
        model.predict(docs)
        .join(docs, "doc_id")
        .agg(F.expr("avg(int(lang = lang_pred))"))
    )
    assert accuracy_df.first()[0] > 0.99


def test_bits_halfway_between_two_codewords_are_ambiguous(language_model):
    code = language_model.code
    exact, midpoint = language_model.probabilities(
        np.array([code[0], (code[0] + code[1]) / 2])
    )
    assert exact[0] > 0.95 and abs(midpoint[0] - midpoint[1]) < 0.2


def test_language_id_handles_edge_cases(spark, language_model):
    results = validate_and_index_scores(
        language_model.predict(documents(spark, make_edge_case_rows())),
        make_edge_case_rows(),
    )
    assert {results[key][1:] for key in (9001, 9002, 9003, 9004)} == {
        ("und", 0.0, True)
    }
    assert {results[key].lang_pred for key in range(9005, 9011)} <= set(
        language_model.languages
    )


@pytest.mark.parametrize(
    ("known", "answer"), [([], "und"), ([(1, "xx"), (2, None)], "xx")]
)
def test_language_id_with_fewer_than_two_languages(spark, known, answer):
    docs = documents(spark, [(1, "one"), (2, "two")])
    model = fit_language_model(docs, labels(spark, known, "string"))
    assert [row.lang_pred for row in model.predict(docs).collect()] == [answer] * 2
    assert model.predict(documents(spark, [])).collect() == []


@pytest.mark.parametrize("count", [2, 3, 4, 5, 6, 17, 64, 200])
def test_codewords_meet_minimum_hamming_distance(count):
    code = build_codewords(count)
    min_distance = min((a != b).sum() for a, b in itertools.combinations(code, 2))
    assert len(code) == count and min_distance >= code.shape[1] / (
        2 if count <= 64 else 4
    )


def test_quality_holdout_recall_per_class(spark, sample_tables):
    y_true = dict(load(sample_tables, "labels", "doc_id", "quality"))
    pairs = get_holdout_pairs(
        queries.classify_quality(spark, sample_tables), "predicted", y_true
    )
    for label in (0, 1):
        assert np.mean([a == b for a, b in pairs if b == label]) >= 0.92


def test_quality_learns_nonlinear_boundary_and_handles_edge_cases(spark):
    lengths = [4, 60, 900]
    rows = [
        (key, generate_text(key, lengths[key % 3] + key % 5)) for key in range(150)
    ] + make_edge_case_rows()
    label_rows = [(key, int(key % 3 == 1)) for key in range(90)] + [
        (9005, None),
        (9006, 0),
        (9006, 1),
    ]
    results = validate_and_index_scores(
        classify_quality(documents(spark, rows), labels(spark, label_rows)), rows
    )
    assert all(results[key].predicted == (key % 3 == 1) for key in range(90, 150))
    assert {results[key].score for key in (9001, 9002, 9003)} == {0.0}


def test_quality_without_labels_or_documents(spark):
    assert (
        classify_quality(documents(spark, [(1, "a")]), labels(spark, [])).first().score
        == 0.5
    )
    assert classify_quality(documents(spark, []), labels(spark, [(1, 1)])).count() == 0


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).standard_normal((20, 3))
    scales = np.array([1.0, 2.0, 3.0])
    features = FourierFeatures.draw(scales, 20_000, seed=1)(points)[:, :-1]
    kernel = np.exp(-(((points[:, None] - points) / scales) ** 2).sum(axis=2) / 2)
    assert np.allclose(features @ features.T, kernel, atol=0.03)


def test_calibration_pools_non_monotonic_scores(spark):
    rows = [(-3.0, 0), (0.2, 1), (0.4, 0), (0.8, 1), (7.0, 1)]
    calibration = fit_calibration(
        spark.createDataFrame(rows, "score double, label int"), 0.5
    )
    assert calibration(np.array([-1, 0.15, 0.3, 0.9])) == pytest.approx(
        [0, 0.25, 0.5, 1]
    )


def test_toxicity_holdout_recall_and_precision(spark, sample_tables):
    tables = sample_tables.replace("sf0.01", "sf0.1")
    y_true = dict(load(tables, "labels", "doc_id", "toxic"))
    confusion = Counter(
        get_holdout_pairs(queries.score_toxicity(spark, tables), "predicted", y_true)
    )
    assert confusion[1, 1] >= 0.85 * (confusion[1, 1] + confusion[0, 1])
    assert confusion[1, 1] >= 0.95 * (confusion[1, 1] + confusion[1, 0])


def test_toxicity_explains_predictions_and_handles_edge_cases(spark):
    # The insults are made up for this test.
    insults = ["grobnak", "snivlet", "wuzzock", "blarth"]
    rows = [(key, generate_text(key, 40)) for key in range(200)]
    rows += [
        (n, f"{insults[n % 4]} {generate_text(n, 40)} {insults[n % 3]}!")
        for n in range(200, 260)
    ]
    label_rows = [(key, int(key >= 200)) for key, _ in rows] + [(9001, 0), (9005, None)]
    rows += [
        (300, f"{generate_text(300, 5000)} “GROBNAK”, blarth"),
        (301, generate_text(301, 40)),
        *make_edge_case_rows(),
    ]
    docs = documents(spark, rows)
    results = validate_and_index_scores(
        fit_toxicity_model(docs, labels(spark, label_rows)).score(docs), rows
    )
    assert {key for key, row in results.items() if row.predicted} == {
        *range(200, 260),
        300,
    }
    assert sorted(results[300].terms) == ["blarth", "grobnak"]
    nearest = results[300].neighbours[0]
    assert (nearest.doc_id % 12, nearest.label, nearest.cosine) == (
        3,
        1,
        pytest.approx(1),
    )
    assert results[9001][1:] == (0.0, 0, [], [])


def test_toxicity_indexes_every_term_of_large_vocabulary(spark):
    # The insults are made up for this test. Each is in 35 examples, which gives 1,050,000 postings.
    insults = np.array([f"grob{i}" for i in range(30_000)])
    permute = np.random.default_rng(0).permutation
    rows = [(key, " ".join(permute(insults[key % 10 :: 10]))) for key in range(350)]
    rows += [(key, generate_text(key, 3000)) for key in range(350, 450)]
    label_rows = [(key, int(key < 350)) for key, _ in rows]
    model = fit_toxicity_model(documents(spark, rows), labels(spark, label_rows))
    assert len(model.vocabulary) == len(insults)

    test_rows = list(enumerate(insults.tolist()))[::101]
    for key, row in validate_and_index_scores(
        model.score(documents(spark, test_rows)), test_rows
    ).items():
        assert row.terms == [insults[key]]
        assert {(match.doc_id % 10, match.label) for match in row.neighbours} == {
            (key % 10, 1)
        }


@pytest.mark.parametrize("rows", [[], [(1, "fine"), (2, None)]])
def test_toxicity_scores_zero_without_positive_examples(spark, rows):
    docs = documents(spark, rows)
    scored_df = fit_toxicity_model(docs, labels(spark, [(1, 0)])).score(docs)
    assert [row.score for row in scored_df.collect()] == [0.0] * len(rows)


def test_block_max_search_is_exact_and_prunes_blocks(monkeypatch):
    rng = np.random.default_rng(0)
    matrix = rng.random((20_000, 40)) * (rng.random((20_000, 40)) < 0.08)
    matrix[np.arange(20_000), np.arange(20_000) // 500] += 5
    index = BlockMaxIndex(*np.nonzero(matrix), matrix[matrix > 0], 40)
    scored_blocks = []
    score = index._score_blocks
    monkeypatch.setattr(
        index, "_score_blocks", lambda *a: scored_blocks.extend(a[2]) or score(*a)
    )
    for n_terms in [0, 1, 2, 3, 8] * 10:
        terms = rng.choice(40, n_terms, replace=False)
        weights = rng.random(n_terms)
        dot_products = matrix[:, terms] @ weights
        top_k = np.argsort(-dot_products)[: 30 if n_terms else 0]
        rows, scores = index.nearest(terms, weights, 30)
        assert rows.tolist() == top_k.tolist() and np.allclose(
            scores, dot_products[top_k]
        )
    assert len(scored_blocks) < 50 * 157 / 4
