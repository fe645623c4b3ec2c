from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from statmirror.llm import queries
from statmirror.llm.quality_rules import (
    apply_cutoffs,
    calibrate_cutoffs,
    evaluate_quality_rules,
    compute_text_metrics,
    binomial_critical_value,
)
from tests.llm.support import documents, labels, load, make_edge_case_rows, split_words
from tests.support import assert_rows, evaluate, get_physical_plan

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def brute_force(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return (
        doc_id,
        len(words),
        len(b"".join(words).decode()),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_query_matches_brute_force(spark, sample_tables):
    result_df = queries.apply_quality_rules(spark, sample_tables)
    rows = load(sample_tables, "documents", "doc_id", "text")
    assert result_df.columns[:8] == [*BASE_COLUMNS, "kept"]
    assert_rows(result_df.select(BASE_COLUMNS), [brute_force(*row) for row in rows])
    assert result_df.filter("base_failed AND kept").isEmpty()


def test_unlabeled_edge_case_rows_fall_back_to_base_rules(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b\n", "#\t", "\r\n"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=2 * doc_id))) for doc_id in range(100)
    ] + make_edge_case_rows()
    docs = documents(spark, rows, "lang")
    result_df = evaluate_quality_rules(
        docs, labels(spark, [(1, None), (None, 1)]), ["lang"]
    )
    expected = [brute_force(*row) for row in rows]
    assert_rows(
        result_df.select(*BASE_COLUMNS, "kept"),
        [(*row, not row[-1]) for row in expected],
    )


@pytest.mark.parametrize(
    ("other_rule", "least", "most"),
    [("0.5", 0.02, 0.05), ("x", 0.01, 0.025)],
    ids=["a constant rule takes no risk", "two rules share the risk"],
)
def test_cutoffs_bound_holdout_false_rejection_rate_per_stratum(
    spark, other_rule, least, most
):
    # Negatives are plentiful and overlap the positives, so only the false rejection bound
    # constrains the cutoffs.
    df = spark.range(600_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id < 40 THEN 'few' WHEN id % 7 = 0 THEN 'wide' ELSE 'narrow' END AS stratum",
        "int(id % 3 = 0) AS label",
        "false AS base_failed",
        "pmod(hash(id), 10000) / 10000 * IF(stratum = 'wide', 0.8, 0.4) * (1.2 - label / 5) AS x",
    )
    # Hold out 90% of the rows so the measured rates reflect the cutoffs, not sampling noise.
    is_holdout = (F.col("doc_id") % 2 == 1) | (F.col("doc_id") >= 120_000)
    rules = {"x": "x", "other": other_rule}
    cutoffs_df = calibrate_cutoffs(df, df.filter(~is_holdout), 0.05, 0.99, rules)
    grouped = apply_cutoffs(df.filter(is_holdout), cutoffs_df, rules).groupBy(
        "stratum", "label"
    )
    rejection_rates = {
        row[:2]: row[2] for row in grouped.agg(F.expr("avg(int(NOT kept))")).collect()
    }
    for stratum in ("wide", "narrow"):
        assert (
            least < rejection_rates[stratum, 1] <= most
            and rejection_rates[stratum, 0] > 0.17
        )
    assert rejection_rates["few", 0] == rejection_rates["few", 1] == 0

    # x is uniformly distributed, so each cutoff's true rates can also be computed analytically.
    for cutoff_row in cutoffs_df.collect():
        recall = cutoff_row.cutoff / {"wide": 800, "narrow": 400}[cutoff_row.stratum]
        assert least < 1 - recall <= most and 1 - recall / 1.2 > 0.17


def test_binomial_critical_value_is_exact(spark):
    def exact_critical_value(trials, rate=Fraction(1, 20)):
        cdf = 0
        for k in range(trials + 1):
            cdf += math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
            if cdf > Fraction(1, 100):
                return k - 1

    sample_sizes = [0, 1, 89, 90, 129, 130, 1000, 5000]
    actual = evaluate(
        spark, lambda n: binomial_critical_value(n, 0.05, 0.01), sample_sizes, "bigint"
    )
    assert actual == [exact_critical_value(size) for size in sample_sizes]


def test_text_metrics_plan_has_no_python_udf_or_shuffle(spark, sample_tables):
    plan = get_physical_plan(
        compute_text_metrics(spark.read.parquet(f"{sample_tables}/documents.parquet"))
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))


def test_handles_empty_input(spark):
    assert evaluate_quality_rules(documents(spark, []), labels(spark, [])).count() == 0
