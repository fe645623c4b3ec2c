"""Quality rules with cutoffs calibrated to bound false rejections. Runs entirely in the JVM."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statmirror.functions.reuse import evaluate_once
from statmirror.llm.frames import doc_id
from statmirror.llm.labels import deduplicate_labels
from statmirror.llm.texts import WORD_PATTERN
from statmirror.operators.skew import join_lookup
from statmirror.scratch import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8

# Thresholds for the base rules, which need no labels.
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Each calibrated rule computes a ratio in [0, 1] from the metrics and rejects rows above a cutoff.
RULES = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "repeated_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "few_distinct_words": "1 - try_divide(ln(n_distinct_words), ln(n_words))",
}

# Cutoffs are quantized to this many equal steps between 0 and 1.
QUANTIZATION_LEVELS = 1000


def compute_text_metrics(docs: DataFrame, strata: Sequence[str] = ()) -> DataFrame:
    """Return ``doc_id``, ``stratum``, the text metrics and ``base_failed`` for each row.

    ``word_chars`` counts code points in words, ``n_lines`` counts lines containing a word, and
    ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts words
    covered by 8-grams that occur more than once. All counts are 0 for a null or empty text.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def build_counts_struct(**values: Column) -> Column:
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in values.items())
        )

    def compute_word_metrics(words: Column) -> Column:
        return build_counts_struct(
            n_words=F.size(words),
            word_chars=F.length(F.concat_ws("", words)),
            n_distinct_words=F.size(F.array_distinct(words)),
            n_repeat_words=_count_repeat_words(words),
        )

    def compute_line_metrics(lines: Column) -> Column:
        n_duplicates = F.size(lines) - F.size(F.array_distinct(lines))
        return build_counts_struct(n_lines=F.size(lines), n_dup_lines=n_duplicates)

    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return (
        docs.select(
            doc_id(),
            F.to_json(F.struct(*strata)).alias("stratum"),
            evaluate_once(words, compute_word_metrics).alias("words"),
            evaluate_once(lines, compute_line_metrics).alias("lines"),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN))
            .cast("bigint")
            .alias("n_symbols"),
        )
        .select("doc_id", "stratum", "words.*", "lines.*", "n_symbols")
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive)
    )


def calibrate_cutoffs(
    metrics: DataFrame,
    holdout: DataFrame,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Mapping[str, str] = RULES,
) -> DataFrame:
    """Choose a ``cutoff`` per ``stratum`` and ``rule``, in thousandths, from labelled documents.

    ``holdout`` has ``doc_id`` and ``label`` (1 for good, 0 for bad). With probability
    ``confidence``, simultaneously across all strata, the combined rules reject at most
    ``max_false_rejection`` of the good documents that pass the base rules, provided the holdout is
    an independent sample of them. Each stratum's risk budget is split equally among the rules that
    vary in it; a constant rule cannot reject anything and needs no budget. Cutoffs are tested from
    lenient to strict with an exact binomial test, Bonferroni-corrected across strata and rules.
    Following Tarone (1990), the correction excludes tests that could never pass: those for constant
    rules or for strata with too few good labels.

    Among passing cutoffs, the midpoint of the range that maximizes bad minus good rejections is
    chosen. A rule is omitted from a stratum if no passing cutoff has a positive gain.
    """
    levels = metrics.filter(~F.col("base_failed")).select(
        "doc_id", "stratum", F.inline(_rule_levels(rules))
    )
    histogram = materialize(
        levels.join(deduplicate_labels(holdout), "doc_id", "left")
        .groupBy("stratum", "rule", "level")
        .agg(
            F.count_if(F.col("label") == 1).alias("good"),
            F.count_if(F.col("label") == 0).alias("bad"),
        ),
        "rule-levels",
    )
    risk, n_good = F.col("risk"), F.col("n_good")
    tests = (
        histogram.groupBy("stratum", "rule")
        .agg(F.sum("good").alias("n_good"), F.count("*").alias("n_levels"))
        .filter(F.col("n_levels") > 1)
        .withColumn(
            "risk",
            max_false_rejection / F.count("*").over(Window.partitionBy("stratum")),
        )
        .filter(F.pow(1 - risk, n_good) <= 1 - confidence)
    )
    significance = (1 - confidence) / max(1, tests.count())
    critical_values = tests.withColumn(
        "allowed", binomial_critical_value(n_good, risk, significance)
    )

    # Each row represents the cutoffs from its level up to, but excluding, the next observed level.
    level_window = Window.partitionBy("stratum", "rule").orderBy(F.desc("level"))
    higher_levels_window = level_window.rowsBetween(Window.unboundedPreceding, -1)
    candidates = histogram.filter("good + bad > 0").select(
        "stratum",
        "rule",
        F.floor((F.col("level") + F.lag("level").over(level_window)) / 2).alias(
            "cutoff"
        ),
        F.sum("good").over(higher_levels_window).alias("good_rejected"),
        F.sum("bad").over(higher_levels_window).alias("bad_rejected"),
    )
    gain = F.col("bad_rejected") - F.col("good_rejected")
    choice = F.struct("cutoff", "n_good", "allowed", "good_rejected", "bad_rejected")
    return (
        candidates.join(critical_values, ["stratum", "rule"])
        .filter((F.col("good_rejected") <= F.col("allowed")) & (gain > 0))
        .groupBy("stratum", "rule")
        .agg(F.max_by(choice, F.struct(gain, "cutoff")).alias("choice"))
        .select("stratum", "rule", "choice.*")
    )


def apply_cutoffs(
    metrics: DataFrame, cutoffs: DataFrame, rules: Mapping[str, str] = RULES
) -> DataFrame:
    """Add ``failed_rules`` and a ``kept`` flag for rows that pass the calibrated and base rules."""
    cutoff_by_rule = F.map_from_entries("cutoffs")
    stratum_cutoffs = cutoffs.groupBy("stratum").agg(
        F.collect_list(F.struct("rule", "cutoff")).alias("cutoffs")
    )
    failed = F.filter(
        _rule_levels(rules),
        lambda x: x["level"] > F.try_element_at(cutoff_by_rule, x["rule"]),
    )
    return (
        join_lookup(metrics, stratum_cutoffs, ["stratum"], "left")
        .withColumn("failed_rules", failed["rule"])
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("cutoffs")
    )


def evaluate_quality_rules(
    docs: DataFrame,
    holdout: DataFrame,
    strata: Sequence[str] = (),
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Mapping[str, str] = RULES,
) -> DataFrame:
    """Compute metrics for ``docs``, calibrate cutoffs on the ``holdout`` labels, and apply them.

    ``strata`` lists the columns to stratify by. The false rejection bound holds per stratum, and
    null is treated as its own value. Strata with too few good labels to validate a cutoff use only
    the base rules, which null and empty texts fail. Null labels are ignored, and every input row
    gets a result.
    """
    metrics = materialize(compute_text_metrics(docs, strata), "text-measures")
    cutoffs = calibrate_cutoffs(
        metrics, holdout, max_false_rejection, confidence, rules
    )
    return apply_cutoffs(metrics, cutoffs, rules)


def binomial_critical_value(
    trials: Column, rate: Column | float, significance: float
) -> Column:
    """Return the largest ``k`` with ``P(Binomial(trials, rate) <= k) <= significance``, or -1.

    Observing at most ``k`` failures indicates that the true rate is below ``rate``. Terms are
    computed in log space to avoid overflow. ``significance`` must be below 0.5.
    """

    def build_state(log_pmf: Column, cdf: Column, max_k: Column) -> Column:
        return F.struct(
            log_pmf.alias("log_term"), cdf.alias("tail"), max_k.alias("most")
        )

    def add_term(acc: Column, k: Column) -> Column:
        cdf = acc["tail"] + F.exp(acc["log_term"])
        ratio = (trials - k) / (k + 1) * (rate / (1 - rate))
        max_k = F.when(cdf <= significance, k).otherwise(acc["most"])
        return build_state(acc["log_term"] + F.log(ratio), cdf, max_k)

    initial = build_state(
        trials * F.log1p(F.lit(-rate)), F.lit(0.0), F.lit(-1).cast("bigint")
    )
    k_values = F.sequence(F.lit(0).cast("bigint"), F.floor(trials * rate))
    return F.aggregate(k_values, initial, add_term, lambda acc: acc["most"])


def _rule_levels(rules: Mapping[str, str]) -> Column:
    def quantize(ratio_expr: str) -> Column:
        return F.ceil(
            QUANTIZATION_LEVELS
            * F.least(F.greatest(F.expr(ratio_expr), F.lit(0.0)), F.lit(1.0))
        )

    return F.array(
        *(
            F.struct(F.lit(name).alias("rule"), quantize(ratio_expr).alias("level"))
            for name, ratio_expr in rules.items()
        )
    )


def _count_repeat_words(words: Column) -> Column:
    """Count words in repeated n-grams. Most texts have unique n-gram hashes and skip the sort."""
    starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )

    def build_ngram(start: Column) -> Column:
        ngram = F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))
        return F.struct(ngram.alias("words"), start.alias("start"))

    def find_repeat_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                *(F.get(ngrams, i + offset)["words"] for offset in (-1, 1))
            )

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(repeat_starts: Column) -> Column:
        increments = F.transform(
            repeat_starts,
            lambda start, i: F.least(
                start - F.get(repeat_starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    repeat_starts = evaluate_once(
        F.sort_array(F.transform(starts, build_ngram)), find_repeat_starts
    )
    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(F.size(F.array_distinct(hashes)) == F.size(words) - REPEAT_WINDOW + 1, 0)
        .otherwise(evaluate_once(repeat_starts, count_covered_words))
    )
