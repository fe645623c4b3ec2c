"""Deduplicate runs of consecutive lines using winnowing. Executes entirely in the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmirror.functions.reuse import prevent_filter_pushdown, evaluate_once
from statmirror.llm.frames import doc_id, eager_shuffle_cleanup, row_struct
from statmirror.llm.texts import WORD_PATTERN
from statmirror.operators.skew import Lookup, join_lookup
from statmirror.scratch import materialize

MIN_RUN = 3

# A run with more words than this is a passage, and is deduplicated regardless of its line count.
PASSAGE_WORDS = 50

# Whitespace trimmed from both ends of a line before comparison.
LINE_PADDING = " \t\v\f\r"

# Include the text hash so line numbers stay unambiguous when different texts share an id.
TEXT_KEY = ["doc_id", "text_hash"]

# Join key for identical runs: the minimum line hash and the hash of all lines in the run.
RUN_KEY = ["fingerprint", "extension"]


def deduplicate_lines(docs: DataFrame, min_run: int = MIN_RUN) -> DataFrame:
    """Remove duplicate runs of lines, keeping the first occurrence.

    Returns ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed`` and ``removed_lines``
    for each row.

    A line is removed if it belongs to a run that also starts earlier, either in a document with a
    smaller id or in the same document. The run must have ``min_run`` lines, exceed
    ``PASSAGE_WORDS`` words, or make up the entire later text. Runs are matched against the
    original input and may overlap.

    Lines are split on line feeds, trimmed and compared by a 64-bit hash. Blank lines neither count
    towards nor interrupt a run, and are removed with the run that contains them.

    Null texts stay null, rows with a null id are unchanged, and duplicate rows get the same edits.
    """
    return _apply_line_removals(docs, min_run).select(
        "doc_id",
        "text",
        "n_lines",
        F.size("removed_lines").cast("bigint").alias("n_removed"),
        "removed_lines",
    )


def drop_repeated_lines(docs: DataFrame, min_run: int = MIN_RUN) -> DataFrame:
    """Return ``docs`` with duplicate runs removed from ``text``, dropping rows that become blank."""
    is_blank = F.btrim("text", F.lit(LINE_PADDING + "\n")) == ""
    deduped = prevent_filter_pushdown(_apply_line_removals(docs, min_run)).filter(
        (F.size("removed_lines") == 0) | ~is_blank
    )
    return deduped.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def winnow(docs: DataFrame, min_run: int) -> DataFrame:
    """Return one row for each line with the minimum hash in some window of ``min_run`` lines.

    Identical windows select the same line, so duplicate runs always share a ``fingerprint``.
    ``around`` holds the hash and number of every line in the windows that selected it.
    """

    def extract_fingerprints(lines: Column) -> Column:
        starts = F.slice(lines, 1, F.greatest(F.size(lines) - min_run + 1, F.lit(0)))
        window_minima = F.transform(
            starts, lambda _, i: F.array_min(F.slice(lines, i + 1, min_run))
        )

        def deduplicate_minima(minima: Column) -> Column:
            def build_fingerprint(line: Column, i: Column) -> Column:
                repeats = F.filter(
                    F.slice(minima, i + 2, min_run - 1), lambda x: x == line
                )
                context = F.slice(lines, i + 1, min_run + F.size(repeats))
                fingerprint = F.struct(
                    line["hash"].alias("fingerprint"), context.alias("around")
                )
                return F.when(~line.eqNullSafe(F.get(minima, i - 1)), fingerprint)

            return F.array_compact(F.transform(minima, build_fingerprint))

        return evaluate_once(window_minima, deduplicate_minima)

    fingerprinted = _select_with_text_key(
        docs, evaluate_once(_hash_lines(), extract_fingerprints).alias("found")
    )
    return fingerprinted.select(*TEXT_KEY, F.inline_outer("found")).dropna(
        subset="fingerprint"
    )


def find_repeated_lines(docs: DataFrame, min_run: int = MIN_RUN) -> DataFrame:
    """Return the sorted, zero-based ``removed_lines`` of each text that has lines to remove.

    Each run is compared only with its first occurrence, which avoids pairwise comparisons.
    """
    if min_run < 1:
        raise ValueError("A run has at least one line.")
    runs = _find_shared_windows(docs, min_run)
    if min_run > 1:
        runs = runs.unionByName(_find_short_runs(docs, min_run))
    runs = materialize(runs, "runs")
    position = F.struct("doc_id", "first_line")
    first_occurrences = (
        runs.groupBy(*RUN_KEY)
        .agg(F.min(position).alias("original"), F.count("*").alias("count"))
        .filter(F.col("count") > 1)
        .drop("count")
    )
    return (
        join_lookup(runs.filter("is_removable"), first_occurrences, RUN_KEY)
        .filter(position > F.col("original"))
        .select(
            *TEXT_KEY, F.explode(F.sequence("first_line", "last_line")).alias("line")
        )
        .groupBy(*TEXT_KEY)
        .agg(F.sort_array(F.collect_set("line")).alias("removed_lines"))
    )


def _find_shared_windows(docs: DataFrame, min_run: int) -> DataFrame:
    """Find positions that share a fingerprint and expand each to every window that selected it."""
    positions = materialize(winnow(docs, min_run), "fingerprints")
    shared = (
        positions.groupBy("fingerprint")
        .count()
        .filter(F.col("count") > 1)
        .drop("count")
    )
    window_starts = F.sequence(F.lit(1), F.size("around") - min_run + 1)
    windows = (
        join_lookup(positions, shared, ["fingerprint"], "semi")
        .withColumn("shift", F.explode(window_starts))
        .withColumn("run", F.slice("around", "shift", min_run))
    )
    return _describe_runs(windows, F.lit(True))


def _find_short_runs(docs: DataFrame, min_run: int) -> DataFrame:
    """Find runs shorter than ``min_run`` that are passages or match an entire text.

    A short text inside a longer one can count as the first occurrence, but is not removable there.
    """
    texts = materialize(
        _select_with_text_key(docs, _hash_lines(with_words=True).alias("lines")),
        "lines",
    )
    lines, n_lines = F.col("lines"), F.size("lines")

    def build_runs(size: Column) -> Column:
        starts = F.slice(lines, 1, F.greatest(n_lines - size + 1, F.lit(0)))
        return F.transform(starts, lambda _, i: F.slice(lines, i + 1, size))

    all_runs = F.flatten(
        F.transform(F.sequence(F.lit(1), F.lit(min_run - 1)), build_runs)
    )
    runs = texts.withColumn("n_lines", n_lines).withColumn("run", F.explode(all_runs))
    is_passage = (
        F.aggregate("run.words", F.lit(0), lambda acc, n: acc + n) > PASSAGE_WORDS
    )
    is_full_text = F.size("run") == F.col("n_lines")

    short_texts = texts.filter(n_lines.between(1, min_run - 1)).withColumn("run", lines)
    short_text_keys = (
        _describe_runs(short_texts.filter(~is_passage), F.lit(True))
        .select(*RUN_KEY)
        .distinct()
    )
    matched_runs = join_lookup(
        _describe_runs(runs.filter(~is_passage), is_full_text),
        short_text_keys,
        RUN_KEY,
        "semi",
    )
    return _describe_runs(runs.filter(is_passage), F.lit(True)).unionByName(
        matched_runs
    )


def _describe_runs(runs: DataFrame, is_removable: Column) -> DataFrame:
    return runs.select(
        *TEXT_KEY,
        F.array_min("run.hash").alias("fingerprint"),
        F.xxhash64("run.hash").alias("extension"),
        F.array_min("run.line").alias("first_line"),
        F.array_max("run.line").alias("last_line"),
        is_removable.alias("is_removable"),
    )


def _hash_lines(with_words: bool = False) -> Column:
    """Return the ``hash``, ``line`` number and optional ``words`` count of each non-blank line."""

    def hash_line(line: Column, line_number: Column) -> Column:
        trimmed = F.btrim(line, F.lit(LINE_PADDING))
        fields = [F.xxhash64(trimmed).alias("hash"), line_number.alias("line")]
        if with_words:
            fields.append(F.regexp_count(line, F.lit(WORD_PATTERN)).alias("words"))
        return F.when(trimmed != "", F.struct(*fields))

    return F.array_compact(F.transform(F.split("text", "\n"), hash_line))


def _select_with_text_key(docs: DataFrame, value: Column) -> DataFrame:
    return docs.filter(F.col("doc_id").isNotNull()).select(
        doc_id(), _text_hash(), value
    )


def _apply_line_removals(docs: DataFrame, min_run: int) -> DataFrame:
    with eager_shuffle_cleanup(docs.sparkSession):
        removals = Lookup.measure(find_repeated_lines(docs, min_run))

    def remove_lines(lines: Column) -> Column:
        retained_idx = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed_lines"
        )
        return F.array_join(F.transform(retained_idx, lambda i: lines[i]), "\n")

    text = F.col("row.text")
    lines = F.split("row.text", "\n")
    deduped_text = evaluate_once(lines, remove_lines)
    keyed_docs = docs.select(row_struct(), doc_id(), _text_hash())
    return join_lookup(keyed_docs, removals, TEXT_KEY, "left").select(
        "row",
        "doc_id",
        F.when(F.col("removed_lines").isNull(), text)
        .otherwise(deduped_text)
        .alias("text"),
        F.coalesce(F.array_size(lines), F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce("removed_lines", F.array().cast("array<int>")).alias(
            "removed_lines"
        ),
    )


def _text_hash() -> Column:
    return F.hash("text").alias("text_hash")
