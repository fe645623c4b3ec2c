"""Exact substring deduplication across documents using a distributed suffix sort."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statmirror.functions.reuse import evaluate_once
from statmirror.llm.frames import doc_id, eager_shuffle_cleanup
from statmirror.llm.suffix_screen import (
    MAX_SEGMENT_SUFFIXES,
    SORT_SPREAD,
    SORT_TOGETHER,
    SORT_WHOLE,
    select_candidate_suffixes,
)
from statmirror.llm.suffix_sort import find_repeated_suffixes
from statmirror.llm.texts import raw_text
from statmirror.operators.skew import Lookup, join_lookup
from statmirror.scratch import materialize_measured
from statmirror.session import changed_settings

# ``variant`` distinguishes rows that share an id but have different texts. It is usually 0.
TEXT_KEY = ["doc_id", "variant"]

# The prefilter's shuffle output depends on which documents share a batch. If a retried task reads
# its rows in a different order, Spark must detect it and not mix output from the two attempts.
RETRY_SETTINGS = {
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    anchor_bytes: int = 28,
    bucket_suffixes: int = 150_000,
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (zero-based ``start``, exclusive
    ``end``) and the ``kept`` bytes for each row. Removal may split a UTF-8 character. Matches are
    found in the original input, may overlap, and never cross document boundaries. Repeats within a
    single document are retained.

    Exact duplicates are represented by their first occurrence. A prefilter then drops suffixes that
    cannot match (see :mod:`statmirror.llm.suffix_screen`), and the rest are sorted bytewise in
    buckets of about ``bucket_suffixes``. ``anchor_bytes`` only affects performance: longer anchors
    produce more records to prefilter but fewer false positives to sort.

    Null text is treated as empty. Texts shorter than ``min_bytes`` and rows with a null id are
    left unchanged.
    """
    if not max(8, min_bytes - MAX_SEGMENT_SUFFIXES + 1) <= anchor_bytes <= min_bytes:
        raise ValueError(
            "An anchor has at least 8 bytes, and 0 to 254 fewer than a passage."
        )
    spark = docs.sparkSession
    with eager_shuffle_cleanup(spark), changed_settings(spark, RETRY_SETTINGS):
        texts, n_bytes = _mark_exact_duplicates(docs, min_bytes)
        originals = texts.filter(_can_match(min_bytes) & ~F.col("is_copy")).select(
            *TEXT_KEY, "text"
        )
        candidates = select_candidate_suffixes(
            originals, n_bytes, min_bytes, anchor_bytes
        )
        segments, n_suffixes = materialize_measured(
            _extract_segments(originals, candidates, min_bytes),
            "segments",
            F.coalesce(F.sum(F.octet_length("bytes") - F.col("depth") + 1), F.lit(0)),
        )
        parallelism = spark.sparkContext.defaultParallelism
        n_buckets = max(parallelism, math.ceil(n_suffixes / bucket_suffixes))
        sort_rows = _build_sort_rows(segments, anchor_bytes)
        removed_spans = Lookup.measure(
            _merge_spans(find_repeated_suffixes(sort_rows, n_buckets))
        )

    size = F.octet_length("text")
    full_span = F.array(F.struct(F.lit(0).alias("start"), size.alias("end")))
    spans = F.when(F.col("is_copy"), full_span).otherwise(
        F.coalesce("spans", F.array())
    )
    return (
        join_lookup(texts, removed_spans, TEXT_KEY, "left")
        .withColumn("spans", spans)
        .withColumns({"n_bytes": size.cast("bigint"), "kept": _bytes_outside_spans()})
        .select("doc_id", "n_bytes", "spans", "kept")
    )


def _can_match(min_bytes: int) -> Column:
    return F.col("doc_id").isNotNull() & (F.octet_length("text") >= min_bytes)


def _mark_exact_duplicates(docs: DataFrame, min_bytes: int) -> tuple[DataFrame, int]:
    """Return binary texts with ``variant`` and ``is_copy``, and the total bytes eligible to match."""
    texts = docs.select(doc_id(), F.coalesce(raw_text(), F.lit(b"")).alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    digests = texts.filter(_can_match(min_bytes)).select(
        "doc_id",
        "text_hash",
        F.unhex(F.sha2("text", 256)).alias("digest"),
        F.octet_length("text").alias("size"),
    )
    digests, n_bytes = materialize_measured(
        digests, "digests", F.coalesce(F.sum("size"), F.lit(0))
    )
    min_id = F.min("doc_id").alias("first")
    max_id = F.max("doc_id").alias("last")
    id_ranges = digests.groupBy("digest").agg(min_id, max_id)
    variant = F.dense_rank().over(Window.partitionBy("doc_id").orderBy("text_hash")) - 1
    flags = (
        join_lookup(
            digests.distinct(),
            id_ranges.filter("first < last").drop("last"),
            ["digest"],
            "left",
        )
        .withColumns({"variant": variant, "is_copy": F.col("doc_id") > F.col("first")})
        .select("doc_id", "text_hash", "variant", "is_copy")
        .filter("variant > 0 OR is_copy")
    )
    marked = join_lookup(texts, flags, ["doc_id", "text_hash"], "left")
    return marked.fillna({"variant": 0, "is_copy": False}), n_bytes


def _extract_segments(
    texts: DataFrame, candidates: DataFrame, min_bytes: int
) -> DataFrame:
    """Return each candidate segment's ``bytes`` and the comparison ``depth`` of its suffixes."""

    def build_segments(text: Column) -> Column:
        def slice_segment(candidate: Column) -> Column:
            size = candidate["suffixes"] + min_bytes - 1
            depth = F.when(candidate["verdict"] == SORT_WHOLE, size).otherwise(
                min_bytes
            )
            segment = F.substr(text, candidate["start"] + 1, size)
            return candidate.withField("bytes", segment).withField("depth", depth)

        return F.transform("picks", slice_segment)

    sorted_candidates = F.sort_array(
        F.collect_list(F.struct("start", "suffixes", "anchor_at", "verdict"))
    )
    joined = join_lookup(
        texts,
        candidates.groupBy(TEXT_KEY).agg(sorted_candidates.alias("picks")),
        TEXT_KEY,
    )
    return joined.select(
        *TEXT_KEY, F.inline_outer(evaluate_once(F.col("text"), build_segments))
    )


def _build_sort_rows(segments: DataFrame, anchor_bytes: int) -> DataFrame:
    """Return one row per segment, exploding segments with hot anchors into one row per suffix."""
    strategy = F.col("verdict")
    offset = F.col("shift")
    offsets = F.when(
        strategy == SORT_SPREAD, F.sequence(F.lit(0), F.col("suffixes") - 1)
    )
    anchor = F.substr("bytes", F.col("anchor_at") + 1, F.lit(anchor_bytes))
    return segments.withColumn("shift", F.explode_outer(offsets)).select(
        *TEXT_KEY,
        (F.col("start") + F.coalesce(offset, F.lit(0))).alias("start"),
        F.coalesce(F.substr("bytes", offset + 1, "depth"), "bytes").alias("bytes"),
        "depth",
        F.when(strategy == SORT_TOGETHER, anchor).alias("anchor"),
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans into one sorted ``spans`` array per text."""
    window = Window.partitionBy(TEXT_KEY).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    group_start = F.when(
        F.col("start") > F.coalesce(prev_max_end, F.lit(-1)), F.col("start")
    )
    return (
        spans.withColumn("opens", group_start)
        .select(*TEXT_KEY, F.max("opens").over(window).alias("start"), "end")
        .groupBy(*TEXT_KEY, "start")
        .agg(F.max("end").alias("end"))
        .groupBy(TEXT_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _bytes_outside_spans() -> Column:
    """Concatenate the bytes outside ``spans``. Spark's string concatenation preserves raw bytes."""

    def remove_spans(text: Column) -> Column:
        starts = F.array_prepend("spans.end", 0)
        ends = F.array_append("spans.start", F.octet_length(text))
        slices = F.zip_with(
            starts, ends, lambda start, end: F.substr(text, start + 1, end - start)
        )
        return F.concat_ws("", slices.cast("array<string>")).cast("binary")

    return evaluate_once(F.col("text"), remove_spans)
