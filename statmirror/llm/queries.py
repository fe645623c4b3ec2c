"""Corpus operators exposed as ``(spark, tables)`` queries with their production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statmirror.llm import (
    embedding_dedup,
    language_id,
    line_dedup,
    minhash,
    packing,
    quality_classifier,
    quality_rules,
    suffix_dedup,
    toxicity,
)
from statmirror.llm.inputs import (
    is_toxicity_holdout,
    is_language_quality_holdout,
    plan_production_mixture,
    build_production_chunks,
    read,
    select_training_labels,
)


def identify_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language, training on ``lang`` with one third held out."""
    docs = read(spark, tables, "documents")
    model = language_id.fit_language_model(
        docs, select_training_labels(docs, "lang", is_language_quality_holdout())
    )
    return _with_holdout_flag(model.predict(docs), is_language_quality_holdout())


def pack_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each document chunk a position in a 4096-token training sequence."""
    return packing.pack_chunks(
        build_production_chunks(read(spark, tables, "documents")).drop("ids")
    )


def deduplicate_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Remove duplicate line runs, passages and whole texts, keeping the first occurrence."""
    return line_dedup.deduplicate_lines(read(spark, tables, "documents"))


def find_embedding_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster embeddings linked by cosine similarity >= 0.9 and flag one to keep per cluster."""
    return embedding_dedup.find_embedding_duplicates(read(spark, tables, "embeddings"))


def classify_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the probability that each document is high quality, with one third held out."""
    labels = select_training_labels(
        read(spark, tables, "labels"), "quality", is_language_quality_holdout()
    )
    scored = quality_classifier.classify_quality(
        read(spark, tables, "documents"), labels
    )
    return _with_holdout_flag(scored, is_language_quality_holdout())


def remove_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Remove passages of 50+ bytes found in an earlier document and summarize each result."""
    deduplicated = suffix_dedup.remove_repeated_passages(
        read(spark, tables, "documents")
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def score_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Predict and explain each document's toxicity probability, with one fifth held out."""
    docs = read(spark, tables, "documents")
    labels = select_training_labels(
        read(spark, tables, "labels"), "toxic", is_toxicity_holdout()
    )
    return _with_holdout_flag(
        toxicity.fit_toxicity_model(docs, labels).score(docs), is_toxicity_holdout()
    )


def apply_quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's quality metrics and filter result.

    No language loses more than an additional 5% of its high-quality documents.
    """
    holdout = read(spark, tables, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )
    evaluated = quality_rules.evaluate_quality_rules(
        read(spark, tables, "documents"), holdout, ["lang"]
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "failed_rules"
    )


def mix_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Return the number of words each document contributes to the training mixture."""
    return plan_production_mixture(read(spark, tables, "documents")).shares()


def find_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster near-duplicate documents and flag one to keep per cluster.

    Two documents match when their four-word shingles have a Jaccard similarity of at least 0.8.
    """
    config = minhash.MinHashConfig(shingle_words=4)
    return minhash.find_near_duplicates(read(spark, tables, "documents"), config)


def _with_holdout_flag(scored: DataFrame, is_holdout: Column) -> DataFrame:
    return scored.select("doc_id", is_holdout.alias("held_out"), *scored.columns[1:])
