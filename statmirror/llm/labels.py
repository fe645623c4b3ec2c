"""Label preparation for model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmirror.llm.frames import doc_id, hash_to_uniform
from statmirror.operators.skew import join_lookup
from statmirror.scratch import materialize_measured


def fold(n_folds: int) -> Column:
    """Assign each row to one of ``n_folds`` folds by the CRC-32 of its ``doc_id`` as a string."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` per ``doc_id``, dropping nulls and documents with conflicting labels."""
    return (
        labels.select(doc_id(), "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(F.col("label") == F.col("highest"))
        .drop("highest")
    )


def sample_examples(
    docs: DataFrame, labels: DataFrame, limit: int, balanced: bool
) -> DataFrame:
    """Sample up to ``limit`` labelled documents (``doc_id``, ``text``, ``label``) by id hash.

    Sampling is uniform unless ``balanced`` is set, in which case each label gets roughly the same
    number of examples and rare labels keep all of theirs.
    """
    labelled = deduplicate_labels(labels).join(docs.select(doc_id()), "doc_id", "semi")
    labelled, n_labelled = materialize_measured(labelled, "labelled", F.count("*"))
    if balanced:
        with_counts = join_lookup(
            labelled, labelled.groupBy("label").count(), ["label"]
        )
    else:
        with_counts = labelled.withColumn("count", F.lit(n_labelled))
    # Pre-filter on each document's expected rank within its stratum to keep the top-k input small.
    sampled = (
        with_counts.withColumn("place", hash_to_uniform("doc_id") * F.col("count"))
        .filter(F.col("place") <= 2 * limit + 100)
        .orderBy("place", "doc_id")
        .limit(limit)
        .select("doc_id", "label")
    )
    examples = join_lookup(docs.select(doc_id(), "text"), sampled, ["doc_id"])
    return examples.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
