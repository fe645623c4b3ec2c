"""Input tables and production settings shared by the corpus queries and the pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statmirror.llm import mixing, packing
from statmirror.llm.labels import fold
from statmirror.llm.tokens import resolve_vocabulary_path

VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def is_language_quality_holdout() -> Column:
    """Return whether a document is held out from language and quality model training."""
    return fold(3).eqNullSafe(1)


def is_toxicity_holdout() -> Column:
    """Return whether a document is held out from toxicity model training."""
    return fold(5).eqNullSafe(0)


def select_training_labels(
    df: DataFrame, label_col: str, is_holdout: Column
) -> DataFrame:
    """Select ``doc_id`` and ``label`` for rows outside the holdout set."""
    return df.filter(~is_holdout).select("doc_id", F.col(label_col).alias("label"))


def plan_production_mixture(docs: DataFrame) -> mixing.Mixture:
    """Plan the production mixture with round-robin source weights of 5, 2 and 1.

    Sources share a budget of 150% of the total word count, capped at two epochs.
    """
    weights = mixing.round_robin_weights(SOURCE_WEIGHTS)
    return mixing.plan_mixture(docs, weights, MIX_BUDGET, MAX_EPOCHS)


def build_production_chunks(docs: DataFrame) -> DataFrame:
    """Split documents into chunks of at most 4096 tokens, with token ``ids`` and their checksum."""
    chunks = packing.tokenize_and_chunk(
        docs, resolve_vocabulary_path(VOCABULARY), END_OF_DOCUMENT_ID
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))
