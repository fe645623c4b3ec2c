"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last preserve the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmirror.llm import inputs, line_dedup, minhash, packing, quality_classifier
from statmirror.scratch import releasing_scratch, scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts."""
    labels = inputs.read(spark, sf_dir, "labels")
    labels = inputs.select_training_labels(
        labels, "quality", inputs.is_language_quality_holdout()
    )
    model = quality_classifier.fit_quality_model(
        quality_classifier.extract_text_features(docs), labels
    )
    return model.keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, drop documents left blank, and recompute ``n_chars``."""
    deduplicated = line_dedup.drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group that shares 80% of its five-word shingles."""
    return minhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times per the source mixture, preserving its id."""
    return inputs.plan_production_mixture(docs).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every row, including repeated rows, into 4096-token sequences.

    Each chunk includes its token ``ids``, which ``assemble_sequences`` uses to build the sequences.
    """
    packed = packing.pack_chunks(inputs.build_production_chunks(docs))
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written to shared storage and read back."""
    docs = inputs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = scratch_folder(spark, name)
        with releasing_scratch(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(folder)
        docs = spark.read.schema(result.schema).parquet(folder)
    return docs
