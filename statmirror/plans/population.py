"""Queries on the landed population documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmirror.jobs import ingest
from statmirror.operators import documents, population
from statmirror.plans import inputs
from statmirror.scratch import materialize, scratch_folder
from statmirror.sources.archive import parse_landing_metadata, restore_landed_files
from statmirror.sources.files import read_whole_files
from statmirror.sources.tables import read_documents, read_table
from statmirror.sources.versioned import report_problems


def population_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the mean and standard deviation of 2013-2018 population per current document."""
    doc_keys = ["object_key", "doc_id"]
    parsed = documents.parse_documents(inputs.read_current_documents(spark, tables))
    parsed = materialize(parsed.select(*doc_keys, "records"), "documents")
    invalid = parsed.filter(F.isnull("records")).select(*doc_keys)
    report_problems(
        invalid, scratch_folder(spark, "invalid"), "Keys with an invalid document"
    )
    records = documents.flatten_records(
        parsed.filter(F.isnotnull("records")), keep_empty=True
    )
    return population.population_stats(records, formatted=True, by=doc_keys)


def flatten_population(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Load a folder of JSON documents into a single table of typed records."""
    raw_docs = read_documents(spark, tables, "population_docs")
    folder = restore_landed_files(
        raw_docs, "doc_id", "body", scratch_folder(spark, "landed")
    )
    files = parse_landing_metadata(read_whole_files(spark, folder), "doc_id")
    keys = read_table(spark, tables, "population_docs").select("doc_id", "object_key")
    bodies = files.select("doc_id", F.col("content").alias("body")).join(keys, "doc_id")
    records = ingest.load_population(bodies, out or scratch_folder(spark, "population"))
    return records.select(
        "doc_id", "position", "object_key", "nation_id", "nation", "year", "population"
    )


def validate_population_docs(spark: SparkSession, tables: str) -> DataFrame:
    """Validate all landed documents, flagging those that would break or distort the reports."""
    return documents.validate_documents(
        read_documents(spark, tables, "population_docs")
    )


def population_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """Return the records added, removed or revised between consecutive valid document versions."""
    raw_docs = read_documents(spark, tables, "population_docs")
    return population.revisions(documents.get_valid_documents(raw_docs))


def population_growth(spark: SparkSession, tables: str) -> DataFrame:
    """Compute annual growth per nation in the current documents, accounting for missing years."""
    return population.compute_growth(
        documents.population_records(inputs.read_current_documents(spark, tables))
    )


def project_population(spark: SparkSession, tables: str) -> DataFrame:
    """Project each nation's trend to missing and future years, which a join would drop."""
    records = documents.population_records(inputs.read_current_documents(spark, tables))
    return population.project_trend(records)
