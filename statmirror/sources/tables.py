"""Schemas and readers for the Parquet tables that the named queries use."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statmirror.tasks import bytes_per_core, repartition_for_parallelism

SCHEMAS = {
    "observations": (
        "series_id string, year string, period string, value string, footnote_codes string, "
        "release_id bigint, released_at timestamp_ntz"
    ),
    "series_files": "file_id bigint, object_key string, landed_at timestamp_ntz, content string",
    "population_docs": "doc_id bigint, object_key string, landed_at timestamp_ntz, body string",
    "mirror_roots": (
        "root_id bigint, base_url string, target_prefix string, series_key string, "
        "api_url string, landing_key string"
    ),
    "listing_pages": "url string, status int, body binary",
    "file_replies": (
        "url string, method string, attempt int, status int, last_modified string, body binary, "
        "elapsed_ms int, error string"
    ),
    "api_replies": (
        "url string, attempt int, status int, content_encoding string, body binary, "
        "elapsed_ms int, error string"
    ),
    "sync_state": "url string, root_id bigint, target_key string, last_modified string",
    "stored_objects": (
        "object_key string, modified_at timestamp_ntz, locked boolean, content binary"
    ),
    "sync_log": (
        "entry_id bigint, run_id bigint, root_id bigint, url string, target_key string, "
        "outcome string, last_modified string, size_bytes bigint, error string, "
        "logged_at timestamp_ntz"
    ),
    "store_events": (
        "message_id string, event_name string, object_key string, size_bytes bigint, "
        "event_time timestamp_ntz, delivered_at timestamp_ntz"
    ),
}

# Typical size of a Parquet row group, the smallest unit that a task can read.
ROW_GROUP_BYTES = 128 * 1024 * 1024


def table_path(tables_dir: str, name: str) -> str:
    """Return the path of a table, which may be a file or a folder."""
    return f"{tables_dir}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_documents(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    splitter: Callable[[DataFrame], DataFrame] | None = None,
    stream: bool = False,
) -> DataFrame:
    """Read or stream a table with one file per row, for processing that costs more than the scan.

    If the table has too few row groups to use every core, it is repartitioned by its first column,
    or evenly after splitting if a ``splitter`` is given. Larger tables are not shuffled.
    """
    table = read_table(spark, tables_dir, name)
    files = stream_table(spark, tables_dir, name) if stream else table
    df, keys = (splitter(files), []) if splitter else (files, files.columns[:1])
    return (
        repartition_for_parallelism(df, *keys)
        if bytes_per_core(table) < ROW_GROUP_BYTES
        else df
    )


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table as a stream that picks up new files as they are added."""
    # A streaming source needs a folder or a glob; the braces form a glob, so single files work too.
    return stream_folder(spark, f"{tables_dir}/{{{name}.parquet}}", name)


def stream_folder(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream the Parquet files in ``folder`` using the schema of the table ``name``.

    Micro-batches are capped at a few row groups per core, so stopping during a backlog loses
    little work.
    """
    batch_bytes = 8 * ROW_GROUP_BYTES * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(folder)


def empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(0).select(*null_columns).filter(F.lit(False))
