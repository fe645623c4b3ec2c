"""Readers for raw text and JSON files."""

from __future__ import annotations

import json
import re

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from statmirror.operators.series_files import split_lines
from statmirror.sources import folders
from statmirror.sources.listing import Listing, list_files
from statmirror.sources.pieces import (
    SPLIT_BYTES,
    TASK_BYTES,
    split_into_ranges,
    read_range,
)
from statmirror.tasks import call_per_row, repartition_for_parallelism

# Matches the hidden names that Spark's file sources ignore, anywhere in a path.
_HIDDEN_NAME = r"/\.|(?:/_[^/=]*|\._COPYING_)(?:/|\z)"


def read_delimited(
    spark: SparkSession,
    path: str,
    sep: str = "\t",
    schema: str | StructType | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read delimited files with a common header, inferring types unless ``schema`` is given.

    A mismatched header fails the job. Whitespace is trimmed first, so a blank field does not cause
    a numeric column to be inferred as a string. ``multiline`` allows line breaks in quoted fields.
    In that mode, large files are still split across tasks if every line is a complete record.
    """
    return spark.read.csv(
        path,
        schema=schema,
        sep=sep,
        header=True,
        enforceSchema=False,
        inferSchema=schema is None,
        ignoreLeadingWhiteSpace=True,
        ignoreTrailingWhiteSpace=True,
        multiLine=multiline and not _should_split(spark, path, sep),
    )


def read_json_document(
    spark: SparkSession,
    path: str,
    schema: str | StructType | None = None,
    path_column: str | None = None,
) -> DataFrame:
    """Read each file as one single-line or multiline JSON document. Malformed JSON fails the job.

    A top-level array produces one row per element. Names starting with ``_`` or a dot are
    ignored. If given, ``path_column`` names an extra column containing the source file path.

    Directory listing runs on the executors, so it scales to any number of files. Glob patterns and
    file systems that only Spark supports fall back to Spark's reader, which collects the listing
    on the driver.
    """
    if not _tasks_can_open(spark, path):
        df = spark.read.json(
            path, schema, multiLine=True, mode="FAILFAST", recursiveFileLookup=True
        )
        return (
            df.withColumn(path_column, F.col("_metadata.file_path"))
            if path_column
            else df
        )

    raw_json_df = _read_json_texts(spark, path)
    if schema is None:
        schema = spark.read.json(
            raw_json_df.rdd.map(lambda row: row.content), mode="FAILFAST"
        ).schema
    record_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    malformed_error = F.raise_error(F.concat(F.lit("Not a JSON object in "), "path"))
    parsed = F.from_json("content", ArrayType(record_schema), {"mode": "FAILFAST"})
    records = F.transform(parsed, lambda element: F.coalesce(element, malformed_error))
    path_cols = [F.col("path").alias(path_column)] if path_column else []
    return raw_json_df.select(F.inline(records), *path_cols)


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``path`` and ``content`` of a file, or of each file under a directory.

    The content is the file's bytes cast to a string. All files are included, regardless of name
    or size, except those marked as deleted in their store.
    """
    file_system, listing = _list_live_files(spark, path)

    def read_file(file_path: str) -> dict:
        with file_system.open_input_file(file_path) as source:
            return {"content": source.read()}

    files_df = repartition_for_parallelism(
        listing.files.select("path"), "path", tasks=listing.total_bytes / TASK_BYTES
    )
    return _cast_content_to_string(
        call_per_row(files_df, read_file, ["path"], "content binary")
    )


def read_series_lines(
    spark: SparkSession,
    path: str,
    piece_bytes: int = SPLIT_BYTES,
    all_columns: bool = False,
) -> DataFrame:
    """Read the files at ``path`` as numbered lines, each with its file's column layout.

    All files are read in splits of ``piece_bytes``. A first pass counts the lines in all but each
    file's last split, so line number offsets can be computed without shuffling any text.
    """
    file_system, listing = _list_live_files(spark, path)
    num_tasks = listing.total_bytes / TASK_BYTES
    split_cols = ["path", "_start", "_end"]

    def count_lines(file_path: str, start: int, end: int, file_size: int) -> dict:
        lines = (
            read_range(file_system, file_path, start, end)[1]
            if end < file_size
            else b""
        )
        return {"skipped_lines": lines.count(b"\n")}

    def read_split(file_path: str, start: int, end: int) -> dict:
        return {"content": b"".join(read_range(file_system, file_path, start, end))}

    splits_df = repartition_for_parallelism(
        split_into_ranges(listing.files, piece_bytes), *split_cols, tasks=num_tasks
    )
    if listing.largest_bytes > piece_bytes:
        preceding_window = Window.partitionBy("path").orderBy("_start")
        preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
        splits_df = call_per_row(
            splits_df, count_lines, [*split_cols, "size_bytes"], "skipped_lines int"
        )
        line_offset = F.sum("skipped_lines").over(preceding_window).cast("int")
        splits_df = splits_df.withColumn("skipped_lines", line_offset)
        splits_df = repartition_for_parallelism(splits_df, *split_cols, tasks=num_tasks)
    blocks_df = call_per_row(
        splits_df,
        read_split,
        split_cols,
        "content binary",
        ["_start", "_end", "size_bytes"],
    )
    return split_lines(_cast_content_to_string(blocks_df), all_columns)


def _should_split(spark: SparkSession, path: str, sep: str) -> bool:
    """Return whether a file is too large for one task and line-based parsing gives the same result."""
    files_df = spark.read.format("binaryFile").load(path)
    largest_file = files_df.agg(F.max(F.struct("length", "path"))).first()[0]
    if not largest_file or largest_file.length <= TASK_BYTES:
        return False
    if b"\n" not in folders.read_bytes(spark, largest_file.path, SPLIT_BYTES):
        return False

    lines_df = spark.read.text(path, lineSep="\n")
    line, sep_pattern = F.col("value"), re.escape(sep)
    field_pattern = rf'(?:"(?:[^"\\]++|\\.)*+"|(?:(?!{sep_pattern})[^"])*+)'
    has_balanced_quotes = ~line.contains('"') | line.rlike(
        rf"^{field_pattern}(?:{sep_pattern}{field_pattern})*+\r?\z"
    )
    # Line-based parsing treats CR as a record terminator and drops blank rows and repeated headers.
    is_single_line = ~line.contains("\r") | (F.instr(line, "\r") == F.length(line))
    is_record = has_balanced_quotes & is_single_line & line.rlike(r"[^\x00-\x20]|^\z")
    is_splittable = F.every(is_record) & (
        F.count_if(line == lines_df.first().value) == 1
    )
    file_checks_df = lines_df.groupBy("_metadata.file_path").agg(
        is_splittable.alias("is_plain")
    )
    return file_checks_df.filter(~F.col("is_plain")).isEmpty()


def _tasks_can_open(spark: SparkSession, path: str) -> bool:
    try:
        folders.resolve_arrow_path(spark, path)
    except (OSError, ValueError):
        return False
    return folders.exists(spark, path)


def _read_json_texts(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``path`` and decompressed UTF-8 ``content`` of each non-hidden, non-empty file."""
    file_system, listing = _list_live_files(spark, path)
    _, root = folders.resolve_arrow_path(spark, path)

    def read_as_utf8(file_path: str) -> dict:
        with file_system.open_input_stream(file_path) as source:
            content = source.read()
        return {"content": content.decode(json.detect_encoding(content)).encode()}

    is_hidden = F.substr("path", F.lit(len(root.rstrip("/")) + 1)).rlike(_HIDDEN_NAME)
    visible_df = listing.files.filter(~is_hidden & (F.col("size_bytes") > 0)).select(
        "path"
    )
    files_df = repartition_for_parallelism(
        visible_df, "path", tasks=listing.total_bytes / TASK_BYTES
    )
    return _cast_content_to_string(
        call_per_row(files_df, read_as_utf8, ["path"], "content binary")
    )


def _list_live_files(
    spark: SparkSession, path: str
) -> tuple[arrow_fs.FileSystem, Listing]:
    if not folders.exists(spark, path):
        raise FileNotFoundError(f"There is no file or folder at {path}.")
    file_system, root = folders.resolve_arrow_path(spark, path)
    root_df = spark.range(1, numPartitions=1).select(F.lit(root).alias("path"))
    return file_system, list_files(root_df, file_system)


def _cast_content_to_string(files: DataFrame) -> DataFrame:
    return files.withColumn("content", F.col("content").cast("string"))
