"""Ingest raw files into typed tables.

Each job parses its files once and writes valid and rejected rows as partitions of one table,
so both are committed together and reading one does not scan the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmirror.operators.documents import flatten_records, parse_documents
from statmirror.operators.series_files import (
    loaded_rows,
    parse_lines,
    reject_missing_keys,
)
from statmirror.operators.series_revisions import LANDING_ORDER, upsert
from statmirror.sources.versioned import VersionedTable, write_table


def load_series(lines: DataFrame, out: str) -> DataFrame:
    """Write the parsed lines to ``out``, partitioned by ``kind``, and return the written table."""
    return write_table(parse_lines(lines), out, partition_by=["kind"])


def load_population(documents: DataFrame, out: str) -> DataFrame:
    """Write the documents' records to ``out`` and return them from the written table.

    Invalid documents are quarantined under ``kind=rejected`` with their ``body``.
    """
    is_invalid = F.isnull("records")
    parsed = parse_documents(documents).withColumns(
        {
            "kind": F.when(is_invalid, "rejected").otherwise("record"),
            "body": F.when(is_invalid, F.col("body")),
        }
    )
    is_record = F.col("kind") == "record"
    rows = flatten_records(parsed, keep_empty=True).filter(
        ~is_record | F.isnotnull("position")
    )
    return (
        write_table(rows, out, partition_by=["kind"])
        .filter(is_record)
        .drop("kind", "body")
    )


def upsert_series(table: VersionedTable, lines: DataFrame, out: str) -> DataFrame:
    """Upsert lines from landed files into a table of current values; return the merged rows.

    ``lines`` must include ``file_id`` and ``landed_at``. Parsed lines are written to ``out``, with
    rejected files and rows missing a key under ``kind=rejected``.
    """
    parsed = write_table(
        reject_missing_keys(parse_lines(lines)), out, partition_by=["kind"]
    )
    return write_table(
        upsert(table.read(), loaded_rows(parsed, *LANDING_ORDER)), table.folder
    )
