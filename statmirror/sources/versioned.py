"""Versioned tables and reports, replaced atomically so that readers never see a partial write.

Each write goes to a new numbered subfolder, and readers use the latest one with a ``_SUCCESS``
marker. If a job fails midway, the previous version remains current. Concurrent writers are not
supported. Cleanup of old versions is left to the storage retention policy.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statmirror.sources import folders

logger = logging.getLogger(__name__)

# Values may contain newlines, so CSV files are not splittable. This limit keeps read tasks short.
CSV_FILE_ROWS = 250_000

_VERSION_NAME = re.compile(r"v(\d{10})(-\w+)?")


class MissingTableError(FileNotFoundError):
    """The table has no committed version."""


class VersionedTable:
    """A versioned Parquet table stored in ``folder``."""

    file_format = "parquet"
    write_options: dict[str, str | bool] = {}
    read_options: dict[str, str | bool] = {}

    def __init__(self, spark: SparkSession, folder: str, schema: str | StructType):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._newest_version() is not None

    def read(self) -> DataFrame:
        """Read the latest committed version as a snapshot that later writes do not affect."""
        version = self._newest_version()
        if version is None:
            raise MissingTableError(f"There is no complete table in {self.folder}.")
        return self._read_versions([version])

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace the table's contents with ``rows`` and read back the new version."""
        return self._read_versions([self._write_version(rows, "", partition_by)])

    def _version_names(self) -> list[str]:
        """List all versions, including uncommitted ones, newest first."""
        names = folders.list_child_names(self.spark, self.folder)
        return [name for name in reversed(names) if _VERSION_NAME.fullmatch(name)]

    def _is_complete(self, version: str) -> bool:
        return folders.exists(self.spark, f"{self.folder}/{version}/_SUCCESS")

    def _newest_version(self) -> str | None:
        return next(filter(self._is_complete, self._version_names()), None)

    def _read_versions(self, versions: Sequence[str]) -> DataFrame:
        reader = self.spark.read.format(self.file_format).schema(self.schema)
        paths = [f"{self.folder}/{version}" for version in versions]
        return reader.options(ignoreCorruptFiles=False, **self.read_options).load(paths)

    def _write_version(
        self, rows: DataFrame, suffix: str, partition_by: Sequence[str] = ()
    ) -> str:
        existing = self._version_names()
        next_number = (
            int(_VERSION_NAME.fullmatch(existing[0]).group(1)) + 1 if existing else 1
        )
        version = f"v{next_number:010}{suffix}"
        writer = rows.to(self.schema.toNullable()).write.format(self.file_format)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.options(**self.write_options).partitionBy(*partition_by)
        writer.save(f"{self.folder}/{version}")
        return version


class CsvReport(VersionedTable):
    """A versioned CSV report with a header. Nulls are empty fields and empty strings are ``""``."""

    _dialect = {"header": True, "escape": '"', "lineSep": "\n"}

    file_format = "csv"
    write_options = {
        **_dialect,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "maxRecordsPerFile": CSV_FILE_ROWS,
    }
    # Spark always reads an empty field as null. It preserves "" as an empty string only if
    # nullValue is something else, so use a random sentinel that never appears in the data.
    read_options = {**_dialect, "multiLine": True, "nullValue": uuid.uuid4().hex}


def write_table(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace the Parquet table in ``folder`` and read back the new version."""
    return VersionedTable(rows.sparkSession, folder, rows.schema).replace(
        rows, partition_by
    )


def write_csv_report(rows: DataFrame, folder: str) -> DataFrame:
    """Replace the CSV report in ``folder`` and read back the new version."""
    return CsvReport(rows.sparkSession, folder, rows.schema).replace(rows)


def report_problems(errors: DataFrame, folder: str, description: str) -> int:
    """Write ``errors`` as a table, log a warning if there are any, and return the row count."""
    observation = Observation()
    write_table(errors.observe(observation, F.count("*").alias("rows")), folder)
    count = observation.get["rows"]
    if count:
        logger.warning("%s: %d, listed in %s", description, count, folder)
    return count
