"""Sync state of the mirror: the version and object key of each mirrored file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmirror.operators.reconcile import FILE_KEY_COLUMNS
from statmirror.operators.relational import latest_per_group
from statmirror.sources.tables import SCHEMAS, empty_table
from statmirror.sources.versioned import MissingTableError, VersionedTable

# Suffix of an incremental version, which is applied on top of earlier ones, not in their place.
_COPIES_SUFFIX = "-copies"


class Manifest(VersionedTable):
    """Sync state of all roots, with one row per ``root_id`` and ``url``.

    A root with no rows has its prefix purged. To stop a mistyped path from triggering a purge,
    missing or unreadable state is an error, and empty state must be created with :meth:`create`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, SCHEMAS["sync_state"])

    @classmethod
    def create(
        cls, spark: SparkSession, folder: str, rows: DataFrame | None = None
    ) -> Manifest:
        """Create a manifest, either empty or seeded with ``rows``. Raise if one already exists."""
        manifest = cls(spark, folder)
        if manifest.exists():
            raise FileExistsError(f"There is a manifest in {folder} already.")
        manifest.replace(empty_table(spark, manifest.schema) if rows is None else rows)
        return manifest

    def record_copies(self, outcomes: DataFrame) -> None:
        """Upsert the copied files in ``outcomes`` without rewriting the rest of the state."""
        self._write_version(
            outcomes.filter(F.col("outcome") == "copied"), _COPIES_SUFFIX
        )

    def read(self) -> DataFrame:
        """Read the latest full snapshot, merged with the incremental versions committed since."""
        versions = []
        for version in filter(self._is_complete, self._version_names()):
            versions.append(version)
            if not version.endswith(_COPIES_SUFFIX):
                break
        else:
            raise MissingTableError(f"There is no complete table in {self.folder}.")
        state = self._read_versions(versions)
        if len(versions) == 1:
            return state
        state = state.withColumn("_file", F.col("_metadata.file_path"))
        return latest_per_group(state, FILE_KEY_COLUMNS, ["_file"]).drop("_file")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest committed sync state from ``folder``."""
    return Manifest(spark, folder).read()
