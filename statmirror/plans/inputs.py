"""Shared inputs for the named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statmirror.operators.documents import (
    get_latest_document,
    latest_versions,
    population_records,
)
from statmirror.operators.series import current_values, parse_observations
from statmirror.operators.walk import WalkResult, walk_directory
from statmirror.scratch import scratch_folder
from statmirror.sources.archive import ArchivedStore, restore_store
from statmirror.sources.manifest import Manifest
from statmirror.sources.recorded_hosts import RecordedHosts
from statmirror.sources.store import ObjectStore
from statmirror.sources.tables import read_documents, read_table


def observations(spark: SparkSession, tables: str) -> DataFrame:
    """Read the observations from all releases, with columns trimmed and cast."""
    return parse_observations(read_table(spark, tables, "observations"))


def read_current_values(spark: SparkSession, tables: str) -> DataFrame:
    """Read the latest value for each series, year and period."""
    return current_values(observations(spark, tables))


def read_national_records(spark: SparkSession, tables: str) -> DataFrame:
    """Read the records of the latest national population document; empty if it is invalid."""
    return population_records(
        get_latest_document(read_table(spark, tables, "population_docs"))
    )


def read_current_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Read each population document's latest version, repartitioned for per-document processing."""
    documents = read_table(spark, tables, "population_docs")
    return latest_versions(documents, "doc_id").repartition("object_key")


def roots(spark: SparkSession, tables: str) -> DataFrame:
    """Read the configuration of each mirror root."""
    return read_table(spark, tables, "mirror_roots")


def pages(spark: SparkSession, tables: str) -> DataFrame:
    """Read the recorded directory pages."""
    return read_documents(spark, tables, "listing_pages")


def walk(spark: SparkSession, tables: str) -> WalkResult:
    """Traverse all roots using the recorded pages."""
    return walk_directory(roots(spark, tables), pages(spark, tables))


def hosts(spark: SparkSession, tables: str) -> RecordedHosts:
    """Return hosts that replay the recorded pages and HTTP responses."""
    return RecordedHosts(
        pages(spark, tables),
        read_table(spark, tables, "file_replies"),
        read_table(spark, tables, "api_replies"),
    )


def store(spark: SparkSession, tables: str) -> ObjectStore:
    """Restore a working copy of the object store, with one file per object."""
    objects = read_documents(spark, tables, "stored_objects")
    return restore_store(objects, scratch_folder(spark, "store"))


def open_archived_store(spark: SparkSession, tables: str) -> ArchivedStore:
    """Open a working copy of the object store, for jobs that access only some of its objects."""
    objects = read_table(spark, tables, "stored_objects")
    return ArchivedStore.create(objects, scratch_folder(spark, "store"))


def manifest(spark: SparkSession, tables: str) -> Manifest:
    """Create a working copy of the manifest."""
    state = read_table(spark, tables, "sync_state")
    return Manifest.create(spark, scratch_folder(spark, "manifest"), state)
