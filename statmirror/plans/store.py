"""Read-only queries that preview a sync cycle or inspect the object store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statmirror.operators import contents, reconcile, staleness
from statmirror.operators.relational import project
from statmirror.operators.replies import get_probe_results
from statmirror.operators.skew import join_on_prefix
from statmirror.operators.walk import WalkResult
from statmirror.plans import inputs
from statmirror.sources.tables import read_table
from statmirror.streaming.arrivals import filter_watched_arrivals
from statmirror.streaming.notifications import is_creation


def detect_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Classify each listed file as new, changed or unchanged relative to the manifest."""
    changes = _detect_changes(spark, tables, inputs.walk(spark, tables))
    return changes.select(
        "root_id", "url", "target_key", "label", "state_token", "remote_token"
    )


def find_orphans(spark: SparkSession, tables: str) -> DataFrame:
    """Find tracked files their host no longer lists, and the objects a deletion would affect."""
    orphans = _orphans(spark, tables, inputs.walk(spark, tables))
    objects = project(
        _read_object_metadata(spark, tables),
        "size_bytes",
        "locked",
        target_key="object_key",
    )
    return orphans.join(objects, "target_key", "left").select(
        "url", "root_id", "target_key", "key_in_use", "size_bytes", "locked"
    )


def plan_initial_purge(spark: SparkSession, tables: str) -> DataFrame:
    """List the objects that the next sync cycle will purge under roots with no sync state."""
    walk = inputs.walk(spark, tables)
    sync_state = read_table(spark, tables, "sync_state")
    prefixes = reconcile.find_prefixes_without_manifest(
        walk.syncable_roots(), sync_state
    )
    matched_objects = join_on_prefix(
        _read_object_metadata(spark, tables), "object_key", prefixes, "prefix"
    )
    objects_to_purge = reconcile.plan_initial_purge(matched_objects, walk.found)
    return objects_to_purge.select("root_id", "object_key", "size_bytes", "locked")


def detect_moved_files(spark: SparkSession, tables: str) -> DataFrame:
    """Detect files renamed on the host, which a sync cycle treats as an orphan and a new file."""
    walk = inputs.walk(spark, tables)
    return contents.find_moved_files(
        _detect_changes(spark, tables, walk),
        _orphans(spark, tables, walk),
        contents.get_remote_digests(read_table(spark, tables, "file_replies")),
        read_table(spark, tables, "stored_objects"),
    )


def verify_skipped_files(spark: SparkSession, tables: str) -> DataFrame:
    """Find files that the version check skips even though stored and remote content differ."""
    responses = read_table(spark, tables, "file_replies")
    return contents.find_missed_updates(
        read_table(spark, tables, "sync_state"),
        get_probe_results(responses),
        contents.get_remote_digests(responses),
        read_table(spark, tables, "stored_objects"),
    )


def list_objects(spark: SparkSession, tables: str) -> DataFrame:
    """List the stored objects under each root's prefix without reading their contents."""
    prefixes = reconcile.root_prefixes(inputs.roots(spark, tables))
    return (
        inputs.store(spark, tables)
        .list(prefixes)
        .selectExpr(
            "root_id",
            "object_key",
            "substr(object_key, length(prefix) + 1) AS rel_path",
            "size_bytes",
        )
    )


def audit_mirror(spark: SparkSession, tables: str) -> DataFrame:
    """Find missing and untracked objects in the store, neither of which a sync cycle detects."""
    prefixes = reconcile.root_prefixes(inputs.roots(spark, tables))
    objects = _read_object_metadata(spark, tables)
    matched_objects = join_on_prefix(objects, "object_key", prefixes, "prefix")
    return reconcile.audit_mirror(
        prefixes, read_table(spark, tables, "sync_state"), objects, matched_objects
    )


def folder_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the object count and total bytes for each folder in the store, at every depth."""
    return contents.aggregate_folder_sizes(_read_object_metadata(spark, tables))


def duplicate_objects(spark: SparkSession, tables: str) -> DataFrame:
    """Find objects with duplicate content and report the bytes used by redundant copies."""
    return contents.duplicate_objects(read_table(spark, tables, "stored_objects"))


def find_stale_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Find when and for how long each root's reports were stale relative to its series file."""
    events = read_table(spark, tables, "store_events")
    return staleness.find_stale_periods(
        inputs.roots(spark, tables),
        project(
            events.filter(is_creation()),
            series_key="object_key",
            changed_at="event_time",
        ),
        project(
            filter_watched_arrivals(events),
            landing_key="object_key",
            refreshed_at="delivered_at",
        ),
    )


def _read_object_metadata(spark: SparkSession, tables: str) -> DataFrame:
    return contents.with_size(read_table(spark, tables, "stored_objects")).drop(
        "content"
    )


def _detect_changes(spark: SparkSession, tables: str, walk: WalkResult) -> DataFrame:
    probe_results = inputs.hosts(spark, tables).probe(
        walk.of_syncable_roots(walk.found)
    )
    return reconcile.detect_changes(
        probe_results, read_table(spark, tables, "sync_state")
    )


def _orphans(spark: SparkSession, tables: str, walk: WalkResult) -> DataFrame:
    tracked_files = walk.of_syncable_roots(read_table(spark, tables, "sync_state"))
    return reconcile.find_orphans(tracked_files, walk.found)
