"""Reconcile remote listings, the manifest and the object store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmirror.functions.keys import ensure_trailing_slash
from statmirror.operators.relational import latest_per_group, project, union_by_name
from statmirror.operators.skew import join_lookup

FILE_KEY_COLUMNS = ["root_id", "url"]
MANIFEST_COLUMNS = ["url", "root_id", "target_key", "last_modified"]


def root_prefixes(roots: DataFrame) -> DataFrame:
    """Return each root's folder ``prefix``, excluding empty ones as they match the whole store."""
    prefix = F.col("target_prefix")
    return roots.filter(prefix != "").select(
        "root_id", ensure_trailing_slash(prefix).alias("prefix")
    )


def detect_changes(
    remote: DataFrame, manifest: DataFrame, refresh_unversioned: bool = False
) -> DataFrame:
    """Add a ``label`` to each probed file: probe_failed, new, unchanged or changed.

    ``remote_token`` is null if the probe failed. Version tokens are compared as opaque strings, so
    an older or reformatted token counts as a change, as does a null token in the manifest. A file
    whose host sends no token always appears unchanged unless ``refresh_unversioned`` is set.
    """
    is_unchanged = F.col("remote_token") == F.col("state_token")
    if refresh_unversioned:
        is_unchanged &= F.col("remote_token") != ""
    tracked = project(
        manifest, *FILE_KEY_COLUMNS, state_token="last_modified"
    ).withColumn("_known", F.lit(True))
    label = (
        F.when(F.col("remote_token").isNull(), "probe_failed")
        .when(F.col("_known").isNull(), "new")
        .when(is_unchanged, "unchanged")
        .otherwise("changed")
    )
    return (
        remote.join(tracked, FILE_KEY_COLUMNS, "left")
        .withColumn("label", label)
        .drop("_known")
    )


def find_orphans(manifest: DataFrame, remote: DataFrame) -> DataFrame:
    """Return manifest rows whose URL is no longer in the remote listing.

    ``key_in_use`` means a listed file in the same root shares the key, so the object must be kept.
    """
    in_use = remote.select(
        "root_id", "target_key", F.lit(True).alias("key_in_use")
    ).distinct()
    orphans = manifest.join(remote, FILE_KEY_COLUMNS, "anti").join(
        in_use, ["root_id", "target_key"], "left"
    )
    return orphans.fillna({"key_in_use": False})


def find_prefixes_without_manifest(roots: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the prefixes of roots with no manifest rows, whose next cycle is an initial sync."""
    return root_prefixes(roots).join(
        manifest.select("root_id").distinct(), "root_id", "anti"
    )


def plan_initial_purge(root_objects: DataFrame, remote: DataFrame) -> DataFrame:
    """Return objects under :func:`find_prefixes_without_manifest` that no remote file replaces."""
    remote_keys = project(remote, "root_id", object_key="target_key")
    return root_objects.join(remote_keys, ["root_id", "object_key"], "anti")


def merge_manifest(
    manifest: DataFrame,
    outcomes: DataFrame,
    keys: Sequence[str] = tuple(FILE_KEY_COLUMNS),
) -> DataFrame:
    """Upsert copied files and remove deleted ones. Expects at most one outcome per key.

    A failed operation leaves its manifest row unchanged, so the next cycle retries it.
    """
    outcome = F.col("outcome")
    unchanged = manifest.join(
        outcomes.filter(outcome.isin("copied", "deleted")), list(keys), "anti"
    )
    copied = outcomes.filter(outcome == "copied").fillna({"last_modified": ""})
    return union_by_name(
        unchanged.select(*MANIFEST_COLUMNS), copied.select(*MANIFEST_COLUMNS)
    )


def merge_log(manifest: DataFrame, log: DataFrame) -> DataFrame:
    """Apply each URL's latest logged copy or delete to the manifest. Idempotent."""
    changes = log.filter(F.col("outcome").isin("copied", "deleted"))
    latest_changes = latest_per_group(changes, ["url"], ["logged_at", "entry_id"])
    return merge_manifest(manifest, latest_changes, ["url"])


def audit_mirror(
    prefixes: DataFrame,
    manifest: DataFrame,
    objects: DataFrame,
    root_objects: DataFrame,
) -> DataFrame:
    """Return each root's keys that are tracked but ``missing``, or stored but ``untracked``.

    ``objects`` is the whole store; ``root_objects`` maps each root to the objects under its prefix.
    """
    tracked = manifest.groupBy("root_id", F.col("target_key").alias("object_key")).agg(
        F.min("url").alias("url")
    )
    missing = (
        join_lookup(tracked, prefixes.select("root_id"), ["root_id"], "semi")
        .join(objects, "object_key", "anti")
        .select("root_id", "object_key", F.lit("missing").alias("finding"), "url")
    )
    untracked = root_objects.join(tracked, ["root_id", "object_key"], "anti").select(
        "root_id", "object_key", F.lit("untracked").alias("finding"), "size_bytes"
    )
    return union_by_name(missing, untracked)
