"""Mirror sync job: copy new and changed files, delete stale objects, and update the manifest.

A sync cycle builds the full plan, runs the deletes, and then copies files in batches ("waves"),
committing each batch to the manifest and the log. Every change is idempotent, so an interrupted
cycle can be resumed by rerunning it, and at most one batch is downloaded again.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmirror.operators import reconcile
from statmirror.operators.relational import project, union_by_name
from statmirror.operators.skew import join_lookup, prefilter_by_key_hash
from statmirror.operators.walk import WalkResult, walk_directory
from statmirror.scratch import materialize_measured
from statmirror.sources.hosts import Hosts
from statmirror.sources.manifest import Manifest
from statmirror.sources.run_log import RunLog
from statmirror.sources.store import LOCKED_ERROR, ObjectStore
from statmirror.sources.versioned import report_problems
from statmirror.tasks import split_into_batches, run_concurrently

# Target number of files per core in a batch, unless the caller requests smaller batches.
WAVE_FILES_PER_CORE = 1_000

# Each batch costs a commit and, for recorded hosts, a full scan of the responses. Beyond this many
# batches the batch size grows instead, so the overhead does not become quadratic in mirror size.
MAX_WAVES = 6

OUTCOME_COLUMNS = [
    *reconcile.FILE_KEY_COLUMNS,
    "target_key",
    "outcome",
    "last_modified",
    "content_md5",
    "size_bytes",
    "error",
]


@dataclass(frozen=True)
class Plan:
    """Sync plan, computed against the manifest snapshot ``known`` before any change is applied.

    Each step's ``label`` comes from :func:`reconcile.detect_changes`, or is ``orphan`` or
    ``leftover``. For steps already known to fail, ``error`` holds the reason.
    """

    walk: WalkResult
    known: DataFrame
    steps: DataFrame
    n_copies: int
    n_removals: int

    def copies(self) -> DataFrame:
        """Return the steps that download a file."""
        return self.steps.filter(needs_copy()).drop("size_bytes", "error")

    def waves(self, batch_size: int | None = None) -> list[DataFrame]:
        """Split the copies into one or more batches. ``batch_size`` can only make them smaller."""
        default_size = (
            WAVE_FILES_PER_CORE
            * self.steps.sparkSession.sparkContext.defaultParallelism
        )
        n_batches = min(math.ceil(self.n_copies / default_size), MAX_WAVES)
        if batch_size:
            n_batches = max(n_batches, math.ceil(self.n_copies / batch_size))
        return split_into_batches(self.copies(), n_batches, *reconcile.FILE_KEY_COLUMNS)


@dataclass(frozen=True)
class Cycle:
    """Result of a sync cycle.

    ``outcomes`` has one row per listed or tracked file of the synced roots: copied, skipped,
    deleted or failed. ``leftovers`` has one row per object found under a root with no manifest
    entries: purged, locked or failed. ``log`` holds the entries written by this cycle.
    """

    walk: WalkResult
    outcomes: DataFrame
    leftovers: DataFrame
    log: RunLog

    def problems(self) -> DataFrame:
        """Return failures and aborted roots as ``root_id``, ``url``, ``target_key``, ``error``."""
        aborted = project(
            self.walk.roots.filter("verdict != 'ok'"), "root_id", error="verdict"
        )
        results = union_by_name(self.outcomes, self.leftovers, aborted)
        return results.select("root_id", "url", "target_key", "error").dropna(
            subset=["error"]
        )

    def clean_roots(self) -> DataFrame:
        """Return the ``root_id`` of each root that synced with no failed files."""
        failed_roots = (
            self.outcomes.filter(F.col("outcome") == "failed")
            .select("root_id")
            .distinct()
        )
        return (
            self.walk.syncable_roots()
            .select("root_id")
            .join(failed_roots, "root_id", "anti")
        )


def needs_copy() -> Column:
    """Return a predicate matching steps that download a file."""
    return F.col("label").isin("new", "changed")


def needs_delete() -> Column:
    """Return a predicate matching steps that delete an object."""
    return F.col("label").isin("orphan", "leftover")


def sync_mirror(
    roots: DataFrame,
    manifest: Manifest,
    store: ObjectStore,
    hosts: Hosts,
    out: str,
    refresh_unversioned: bool = False,
    wave_files: int | None = None,
) -> Cycle:
    """Run one cycle for all roots, and append each file's outcome to ``out/sync_log.parquet``.

    Failures are written to ``out/mirror_problems`` and do not abort the run. With
    ``refresh_unversioned``, files whose host sends no version are copied on every run.
    """
    plan = plan_cycle(roots, manifest.read(), store, hosts, refresh_unversioned)
    return run_cycle(plan, plan.waves(wave_files), manifest, store, hosts, out)


def plan_cycle(
    roots: DataFrame,
    manifest_df: DataFrame,
    store: ObjectStore,
    hosts: Hosts,
    refresh_unversioned: bool = False,
) -> Plan:
    """Crawl and probe the hosts, and materialize the resulting sync plan."""
    walk = walk_directory(roots, hosts.listings(roots))
    listed = walk.of_syncable_roots(walk.found).select(
        *reconcile.FILE_KEY_COLUMNS, "target_key"
    )
    changes = reconcile.detect_changes(
        hosts.probe(listed), manifest_df, refresh_unversioned
    )
    skipped_key = F.when(F.col("label") == "unchanged", F.col("target_key"))
    changes = store.with_sizes(changes, skipped_key, walk.n_found)
    orphans = reconcile.find_orphans(walk.of_syncable_roots(manifest_df), listed)
    stored = store.list(
        reconcile.find_prefixes_without_manifest(walk.syncable_roots(), manifest_df)
    )
    leftovers = reconcile.plan_initial_purge(stored, listed)

    orphans = store.with_locks(orphans.withColumnRenamed("target_key", "object_key"))
    removals = union_by_name(
        orphans.withColumn("label", F.lit("orphan")),
        leftovers.withColumns({"label": F.lit("leftover"), "key_in_use": F.lit(False)}),
    ).withColumnsRenamed({"object_key": "target_key", "last_modified": "state_token"})
    lock_error = F.when(F.col("locked") & ~F.col("key_in_use"), LOCKED_ERROR)
    steps = union_by_name(
        changes, removals.withColumn("error", lock_error).drop("size_bytes")
    ).select(
        *reconcile.FILE_KEY_COLUMNS,
        "target_key",
        "label",
        "state_token",
        "remote_token",
        "size_bytes",
        "error",
    )
    counts = F.count_if(needs_copy()), F.count_if(needs_delete())
    return Plan(walk, manifest_df, *materialize_measured(steps, "plan", *counts))


def run_cycle(
    plan: Plan,
    batches: Sequence[DataFrame],
    manifest: Manifest,
    store: ObjectStore,
    hosts: Hosts,
    out: str,
) -> Cycle:
    """Execute a plan whose copy steps are split into ``batches``.

    Deletes must finish before the first commit, since a root with manifest entries is never purged.
    """
    spark = store.spark

    def copy_batch(batch: DataFrame) -> DataFrame:
        return _with_outcomes(hosts.download(batch, store))

    log, removals, *copy_results = run_concurrently(
        spark,
        lambda: RunLog(plan.walk.syncable_roots(), out),
        lambda: delete_stale_objects(plan, store),
        lambda: copy_batch(batches[0]),
    )
    for batch in batches[1:]:
        log.append(copy_results[-1])
        manifest.record_copies(copy_results[-1])
        copy_results.append(copy_batch(batch))

    is_leftover = F.col("label") == "leftover"
    noop_steps = plan.steps.filter(~needs_copy() & ~needs_delete())
    other_results = _with_outcomes(
        union_by_name(noop_steps, removals.filter(~is_leftover))
    )
    error = F.col("error")
    purge_outcome = F.when(error == LOCKED_ERROR, "locked").when(
        error.isNotNull(), "failed"
    )
    leftovers = removals.filter(is_leftover).select(
        "root_id",
        "target_key",
        purge_outcome.otherwise("purged").alias("outcome"),
        "error",
    )
    cycle = Cycle(
        plan.walk,
        union_by_name(other_results, *copy_results).select(OUTCOME_COLUMNS),
        leftovers,
        log,
    )
    report_args = (
        cycle.problems(),
        f"{out}/mirror_problems",
        "Failed files and aborted roots",
    )
    run_concurrently(
        spark,
        lambda: log.append(union_by_name(other_results, copy_results[-1])),
        lambda: manifest.replace(reconcile.merge_manifest(plan.known, cycle.outcomes)),
        lambda: report_problems(*report_args),
    )
    return cycle


def delete_stale_objects(plan: Plan, store: ObjectStore) -> DataFrame:
    """Delete orphaned and leftover objects, and return their steps with any ``error``.

    Roots share the store, so a key dropped by one is retained while another lists or tracks it.
    """
    # Reference-count each key: listed files and manifest rows add one, and orphans subtract one.
    label = F.col("label")
    ref_count = F.sum(
        F.when(label == "orphan", -1).when(label == "leftover", 0).otherwise(1)
    )
    removals = plan.steps.filter(needs_delete())
    refs = prefilter_by_key_hash(
        union_by_name(plan.steps, plan.known), removals, "target_key", plan.n_removals
    )
    refs_by_key = refs.groupBy(F.col("target_key").alias("object_key"))
    unreferenced_keys = refs_by_key.agg(ref_count.alias("claims")).filter("claims = 0")
    results, n_failures = store.delete_counting_faults(
        unreferenced_keys, plan.n_removals
    )
    if not n_failures:
        return removals
    failures = project(
        results.dropna(subset="error"), target_key="object_key", failure="error"
    )
    removals = join_lookup(removals, failures, ["target_key"], "left")
    return removals.withColumn("error", F.coalesce("error", "failure")).drop("failure")


def _with_outcomes(steps: DataFrame) -> DataFrame:
    outcome = (
        F.when(F.col("error").isNotNull(), "failed")
        .when(needs_copy(), "copied")
        .when(needs_delete(), "deleted")
        .otherwise("skipped")
    )
    version_token = F.when(outcome == "copied", F.col("remote_token"))
    version_token = version_token.when(outcome != "deleted", F.col("state_token"))
    return steps.withColumns({"outcome": outcome, "last_modified": version_token})
