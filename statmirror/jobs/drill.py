"""Crash recovery drill on recorded traffic: interrupt a cycle, restart it and measure the cost."""

from __future__ import annotations

import math
from contextlib import suppress
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmirror.jobs.mirror import plan_cycle, run_cycle, sync_mirror
from statmirror.operators.reconcile import FILE_KEY_COLUMNS
from statmirror.operators.relational import project, union_by_name
from statmirror.operators.replies import ACCEPT, FILE_RETRY_POLICY, get_final_responses
from statmirror.sources.manifest import Manifest
from statmirror.sources.recorded_hosts import RecordedHosts
from statmirror.sources.store import ObjectStore

# Interrupt just before this fraction of the copies, so that at least half have completed.
INTERRUPT_FRACTION = 0.75


class SimulatedInterruption(Exception):
    """Raised to simulate a crash during a recovery drill."""


@dataclass(frozen=True)
class MeteredHosts(RecordedHosts):
    """Tracks the ``downloads`` actually performed and interrupts the job after ``last_wave``."""

    last_wave: int | None = None
    downloads: list[DataFrame] = field(default_factory=list)

    def download(self, files: DataFrame, store: ObjectStore) -> DataFrame:
        if len(self.downloads) == self.last_wave:
            raise SimulatedInterruption
        self.downloads.append(super().download(files, store))
        return self.downloads[-1]


def run_recovery_drill(
    roots: DataFrame,
    manifest: Manifest,
    store: ObjectStore,
    hosts: RecordedHosts,
    out: str,
) -> DataFrame:
    """Return each copied file's final state, whether it was ``saved`` at restart, and restart GETs.

    The restart relies only on the manifest and store persisted by the first run.
    Both runs use waves (download batches) small enough to commit more than once.
    """
    plan = plan_cycle(roots, manifest.read(), store, hosts)
    key_hash = F.hash(*FILE_KEY_COLUMNS)
    responses = get_final_responses(
        hosts.file_replies.filter("method = 'GET'"), FILE_RETRY_POLICY
    )
    downloadable = plan.copies().join(
        responses.filter(F.col("verdict") == ACCEPT), "url", "semi"
    )
    is_pre_crash = key_hash < (
        downloadable.agg(F.percentile_approx(key_hash, INTERRUPT_FRACTION)).first()[0]
        or 0
    )
    pre_crash_waves = [
        wave.filter(is_pre_crash) for wave in plan.waves(math.ceil(plan.n_copies / 2))
    ]
    initial_hosts = MeteredHosts(**vars(hosts), last_wave=len(pre_crash_waves))
    with suppress(SimulatedInterruption):
        run_cycle(
            plan,
            [*pre_crash_waves, plan.copies().filter(~is_pre_crash)],
            manifest,
            store,
            initial_hosts,
            out,
        )

    manifest = Manifest(store.spark, manifest.folder)
    store = type(store)(store.spark, store.folder)
    committed = project(manifest.read(), *FILE_KEY_COLUMNS, found="last_modified")
    restart_hosts = MeteredHosts(**vars(hosts))
    sync_mirror(
        roots,
        manifest,
        store,
        restart_hosts,
        out,
        wave_files=math.ceil(plan.n_copies / 6),
    )

    restart_downloads = union_by_name(*restart_hosts.downloads).withColumnRenamed(
        "attempts", "restart_gets"
    )
    copies = (
        union_by_name(*initial_hosts.downloads, restart_downloads)
        .groupBy(FILE_KEY_COLUMNS)
        .agg(
            F.max("content_md5").alias("content_md5"),
            F.sum("restart_gets").alias("gets"),
        )
        .dropna(subset="content_md5")
    )
    return (
        copies.join(manifest.read(), FILE_KEY_COLUMNS)
        .join(committed, FILE_KEY_COLUMNS, "left")
        .select(
            *FILE_KEY_COLUMNS,
            "target_key",
            "last_modified",
            "content_md5",
            F.col("found").eqNullSafe(F.col("last_modified")).alias("saved"),
            F.coalesce("gets", F.lit(0)).cast("int").alias("restart_gets"),
        )
    )
