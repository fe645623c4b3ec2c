"""Daily pipeline for each root: mirror, then API landing, then reports."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmirror.functions.text import decode_utf8_strict
from statmirror.jobs.landing import land_api_documents
from statmirror.jobs.mirror import (
    Cycle,
    Plan,
    needs_delete,
    needs_copy,
    plan_cycle,
    run_cycle,
)
from statmirror.jobs.reports import (
    DEFAULT_SETTINGS,
    NON_REPORT_COLUMNS,
    Reports,
    ReportSettings,
    build_reports,
)
from statmirror.operators.documents import flatten_records, get_valid_documents
from statmirror.operators.relational import project, union_by_name
from statmirror.operators.series_files import loaded_rows, parse_lines, split_lines
from statmirror.operators.skew import Lookup, join_lookup
from statmirror.scratch import materialize
from statmirror.sources.hosts import Hosts, with_destination
from statmirror.sources.manifest import Manifest
from statmirror.sources.store import ObjectStore
from statmirror.tasks import run_concurrently

STAGES = ["mirror", "landing", "reports"]

# Per-root snapshots of an object are stored at <prefix>/<root_id>/<key>.
INPUT_SNAPSHOT_PREFIX = "_own_copies"

_INPUT_KEYS = ["series_key", "landing_key"]


def mirror_and_land(
    roots: DataFrame,
    manifest: Manifest,
    store: ObjectStore,
    hosts: Hosts,
    out: str,
    wave_files: int | None = None,
) -> tuple[Cycle, DataFrame, Lookup]:
    """Mirror all roots, then land API responses for the roots that mirrored without failures.

    If another root overwrites or deletes a root's report input, the reading root gets an isolated
    snapshot of the current object, which receives only its own changes. Returns the cycle, the
    landing results, and a lookup of each snapshot's ``copy_key`` by ``root_id`` and ``target_key``.
    """
    plan = plan_cycle(roots, manifest.read(), store, hosts)
    snapshots = Lookup.measure(_find_conflicting_inputs(roots, plan))
    if snapshots.size_bytes:
        store.copy(snapshots.rows.withColumnRenamed("target_key", "object_key"))
    plan = replace(plan, steps=_with_copy_key(plan.steps, "target_key", snapshots))
    cycle = run_cycle(plan, plan.waves(wave_files), manifest, store, hosts, out)
    if snapshots.size_bytes:
        steps = plan.steps.dropna(subset="copy_key").groupBy(
            F.col("copy_key").alias("object_key")
        )
        is_deleted = F.every(needs_delete() & F.isnull("error"))
        store.delete(steps.agg(is_deleted.alias("is_gone")).filter("is_gone"))
    mirrored = roots.join(cycle.clean_roots(), "root_id", "semi")
    # Hosts evaluates its requests more than once; materialize to avoid rescanning cycle outcomes.
    mirrored = materialize(
        _with_copy_key(mirrored, "landing_key", snapshots), "mirrored"
    )
    return cycle, land_api_documents(mirrored, store, hosts, out), snapshots


def run_daily_pipeline(
    roots: DataFrame,
    manifest: Manifest,
    store: ObjectStore,
    hosts: Hosts,
    out: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
    wave_files: int | None = None,
) -> DataFrame:
    """Run each stage for all roots together. A root that fails a stage skips the later ones.

    The reports under ``out`` have a ``root_id`` column. Returns one row per root, with either the
    failed stage in ``stopped_at`` or the summary metrics of its reports.
    """
    _, landings, snapshots = mirror_and_land(
        roots, manifest, store, hosts, out, wave_files
    )
    landed = landings.filter(F.col("outcome") == "landed")

    valid_roots, lines, documents = _load_report_inputs(
        roots.join(landed, "root_id", "semi"), store, snapshots
    )
    series = loaded_rows(lines, "root_id")
    records = flatten_records(documents, keep_empty=True)
    reports = build_reports(series, records, settings, by=["root_id"]).publish(out)
    return _summarize([roots, landings, landed, valid_roots], reports)


def _find_conflicting_inputs(roots: DataFrame, plan: Plan) -> DataFrame:
    series, landings = (
        project(roots, "root_id", target_key=key) for key in _INPUT_KEYS
    )
    changes = union_by_name(plan.steps.filter(needs_copy() | needs_delete()), landings)
    writers = changes.groupBy("target_key").agg(
        F.min("root_id").alias("first"), F.max("root_id").alias("last")
    )
    copy_key = F.concat_ws("/", F.lit(INPUT_SNAPSHOT_PREFIX), "root_id", "target_key")
    return (
        union_by_name(series, landings)
        .join(writers, "target_key")
        .filter("root_id != first OR root_id != last")
        .select("root_id", "target_key", copy_key.alias("copy_key"))
        .distinct()
    )


def _with_copy_key(df: DataFrame, key_col: str, snapshots: Lookup) -> DataFrame:
    if not snapshots.size_bytes:
        return with_destination(df)
    renamed = replace(
        snapshots, rows=snapshots.rows.withColumnRenamed("target_key", key_col)
    )
    return join_lookup(df, renamed, ["root_id", key_col], "left")


def _load_report_inputs(
    roots: DataFrame, store: ObjectStore, snapshots: Lookup
) -> list[DataFrame]:
    """Return the roots with a valid series file and document, followed by both parsed inputs."""
    # Invalid UTF-8 is treated as empty content, which both parsers reject.
    text = F.coalesce(decode_utf8_strict(F.col("content")), F.lit(""))

    def resolve_object_keys(key_col: str) -> DataFrame:
        keyed = _with_copy_key(roots, key_col, snapshots)
        return keyed.select(
            "root_id", F.coalesce("copy_key", key_col).alias("object_key")
        )

    def read_lines() -> DataFrame:
        chunks = store.read_in_pieces(resolve_object_keys("series_key"))
        files = chunks.select("root_id", text.alias("content"))
        return materialize(
            parse_lines(split_lines(files)).drop(*NON_REPORT_COLUMNS), "series"
        )

    def read_documents() -> DataFrame:
        objects = store.read(resolve_object_keys("landing_key"))
        bodies = objects.select("root_id", text.alias("body"))
        return materialize(get_valid_documents(bodies), "documents")

    lines, documents = run_concurrently(roots.sparkSession, read_lines, read_documents)
    headers = lines.filter(F.col("line_no") == 1).groupBy("root_id")
    valid_headers = headers.agg(
        F.every(F.col("kind") == "header").alias("is_ok")
    ).filter("is_ok")
    valid_roots = Lookup.measure(valid_headers.join(documents, "root_id", "semi"))
    inputs = [
        join_lookup(df, valid_roots, ["root_id"], "semi") for df in (lines, documents)
    ]
    return [valid_roots.rows, *inputs]


def _summarize(roots_by_stage: list[DataFrame], reports: Reports) -> DataFrame:
    """Summarize each root. ``roots_by_stage[n]`` holds the roots that completed ``n`` stages."""
    progress = [
        roots.select("root_id", F.lit(n_stages).alias("stages"))
        for n_stages, roots in enumerate(roots_by_stage)
    ]
    n_stages = F.max("stages")
    report = F.col("report")
    metrics = {
        "series_count": F.count_if(report == "best_year"),
        "best_total": F.max(F.when(report == "best_year", F.col("value"))),
        "mean_population": F.max("mean_population"),
        "joined_rows": F.count_if(report == "series_population"),
    }
    return (
        union_by_name(*progress, reports.as_one_table())
        .groupBy("root_id")
        .agg(
            F.get(F.lit(STAGES), n_stages).alias("stopped_at"),
            *(
                F.when(n_stages == len(STAGES), value).alias(name)
                for name, value in metrics.items()
            ),
        )
    )
