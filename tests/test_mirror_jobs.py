"""Test how mirror jobs update the object store, manifest and problem tables."""

from __future__ import annotations

import json
import random
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from statmirror.jobs.drill import MeteredHosts, SimulatedInterruption
from statmirror.jobs.landing import land_api_documents
from statmirror.jobs.mirror import Plan, delete_stale_objects, sync_mirror
from statmirror.operators.documents import latest_versions
from statmirror.operators.reconcile import detect_changes
from statmirror.operators.relational import union_by_name
from statmirror.plans import inputs, steps
from statmirror.plans.inputs_sql import SUCCESSFUL_RESPONSES
from statmirror.plans.sync_log import summarize_outcomes
from statmirror.session import changed_settings
from statmirror.sources.manifest import Manifest
from statmirror.sources.run_log import RunLog
from statmirror.sources.store import ObjectStore
from statmirror.sources.tables import SCHEMAS, read_table
from statmirror.sources.versioned import MissingTableError, VersionedTable
from statmirror.streaming.arrivals import record_arrivals, filter_watched_arrivals
from statmirror.streaming.runner import StreamRun
from tests.awkward_tables import HEADER
from tests.brute_force import md5, world
from tests.support import assert_rows, run_sql, measure_shuffle_bytes, write_tables


@pytest.fixture
def site(spark, awkward, tmp_path):
    """Return job arguments with working copies of the edge-case store and manifest."""
    return SimpleNamespace(
        roots=inputs.roots(spark, awkward),
        manifest=inputs.manifest(spark, awkward),
        store=inputs.store(spark, awkward),
        hosts=inputs.hosts(spark, awkward),
        out=str(tmp_path / "out"),
    )


def digests(store) -> dict[str, str]:
    return {
        row.object_key: md5(row.content) for row in store.read(store.list()).collect()
    }


def problems(spark, site, name: str, schema: str):
    return VersionedTable(spark, f"{site.out}/{name}_problems", schema).read()


def test_sync_applies_exactly_the_reported_changes_and_is_idempotent(
    spark, awkward, site
):
    reference, expected = world(awkward), digests(site.store)
    outcomes = list(reference.sync_mirror())
    active_keys = {
        row[2]
        for row in [*reference.detect_changes(), *reference.sync_mirror_restart()]
    }
    stale_keys = {row[2] for row in outcomes if row[3] == "deleted"}
    stale_keys |= {
        key for _, key, _, locked in reference.plan_initial_purge() if not locked
    }
    expected = {
        key: digest
        for key, digest in expected.items()
        if key not in stale_keys - active_keys
    }
    expected |= {row[2]: row[5] for row in outcomes if row[3] == "copied"}
    assert stale_keys - active_keys and stale_keys & active_keys

    sync_mirror(**vars(site))
    assert digests(site.store) == expected
    assert not list(Path(site.store.bucket.root, "uploads").glob("*/*"))

    reported = set(
        problems(spark, site, "mirror", "root_id bigint, url string").collect()
    )
    assert reported >= {row[:2] for row in outcomes if row[3] == "failed"}
    assert reported >= {
        (root.root_id, None) for root in reference.roots if root.verdict != "ok"
    }

    second_run = sync_mirror(**vars(site))
    assert second_run.outcomes.filter("outcome IN ('copied', 'deleted')").isEmpty()
    assert digests(site.store) == expected


def test_unversioned_files_are_refreshed_only_on_request(spark):
    tokens = [(1, "bare", ""), (1, "dated", "v1")]
    remote_df = spark.createDataFrame(tokens, ["root_id", "url", "remote_token"])
    manifest_df = remote_df.withColumnRenamed("remote_token", "last_modified")
    for refresh, label in [(False, "unchanged"), (True, "changed")]:
        labels_df = detect_changes(remote_df, manifest_df, refresh).select(
            "url", "label"
        )
        assert_rows(labels_df, [("bare", label), ("dated", "unchanged")])


def test_missing_or_corrupt_manifest_aborts_sync_before_any_change(
    spark, site, tmp_path
):
    initial_digests = digests(site.store)
    for part_file in Path(site.manifest.folder.removeprefix("file:")).rglob("part-*"):
        part_file.write_bytes(b"made-up damage")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        sync_mirror(**vars(site))

    site.manifest = Manifest(spark, str(tmp_path / "mistyped"))
    with pytest.raises(MissingTableError):
        sync_mirror(**vars(site))
    assert digests(site.store) == initial_digests


def test_only_landed_responses_overwrite_objects_and_emit_events(
    spark, awkward, site, tmp_path
):
    site.store.fill(
        site.roots.selectExpr("landing_key AS object_key", "'old' AS content")
    )
    land_api_documents(site.roots, site.store, site.hosts, site.out)

    calls = list(world(awkward).land_api_documents())
    stored_digests = digests(site.store)
    assert [stored_digests[call[1]] for call in calls] == [
        call[-1] or md5(b"old") for call in calls
    ]
    events_df = filter_watched_arrivals(site.store.events(), "p/")
    arrivals_df = record_arrivals(events_df, StreamRun(str(tmp_path)))
    assert_rows(
        arrivals_df.select("object_key"), [call[1:2] for call in calls if call[-1]]
    )
    failed_df = problems(spark, site, "landing", "root_id bigint")
    assert_rows(failed_df, [call[:1] for call in calls if not call[-1]])


def test_lost_store_is_rebuilt_from_manifest(spark, tables):
    _, expected = run_sql(
        tables,
        f"""SELECT s.url, md5(body), body IS NULL FROM sync_state s
            LEFT JOIN {SUCCESSFUL_RESPONSES} r ON r.url = s.url AND method = 'GET'""",
    )
    copies_df = steps.copy_objects(spark, tables)
    assert_rows(
        copies_df.selectExpr("url", "content_md5", "error IS NOT NULL"), expected
    )


def test_initial_sync_resumes_after_interruption_between_batches(
    spark, awkward, site, tmp_path
):
    site.manifest = Manifest.create(spark, str(tmp_path / "unbroken"))
    copied_count = (
        sync_mirror(**vars(site)).outcomes.filter("outcome = 'copied'").count()
    )
    expected_manifest = site.manifest.read().collect()
    expected_digests = digests(site.store)

    site.manifest = Manifest.create(spark, str(tmp_path / "stopped"))
    site.store, host_kwargs = inputs.store(spark, awkward), vars(site.hosts)
    site.hosts = MeteredHosts(**host_kwargs, last_wave=2)
    with pytest.raises(SimulatedInterruption):
        sync_mirror(**vars(site), wave_files=copied_count // 4)
    committed = set(site.manifest.read().select("root_id", "url").collect())
    assert 0 < len(committed) < copied_count

    site.hosts = MeteredHosts(**host_kwargs)
    sync_mirror(**vars(site))
    assert not committed & set(
        site.hosts.downloads[0].select("root_id", "url").collect()
    )
    assert_rows(site.manifest.read(), expected_manifest)
    assert digests(site.store) == expected_digests


@pytest.mark.parametrize(("files", "count"), [(None, 6), (10**7, 6), (10**6, 10)])
def test_large_sync_caps_batch_count_unless_smaller_batches_are_requested(
    spark, files, count
):
    copies_df = spark.range(200).selectExpr(
        "1 AS root_id", "string(id) AS url", "'new' AS label"
    )
    batches = Plan(None, None, copies_df, n_copies=10**7, n_removals=0).waves(files)
    assert len(batches) == count
    assert_rows(union_by_name(*batches), copies_df.collect())


@pytest.fixture
def downloads(spark, awkward, monkeypatch):
    """Record downloads, limiting each sync to two batches with a default size of one file."""
    files_per_core = 1 / spark.sparkContext.defaultParallelism
    monkeypatch.setattr("statmirror.jobs.mirror.WAVE_FILES_PER_CORE", files_per_core)
    monkeypatch.setattr("statmirror.jobs.mirror.MAX_WAVES", 2)
    hosts = MeteredHosts(**vars(inputs.hosts(spark, awkward)))
    monkeypatch.setattr(inputs, "hosts", lambda *_: hosts)
    return hosts.downloads


def write_two_root_tables(tmp_path, **overrides) -> str:
    """Write tables for two healthy roots that share a series key and a landing key."""
    tables = {name: [] for name in SCHEMAS}
    for root_id in (1, 2):
        base_url = f"https://h.example/{root_id}/"
        api_url = f"https://api.example/{root_id}"
        series_body = f"{HEADER}A\t2013\tQ01\t{root_id}".encode()
        document = json.dumps(
            {"data": [{"Year": 2013, "Population": 100 * root_id}]}
        ).encode()
        tables["mirror_roots"].append((root_id, base_url, "m", "m/s", api_url, "p"))
        tables["listing_pages"].append((base_url, 200, b'<a href="s">'))
        tables["api_replies"].append((api_url, 1, 200, None, document))
        for method in ("HEAD", "GET"):
            tables["file_replies"].append(
                (base_url + "s", method, 1, 200, "v", series_body)
            )
    return write_tables(tmp_path, **tables | overrides)


@pytest.fixture
def quiet_site(tmp_path, monkeypatch):
    """Provide a root with 20 unchanged files, a new file and an orphan, plus a store lister."""
    base_url = "https://h.example/1/"
    api_url = "https://api.example/1"
    timestamp = datetime(2024, 3, 1)
    unchanged = [f"s{i}" for i in range(20)]
    series_body = f"{HEADER}A\t2013\tQ01\t7".encode()
    listed = [*unchanged, "new"]
    tracked = [*unchanged, "orphan"]
    responses = [(base_url + name, "HEAD", 1, 200, "v") for name in listed]
    tables = write_two_root_tables(
        tmp_path,
        mirror_roots=[(1, base_url, "m", "m/s0", api_url, "p")],
        listing_pages=[
            (base_url, 200, "".join(f'<a href="{name}">' for name in listed).encode())
        ],
        file_replies=[*responses, (base_url + "new", "GET", 1, 200, "v", b"new")],
        sync_state=[(base_url + name, 1, f"m/{name}", "v") for name in tracked],
        stored_objects=[
            (f"m/{name}", timestamp, False, series_body) for name in tracked
        ],
    )
    monkeypatch.setattr(
        inputs, "scratch_folder", lambda _, purpose: str(tmp_path / purpose)
    )

    def list_stored_files() -> set[str]:
        return {
            path.name
            for path in (tmp_path / "store/objects/m").iterdir()
            if path.is_file()
        }

    return SimpleNamespace(
        tables=tables, kept=unchanged, size=len(series_body), files=list_stored_files
    )


def test_failed_orphan_delete_is_isolated_and_keeps_manifest_entry(spark, tmp_path):
    orphan = "https://h.example/1/old", 1, "m/" + "k" * 2200, "v"
    tables = write_two_root_tables(tmp_path, sync_state=[orphan])
    manifest = inputs.manifest(spark, tables)
    store = inputs.store(spark, tables)
    roots_df = inputs.roots(spark, tables)
    hosts = inputs.hosts(spark, tables)
    sync_result = sync_mirror(roots_df, manifest, store, hosts, str(tmp_path / "out"))
    outcomes_df = sync_result.outcomes.select("root_id", "outcome")
    assert_rows(outcomes_df, [(1, "failed"), (1, "copied"), (2, "copied")])
    assert (
        len(manifest_rows := manifest.read().collect()) == 3 and orphan in manifest_rows
    )


def build_large_sync_plan(spark):
    """Build a sync plan for a root with 20,000 files, of which only the first is an orphan."""
    return spark.range(20_000, numPartitions=50).selectExpr(
        "1L AS root_id",
        "md5(string(id)) AS url",
        "md5(string(id)) AS target_key",
        "if(id = 0, 'orphan', 'unchanged') AS label",
        "if(id = 0, 'deleted', 'skipped') AS outcome",
        "'v' AS remote_token",
        "id AS size_bytes",
        "string(NULL) AS error",
    )


def test_run_log_assigns_unique_ids_without_shuffle(spark, tmp_path):
    log = RunLog(spark.range(1, 2).toDF("root_id"), str(tmp_path))
    assert (
        measure_shuffle_bytes(
            spark, lambda: [log.append(build_large_sync_plan(spark)) for _ in range(2)]
        )
        == 0
    )
    assert (
        log.read().count() == log.read().select("entry_id").distinct().count() == 40_000
    )


def test_delete_stale_objects_does_not_shuffle_retained_keys(spark, tmp_path):
    plan_df = build_large_sync_plan(spark)
    store = ObjectStore(spark, str(tmp_path))
    plan = Plan(None, plan_df.select("target_key"), plan_df, n_copies=0, n_removals=1)
    for key in (md5(b"0"), md5(b"1")):
        store.bucket.write(key, [b"old"])
    assert (
        measure_shuffle_bytes(spark, lambda: delete_stale_objects(plan, store)) < 10_000
    )
    assert digests(store) == {md5(b"1"): md5(b"old")}


def test_unused_payloads_are_not_shuffled(spark, tmp_path):
    random_bytes = random.Random(0).randbytes
    timestamp = datetime(2024, 3, 1)
    responses = [
        (f"https://h.example/{n}", "GET", 1, 200, "v", random_bytes(50_000))
        for n in range(40)
    ]
    versions = [(n, "key", timestamp, random_bytes(25_000).hex()) for n in range(40)]
    tables = write_two_root_tables(
        tmp_path, file_replies=responses, population_docs=versions
    )
    requested_df = spark.createDataFrame(
        [(responses[0][0], "key")], ["url", "target_key"]
    )
    store = ObjectStore(spark, str(tmp_path / "store"))
    documents_df = read_table(spark, tables, "population_docs")
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        download_shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: inputs.hosts(spark, tables).download(requested_df, store)
        )
        dedup_shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: latest_versions(documents_df, "doc_id").collect()
        )
    assert 50_000 < download_shuffle_bytes < 120_000 and dedup_shuffle_bytes < 10_000
