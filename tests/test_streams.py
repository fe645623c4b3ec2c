"""Tests that streaming queries match batch results regardless of row order or restarts."""

from __future__ import annotations

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path
from threading import Semaphore

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from statmirror.plans import streams, streams_sql
from statmirror.plans.catalog import named_queries
from statmirror.session import changed_settings
from statmirror.sources.tables import stream_table
from statmirror.sources.versioned import VersionedTable
from statmirror.streaming import arrivals
from statmirror.streaming.keyed_table import BUCKETS_SETTING, KeyedTable
from statmirror.streaming.runner import StreamRun
from tests import awkward_tables
from tests.awkward_tables import HEADER, NATIONAL
from tests.support import assert_matches_sql, assert_rows, write_tables

STREAMING_QUERIES = [
    name
    for name, query in named_queries().items()
    if query.__module__ == streams.__name__
]


def make_event(
    message_id: str | None, object_key: str = NATIONAL, minute: int = 0
) -> tuple:
    timestamp = datetime(2024, 3, 1, 6, minute)
    return message_id, "ObjectCreated:Put", object_key, 1, timestamp, timestamp


def delete_last_commit(run: StreamRun) -> None:
    """Delete the latest checkpoint commit to simulate a crash after a micro-batch's writes."""
    commits_dir = Path(run.path("checkpoint"), "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_stream_matches_batch_despite_restarts_replays_and_late_data(
    spark, tmp_path, name
):
    tables = awkward_tables.build()
    run = StreamRun(str(tmp_path / "stream"))
    for rows in tables.values():
        random.Random(5).shuffle(rows)
    for batch_id in range(3):
        tables_dir = write_tables(
            tmp_path, **{table: rows[batch_id::3] for table, rows in tables.items()}
        )
        if batch_id == 2:
            delete_last_commit(run)
            getattr(streams, name)(spark, tables_dir, run)
        result_df = getattr(streams, name)(spark, tables_dir, run)
    assert_matches_sql(result_df, tables_dir, getattr(streams_sql, name.upper()))


def test_late_event_merges_two_bursts(spark, tmp_path):
    run = StreamRun(str(tmp_path / "stream"))
    tables_dir = write_tables(
        tmp_path, store_events=[make_event("a", minute=0), make_event("b", minute=12)]
    )
    assert streams.stream_arrival_bursts(spark, tables_dir, run).count() == 2
    write_tables(tmp_path, store_events=[make_event("c", minute=6)] * 2)
    bursts_df = streams.stream_arrival_bursts(spark, tables_dir, run)
    assert_rows(bursts_df.select("landings", "deliveries"), [(3, 4)])


def test_only_watched_events_trigger_report_refresh(spark, tmp_path):
    def ingest_version(version: int, *events: tuple) -> list[tuple]:
        series_file = (
            version,
            "s",
            datetime(2024, 3, version),
            f"{HEADER}A\t2013\tQ01\t{version}",
        )
        tables_dir = write_tables(
            tmp_path, series_files=[series_file], store_events=events
        )
        reports_df = streams.refresh_on_arrival(
            spark, tables_dir, StreamRun(str(tmp_path / "stream"))
        )
        return sorted(reports_df.select("report", "value").collect())

    write_tables(tmp_path, population_docs=[])
    assert ingest_version(1, make_event("a", "data/series/s")) == []
    assert ingest_version(2, make_event(None)) == [
        ("best_year", 2.0),
        ("population_stats", None),
    ]
    assert ingest_version(3, make_event("b", "data/population_old/x"))[0] == (
        "best_year",
        2.0,
    )
    assert ingest_version(4, make_event("c"), make_event("c"))[0] == ("best_year", 4.0)


def test_refresh_numbers_lines_in_large_files_and_reports_rejected_file_once(
    spark, tmp_path
):
    data_lines = "A\t2013\tQ01\t1\n" * 29_998
    timestamp = datetime(2024, 3, 1)
    files = [
        (1, "long", timestamp, HEADER + data_lines + "A\t\t\t\t\t\t"),
        (2, "page", timestamp, "<p>\n" * 45_000),
    ]
    write_tables(tmp_path, population_docs=[])
    tables_dir = write_tables(
        tmp_path, series_files=files, store_events=[make_event("a")]
    )
    run = StreamRun(str(tmp_path / "stream"))
    streams.refresh_on_arrival(spark, tables_dir, run)
    rejected_table = VersionedTable(
        spark, run.path("reports/rejected"), "path string, line_no int"
    )
    assert_rows(rejected_table.read(), [("long", 30_000), ("page", 1)])


def test_uses_rocksdb_state_store_on_new_session(spark, tmp_path):
    tables_dir = write_tables(tmp_path, store_events=[make_event("a")])
    run = StreamRun(str(tmp_path / "stream"))
    streams.stream_redeliveries(spark.newSession(), tables_dir, run)
    assert (
        "RocksDBStateStoreProvider"
        in Path(run.path("checkpoint/offsets/0")).read_text()
    )


def test_stream_with_trigger_interval_processes_events_until_stopped(spark, tmp_path):
    tables_dir = write_tables(tmp_path / "tables", store_events=[make_event("a")])
    write_tables(tmp_path / "later", store_events=[make_event("b")])
    arrivals_df = arrivals.filter_watched_arrivals(
        stream_table(spark, tables_dir, "store_events")
    )
    run = StreamRun(str(tmp_path / "stream"), every="1 second")
    refresh_signal = Semaphore(0)
    with ThreadPoolExecutor(1) as pool:
        pool.submit(
            arrivals.refresh_on_arrival, arrivals_df, refresh_signal.release, run
        )
        try:
            assert refresh_signal.acquire(timeout=120)
            [staged_file] = (tmp_path / "later").glob("*/*")
            staged_file.rename(
                Path(tables_dir, "store_events.parquet", staged_file.name)
            )
            assert refresh_signal.acquire(timeout=120)
        finally:
            for query in spark.streams.active:
                query.stop()


def test_failed_refresh_reprocesses_events_on_restart(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path, store_events=[make_event("a"), make_event("a"), make_event(None)]
    )
    arrivals_df = arrivals.filter_watched_arrivals(
        stream_table(spark, tables_dir, "store_events")
    )
    run = StreamRun(str(tmp_path / "stream"))
    refresh_calls = []

    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        arrivals.refresh_on_arrival(arrivals_df, lambda: 1 / 0, run)
    for _ in range(2):
        processed_df = arrivals.refresh_on_arrival(
            arrivals_df, lambda: refresh_calls.append("done"), run
        )
    assert refresh_calls == ["done"]
    assert_rows(processed_df, [("a",), ("Unknown",)])


@pytest.mark.parametrize(("prefer_least", "winner"), [(False, 4), (True, 0)])
def test_compaction_keeps_preferred_record_per_key(
    spark, tmp_path, prefer_least, winner
):
    schema = "key string, value int"
    order_by = [F.asc("value")] if prefer_least else []
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], order_by, compact_after=2)
    for batch_id in range(5):
        table.upsert(
            spark.createDataFrame([(None, batch_id), (str(batch_id), batch_id)], schema)
        )
    assert_rows(
        table.read(),
        [(None, winner), *((str(batch_id), batch_id) for batch_id in range(5))],
    )
    assert_rows(
        table.read(spark.createDataFrame([(None,)], "key string")), [(None, winner)]
    )
    bucket_dirs = {Path(file).parent for file in table.read().inputFiles()}
    assert max(Counter(bucket_dir.name for bucket_dir in bucket_dirs).values()) <= 2


def test_single_key_batch_reads_and_compacts_one_bucket(spark, tmp_path):
    def open_table() -> KeyedTable:
        return KeyedTable(spark, str(tmp_path), "id bigint", ["id"], compact_after=2)

    with changed_settings(spark, {BUCKETS_SETTING: "4"}):
        open_table().upsert(spark.range(100))
    initial_dirs = set(tmp_path.glob("*/bucket=*"))
    for _ in range(3):
        open_table().upsert(spark.range(1))
    buckets_written = {
        bucket_dir.name
        for bucket_dir in set(tmp_path.glob("*/bucket=*")) - initial_dirs
    }
    buckets_read = {
        Path(file).parent.name
        for file in open_table().read(spark.range(1)).inputFiles()
    }
    assert (
        len(initial_dirs) == 4
        and len(buckets_written) == 1
        and buckets_read == buckets_written
    )
    assert_rows(open_table().read(), spark.range(100).collect())
