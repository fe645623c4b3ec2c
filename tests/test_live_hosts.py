"""Test HTTP retries, request limits and streaming downloads against fake hosts."""

from __future__ import annotations

import gzip
import json
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from statmirror import cli
from statmirror.jobs.reports import read_published_reports
from statmirror.operators.replies import API_RETRY_POLICY, FILE_RETRY_POLICY
from statmirror.operators.walk import walk_directory
from statmirror.plans.sync_log import summarize_outcomes
from statmirror.scratch import materialize_measured
from statmirror.sources import live_hosts
from statmirror.sources.http_client import Clock, HttpClient
from statmirror.sources.live_hosts import LiveHosts
from statmirror.sources.store import ObjectStore
from statmirror.sources.versioned import VersionedTable
from tests.awkward_tables import HEADER, NATIONAL
from tests.fake_web import (
    FakeWeb,
    FastClock,
    RateLimitedHost,
    TaskKillingWeb,
    index,
    ok,
)
from tests.support import assert_rows

URL = "https://h.example/pub/"
BUSY, MISSING = (503, b"", {}), (404, b"", {})


def get(
    web: FakeWeb, retry_policy=FILE_RETRY_POLICY, url: str = URL, **options
) -> dict:
    client = HttpClient(handlers=[web], **{"backoff_seconds": 0, **options})
    return client.request(
        "GET", url, retry_policy, 15, lambda response: {"body": response.read()}
    )


def hosts(responses: dict, **options) -> LiveHosts:
    client = HttpClient(backoff_seconds=0, handlers=[FakeWeb(responses)])
    return LiveHosts(client, **{"max_requests": 4, **options})


@pytest.mark.parametrize(
    ("rule", "script", "ending"),
    [
        (API_RETRY_POLICY, [BUSY, None, ok("x")], (3, 200, None)),
        (API_RETRY_POLICY, [BUSY] * 4 + [ok("x")], (4, 503, "exhausted")),
        (API_RETRY_POLICY, [(206, b"x", {}), ok("x")], (1, 206, "rejected")),
        (API_RETRY_POLICY, [MISSING, ok("x")], (1, 404, "rejected")),
        (FILE_RETRY_POLICY, [MISSING, (206, b"x", {})], (2, 206, None)),
        (FILE_RETRY_POLICY, [BUSY, BUSY, None, ok("x")], (3, None, "exhausted")),
        (
            FILE_RETRY_POLICY,
            [ok("", Content_Length="1"), ok("x", Content_Length="1")],
            (2, 200, None),
        ),
    ],
)
def test_request_follows_retry_policy(rule, script, ending):
    result = get(FakeWeb({URL: script}), rule)
    assert (result["attempts"], result.get("status"), result.get("result")) == ending
    assert result.get("body") == (None if ending[2] else b"x")


def test_requests_use_headers_timeout_and_exponential_backoff(monkeypatch):
    delays = []
    web = FakeWeb({URL + "a%20%C3%A9%2F": [BUSY]})
    monkeypatch.setattr(Clock, "sleep", lambda _, seconds: delays.append(seconds))
    get(
        web,
        API_RETRY_POLICY,
        URL + "a é%2F",
        headers={"From": "desk@example.org"},
        backoff_seconds=0.5,
    )
    assert delays == [0.5, 1.0, 2.0]
    assert {
        (request.get_header("From"), request.timeout) for request in web.requests
    } == {("desk@example.org", 15)}


def test_sleeps_on_short_retry_after_and_defers_on_long_retry_after(monkeypatch):
    delays = []
    monkeypatch.setattr(Clock, "sleep", lambda _, seconds: delays.append(seconds))
    monkeypatch.setattr(Clock, "now", lambda _: 60)

    def make_throttled_web(*retry_afters: str) -> FakeWeb:
        return FakeWeb(
            {
                URL: [
                    *((429, b"", {"Retry-After": value}) for value in retry_afters),
                    ok("x"),
                ]
            }
        )

    assert (
        get(
            make_throttled_web("7", "Thu, 01 Jan 1970 00:01:20 GMT", "soon"),
            API_RETRY_POLICY,
        )["body"]
        == b"x"
    )
    assert get(make_throttled_web("86400")) == {
        "deferral": {"attempt": 2, "due": 86460}
    }
    assert (
        get(make_throttled_web("86400"), max_wait_seconds=3600)["result"] == "exhausted"
    )
    assert delays == [7, 20, 0]


def test_does_not_retry_before_long_retry_after_elapses(spark):
    clock = FastClock()
    client = HttpClient(
        handlers=[RateLimitedHost(clock, opens_at=clock.now() + 8000)], clock=clock
    )
    urls_df = spark.createDataFrame([(URL + "busy",), (URL + "free",)], "url string")
    fetched_df = LiveHosts(client, max_requests=2).fetch_urls(urls_df)
    assert_rows(
        fetched_df,
        [(URL + "busy", 2, 200, None, b"x"), (URL + "free", 1, 200, None, b"x")],
    )


def test_redirects_are_followed():
    web = FakeWeb(
        {URL: [(302, b"", {"Location": URL + "moved"})], URL + "moved": [ok("x")]}
    )
    assert get(web) == {"attempts": 1, "status": 200, "body": b"x"}


def test_local_file_urls_are_rejected():
    assert get(FakeWeb({}), url=Path(__file__).as_uri())["result"] == "rejected"


def test_tasks_per_host_do_not_exceed_limit(spark):
    urls_df = spark.range(300).select(
        F.expr("concat('https://h', id % 3, '/', id)").alias("url")
    )
    fetched_df = hosts({}, max_requests=16, max_per_host=2).fetch_urls(urls_df)
    tasks_df = fetched_df.select(
        F.substring("url", 9, 2).alias("host"), F.input_file_name()
    ).distinct()
    assert fetched_df.count() == 300
    assert tasks_df.groupBy("host").count().agg(F.max("count")).first()[0] <= 2


def test_requests_to_one_host_are_split_into_small_tasks(spark):
    urls_df = spark.range(300).select(F.concat(F.lit(URL), "id").alias("url"))
    fetched_df = hosts({}, requests_per_task=50).fetch_urls(urls_df)
    task_sizes = [
        count for _, count in fetched_df.groupBy(F.input_file_name()).count().collect()
    ]
    assert fetched_df.select("url").distinct().count() == sum(task_sizes) == 300
    assert max(task_sizes) < 70


def test_batch_count_is_capped_as_request_volume_grows(spark):
    urls_df = spark.range(300).select(F.concat(F.lit(URL), "id").alias("url"))
    fetched_df = hosts({}, requests_per_task=10).fetch_urls(urls_df)
    assert len({Path(file).parent for file in fetched_df.inputFiles()}) == 6
    assert_rows(fetched_df.select("url"), urls_df.collect())


def test_truncated_download_preserves_existing_object(spark, tmp_path):
    store = ObjectStore(spark, str(tmp_path))
    large_body = b"x" * 3_000_000
    store.bucket.write("cut", [b"old"])
    source = hosts(
        {
            URL + "cut": [ok("half", Content_Length="8")],
            URL + "large": [None, ok(large_body)],
        }
    )
    rows = [(URL + key, key) for key in ("cut", "large")]
    files_df = spark.createDataFrame(rows, ["url", "target_key"])
    downloads_df = source.download(files_df, store).select(
        "target_key", "result", "size_bytes"
    )
    assert_rows(
        downloads_df, [("cut", "exhausted", None), ("large", "landed", len(large_body))]
    )
    assert [store.bucket.read(key)["content"] for key in ("cut", "large")] == [
        b"old",
        large_body,
    ]


def test_download_task_retries_are_idempotent(spark, tmp_path):
    store = ObjectStore(spark, str(tmp_path))
    keys = [str(i) for i in range(20)]
    web = TaskKillingWeb({URL + key: [ok(key)] for key in keys})
    files_df = spark.createDataFrame(
        [(URL + key, key) for key in keys], ["url", "target_key"]
    )
    downloads_df = LiveHosts(HttpClient(handlers=[web]), max_requests=2).download(
        files_df, store
    )
    assert_rows(
        downloads_df.select("target_key", "result"), [(key, "landed") for key in keys]
    )
    stored_df = store.read(store.list()).select("object_key", "content")
    assert_rows(stored_df, [(key, key.encode()) for key in keys])


def test_crawl_depth_is_unlimited_by_default(spark):
    pages = {URL + "d/" * depth: index("d/") for depth in range(40)}
    source = hosts({**pages, URL + "d/" * 40: index("f")})
    roots_df = spark.createDataFrame(
        [(1, URL, "m")], ["root_id", "base_url", "target_prefix"]
    )
    files_df = walk_directory(roots_df, source.listings(roots_df)).files()
    assert_rows(files_df.select("target_key"), [("m/" + "d/" * 40 + "f",)])


def test_deep_crawl_prunes_completed_directories_from_frontier(spark, monkeypatch):
    frontier_sizes = []

    def record_frontier_size(df, purpose, *metrics):
        materialized_df, *values = materialize_measured(df, purpose, *metrics)
        if purpose == "frontier":
            frontier_sizes.append(materialized_df.count())
        return materialized_df, *values

    monkeypatch.setattr(live_hosts, "materialize_measured", record_frontier_size)
    sibling_dirs = [f"w{i}/" for i in range(100)]
    pages = {URL + name: index() for name in [*sibling_dirs, "d/" * 5]}
    pages |= {URL + "d/" * depth: index("d/") for depth in range(1, 5)}
    pages[URL] = index("d/", "d/d/d/", *sibling_dirs)
    roots_df = spark.createDataFrame([(URL,), (URL + "d/" * 4,)], "base_url string")
    assert_rows(
        hosts(pages).listings(roots_df).select("url", "status"),
        [(url, 200) for url in pages],
    )
    assert sum(frontier_sizes) < 1.5 * len(pages)


def test_exceeding_max_depth_aborts_root(spark):
    source = hosts(
        {URL + "d/" * depth: index("d/", "f") for depth in range(9)}, max_depth=2
    )
    roots_df = spark.createDataFrame(
        [(1, URL, "m")], ["root_id", "base_url", "target_prefix"]
    )
    pages_df = source.listings(roots_df)
    assert pages_df.dropna().count() == 3
    assert walk_directory(roots_df, pages_df).roots.first().verdict == "too_deep"


def test_cli_initial_and_incremental_sync_end_to_end(spark, tmp_path, monkeypatch):
    document = json.dumps({"data": [{"Year": 2013, "Population": 50}]}).encode()
    responses = {
        URL: index("../", "s.tsv", "old/"),
        URL + "old/": index("notes"),
        URL + "old/notes": [ok("notes")],
        URL + "s.tsv": [ok(f"{HEADER}A\t2013\tQ01\t1\n", Last_Modified="first")],
        "https://api.example/": [
            BUSY,
            ok(gzip.compress(document), Content_Encoding="gzip"),
        ],
    }
    root = {
        "root_id": 1,
        "base_url": URL,
        "target_prefix": "m",
        "series_key": "m/s.tsv",
    }
    root |= {"api_url": "https://api.example/", "landing_key": NATIONAL}
    (tmp_path / "roots.jsonl").write_text(json.dumps(root))
    monkeypatch.setattr(
        cli, "HttpClient", partial(HttpClient, handlers=[FakeWeb(responses)])
    )
    store = ObjectStore(spark, str(tmp_path / "store"))
    output_dir = str(tmp_path / "out")
    manifest_args = ["--manifest", str(tmp_path / "manifest")]
    path_args = ["--store", store.folder, "--out", output_dir]
    fetch_args = [*path_args, "--roots", str(tmp_path / "roots.jsonl")]
    fetch_args += ["--backoff", "0", "--max-requests", "2"]

    def read_output(name: str, schema: str):
        return VersionedTable(spark, f"{output_dir}/{name}", schema).read()

    assert cli.main(["init", *manifest_args]) == 0
    assert cli.main(["daily", *manifest_args, *fetch_args, "--series-id", "A"]) == 0
    assert_rows(
        read_output("summary", "best_total double, joined_rows bigint"), [(1.0, 1)]
    )

    responses[URL] = index("s.tsv", "broken")
    responses[URL + "s.tsv"] = [
        ok(f"{HEADER}A\t2014\tQ01\t2\n", Last_Modified="second")
    ]
    assert cli.main(["mirror", *manifest_args, *fetch_args]) == 1
    assert_rows(
        read_output("outcomes", "target_key string, outcome string"),
        [("m/s.tsv", "copied"), ("m/broken", "failed"), ("m/old/notes", "deleted")],
    )
    runs_df = summarize_outcomes(spark, output_dir).select(
        "copied", "deleted", "failed"
    )
    assert_rows(runs_df, [(2, 0, 0), (1, 1, 1)])
    assert cli.main(["repair", *manifest_args, *fetch_args]) == 0
    assert cli.main(["reclaimable", *path_args]) == 0
    assert_rows(read_output("reclaimable", "object_key string"), [("m/old/notes",)])

    raw_paths = [f"{store.objects_folder}/{key}" for key in ("m/s.tsv", NATIONAL)]
    assert cli.main(["land", *fetch_args]) == 0
    assert (
        cli.main(
            [
                "watch",
                *path_args,
                "--series",
                raw_paths[0],
                "--population",
                raw_paths[1],
            ]
        )
        == 0
    )
    assert_rows(read_published_reports(spark, output_dir).best_year, [("A", 2014, 2.0)])
