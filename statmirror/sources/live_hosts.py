"""HTTP requests to live hosts, sent from Spark tasks with bounded concurrency."""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmirror.functions.keys import path_depth, ensure_trailing_slash
from statmirror.functions.urls import url_host
from statmirror.operators.links import extract_directory_entries
from statmirror.operators.relational import union_by_name
from statmirror.operators.replies import (
    API_RETRY_POLICY,
    DOWNLOAD_TIMEOUT_SECONDS,
    FILE_RETRY_POLICY,
    TIMEOUT_SECONDS,
    RetryPolicy,
)
from statmirror.operators.walk import TOO_DEEP_STATUS
from statmirror.scratch import materialize, materialize_measured
from statmirror.sources.bucket import Bucket
from statmirror.sources.hosts import (
    DESTINATION,
    TRANSFER_COLUMNS,
    store_body,
    with_destination,
)
from statmirror.sources.http_client import HttpClient, Response
from statmirror.sources.store import ObjectStore
from statmirror.tasks import call_per_row, split_into_batches

# :meth:`HttpClient.request` bound to one row's retry state, so that a deferred request resumes.
Request = Callable[..., dict]

_DEFERRAL_TYPE = "struct<attempt: int, due: double>"


@dataclass(frozen=True)
class LiveHosts:
    """Sends at most ``max_requests`` concurrent requests overall and ``max_per_host`` per host.

    Requests run in batches sized so that the busiest task makes about ``requests_per_task``, which
    bounds the work repeated after an executor loss. Each batch waits for its slowest task, so the
    batch count is capped at ``max_waves`` and batches grow instead. Response bodies are streamed to
    the store in chunks.

    Crawl depth is unlimited by default. Set ``max_depth`` to guard against a host that generates an
    infinite tree: a root with deeper directories is then aborted as ``too_deep``.
    """

    client: HttpClient = field(default_factory=HttpClient)
    max_requests: int = 64
    max_per_host: int = 2
    timeout_seconds: float = TIMEOUT_SECONDS
    download_timeout_seconds: float = DOWNLOAD_TIMEOUT_SECONDS
    max_depth: int | None = None
    requests_per_task: int = 2_000
    max_waves: int = 6

    def fetch_urls(
        self,
        urls: DataFrame,
        policy: RetryPolicy = FILE_RETRY_POLICY,
        count: int | None = None,
    ) -> DataFrame:
        """Fetch each ``url`` and add ``attempts``, ``status``, ``error`` and ``body`` columns.

        ``count`` is the number of URLs, if known.
        """
        output_schema = "attempts int, status int, error string, body binary"
        return self._request_each(
            urls, partial(self._fetch_one, policy), ["url"], output_schema, count
        )

    def listings(self, roots: DataFrame) -> DataFrame:
        base_urls = roots.select(ensure_trailing_slash(F.col("base_url")).alias("url"))
        seen = base_urls.withColumn("is_new", F.lit(True))
        levels, url_depth = [], path_depth(F.col("url"))
        metrics = F.count_if("is_new"), F.min(F.when(F.col("is_new"), url_depth))
        for depth in itertools.count():
            seen = seen.groupBy("url").agg(F.every("is_new").alias("is_new"))
            seen, count, min_url_depth = materialize_measured(
                seen, "frontier", *metrics
            )
            frontier = seen.filter("is_new").select("url")
            if levels and not count:
                break
            if self.max_depth is not None and depth > self.max_depth:
                levels.append(frontier.withColumn("status", F.lit(TOO_DEEP_STATUS)))
                break
            levels.append(self.fetch_urls(frontier, count=count))
            subdirs = (
                extract_directory_entries(levels[-1])
                .filter("is_dir")
                .selectExpr("url", "true is_new")
            )
            # Links only lead deeper, so URLs no deeper than the frontier's minimum cannot recur.
            reachable = seen.filter(url_depth > F.lit(min_url_depth))
            seen = union_by_name(reachable.withColumn("is_new", F.lit(False)), subdirs)
        # Materialize as one table, or Spark would plan page parsing again for each level and batch.
        return materialize(
            union_by_name(*levels).select("url", "status", "body"), "pages"
        )

    def probe(self, files: DataFrame) -> DataFrame:
        output_schema = "remote_token string, error string"
        return self._request_each(files, self._probe_one, ["url"], output_schema)

    def download(self, files: DataFrame, store: ObjectStore) -> DataFrame:
        return self._transfer_each(files, partial(self._download_one, store.bucket))

    def land(self, api_calls: DataFrame, store: ObjectStore) -> DataFrame:
        return self._transfer_each(api_calls, partial(self._land_one, store.bucket))

    def _transfer_each(
        self, rows: DataFrame, transfer: Callable[..., dict]
    ) -> DataFrame:
        input_columns = ["url", *DESTINATION]
        return self._request_each(
            with_destination(rows), transfer, input_columns, TRANSFER_COLUMNS
        )

    def _request_each(
        self,
        rows: DataFrame,
        handler: Callable[..., dict],
        arguments: Sequence[str],
        adds: str,
        count: int | None = None,
    ) -> DataFrame:
        """Send one request per row in batches, then retry deferred requests until none remain."""

        def send_request(deferral: dict | None, *values) -> dict:
            return handler(partial(self.client.request, **(deferral or {})), *values)

        call_args = (
            send_request,
            ["_resume", *arguments],
            f"{adds}, deferral {_DEFERRAL_TYPE}",
            ["_resume"],
        )
        pending = rows.withColumn("_resume", F.lit(None).cast(_DEFERRAL_TYPE))
        completed = []
        metrics = F.max("deferral.due"), F.count("deferral")
        while True:
            deferred, retry_at, total_deferred = [], 0, 0
            for batch in self._waves(pending, count):
                partitioned = batch.repartitionById(self.max_requests, self._task())
                responses, batch_retry_at, n_deferred = materialize_measured(
                    call_per_row(partitioned, *call_args), "requests", *metrics
                )
                completed.append(
                    responses.filter(F.isnull("deferral")).drop("deferral")
                )
                deferred.append(responses.filter(F.isnotnull("deferral")))
                retry_at = max(retry_at, batch_retry_at or 0)
                total_deferred = total_deferred + n_deferred
            if not retry_at:
                return union_by_name(*completed)
            self.client.clock.sleep_until(retry_at)
            pending = union_by_name(*deferred).select(
                *rows.columns, F.col("deferral").alias("_resume")
            )
            count = total_deferred

    def _task(self) -> Column:
        """Return each row's partition ID.

        A task sends one request at a time, so this partitioning enforces both concurrency limits.
        """
        salt = F.pmod(F.xxhash64("url"), F.lit(self.max_per_host))
        return F.pmod(
            F.hash(url_host(F.col("url"))) + salt, F.lit(self.max_requests)
        ).cast("int")

    def _waves(self, rows: DataFrame, count: int | None) -> list[DataFrame]:
        if count is None or count > self.requests_per_task:
            counts_per_task = rows.groupBy(self._task()).count().collect()
            count = max((n_requests for _, n_requests in counts_per_task), default=0)
        return split_into_batches(
            rows, min(math.ceil(count / self.requests_per_task), self.max_waves), "url"
        )

    def _fetch_one(self, policy: RetryPolicy, request: Request, url: str) -> dict:
        return request(
            "GET",
            url,
            policy,
            self.timeout_seconds,
            lambda response: {"body": response.read()},
        )

    def _probe_one(self, request: Request, url: str) -> dict:
        def extract_token(response: Response) -> dict:
            return {"remote_token": response.headers.get("Last-Modified", "")}

        return request(
            "HEAD", url, FILE_RETRY_POLICY, self.timeout_seconds, extract_token
        )

    def _download_one(
        self, bucket: Bucket, request: Request, url: str, *keys: str
    ) -> dict:
        store_response = partial(store_body, bucket, keys)
        return request(
            "GET", url, FILE_RETRY_POLICY, self.download_timeout_seconds, store_response
        )

    def _land_one(self, bucket: Bucket, request: Request, url: str, *keys: str) -> dict:
        def store_decoded(response: Response) -> dict:
            return store_body(
                bucket, keys, response, response.headers.get("Content-Encoding")
            )

        return request(
            "GET", url, API_RETRY_POLICY, self.timeout_seconds, store_decoded
        )
