"""Retry policies for HTTP responses, applied to DataFrames of request attempts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statmirror.functions.urls import url_host
from statmirror.operators.relational import top_per_group

ACCEPT = "accept"
RETRY = "retry"
REJECT = "reject"

# Maximum time to wait for a response.
TIMEOUT_SECONDS = 15
DOWNLOAD_TIMEOUT_SECONDS = 30

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
LATENCY_ACCURACY = 10_000


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum attempts and accepted status codes. A missing response is always retried.

    ``retried`` lists the retryable status codes; ``None`` retries any status that is not accepted.
    """

    attempts: int
    accepted: range
    retried: tuple[int, ...] | None = None

    def judge(self, status: int | None) -> str:
        """Classify a single status code as accept, retry or reject."""
        if status in self.accepted:
            return ACCEPT
        return (
            RETRY
            if status is None or self.retried is None or status in self.retried
            else REJECT
        )

    def verdict(self, status: Column) -> Column:
        """Classify a column of status codes as accept, retry or reject."""
        when_accepted = F.when(
            status.between(self.accepted[0], self.accepted[-1]), ACCEPT
        )
        if self.retried is None:
            return when_accepted.otherwise(RETRY)
        return when_accepted.when(
            status.isNull() | status.isin(*self.retried), RETRY
        ).otherwise(REJECT)


FILE_RETRY_POLICY = RetryPolicy(attempts=3, accepted=range(200, 300))

# The API must return exactly 200: accepting 204 or 206 would ingest an empty or partial document.
API_RETRY_POLICY = RetryPolicy(
    attempts=4, accepted=range(200, 201), retried=(429, 500, 502, 503, 504)
)


def classify_responses(
    responses: DataFrame, policy: RetryPolicy = API_RETRY_POLICY
) -> DataFrame:
    """Return each response's ``verdict`` and whether a client would have ``reached`` its attempt."""
    attempt = F.col("attempt")
    is_within_limit = attempt.between(1, policy.attempts)
    # Partition out-of-range attempts separately, so no window partition has more than a few rows.
    request_window = Window.partitionBy("url", F.when(~is_within_limit, attempt))
    final_attempt = F.min(F.when(F.col("verdict") != RETRY, attempt)).over(
        request_window
    )
    classified = responses.select(
        "url", "attempt", "status", policy.verdict(F.col("status")).alias("verdict")
    )
    return classified.withColumn(
        "reached", is_within_limit & (attempt <= F.coalesce(final_attempt, attempt))
    )


def get_final_responses(
    responses: DataFrame,
    policy: RetryPolicy,
    *payload_cols: str,
    by: Sequence[str] = ("url",),
) -> DataFrame:
    """Return each request's outcome: ``attempts`` used, the final ``status`` and its ``verdict``.

    A missing attempt counts as no response. ``payload_cols`` are null unless the response was
    accepted. ``by`` lists the columns that identify a request.
    """
    attempt = F.col("attempt")
    verdict = policy.verdict(F.col("status"))
    is_terminal = attempt.between(1, policy.attempts) & (
        (verdict != RETRY) | (attempt == policy.attempts)
    )
    candidates = responses.select(
        *by,
        F.when(is_terminal, attempt).alias("attempts"),
        F.when(is_terminal, F.col("status")).alias("status"),
        *(
            F.when(is_terminal & (verdict == ACCEPT), F.col(name)).alias(name)
            for name in payload_cols
        ),
    )
    final_responses = top_per_group(candidates, by, [F.asc_nulls_last("attempts")])
    return final_responses.fillna({"attempts": policy.attempts}).withColumn(
        "verdict", verdict
    )


def get_probe_results(
    file_responses: DataFrame, by: Sequence[str] = ("url",)
) -> DataFrame:
    """Return whether each HEAD request ``succeeded``, and its version token (``''`` if absent)."""
    head_responses = file_responses.filter(F.col("method") == "HEAD")
    succeeded = F.col("verdict") == ACCEPT
    return get_final_responses(
        head_responses, FILE_RETRY_POLICY, "last_modified", by=by
    ).select(
        *by,
        succeeded.alias("succeeded"),
        "attempts",
        "status",
        F.when(succeeded, F.coalesce("last_modified", F.lit(""))).alias(
            "last_modified"
        ),
    )


def summarize_response_latency(file_responses: DataFrame) -> DataFrame:
    """Compute approximate latency percentiles and timeout counts per host and method."""
    levels = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    percentiles = F.percentile_approx(
        "elapsed_ms", list(levels.values()), LATENCY_ACCURACY
    )
    timeout = F.when(F.col("method") == "GET", DOWNLOAD_TIMEOUT_SECONDS).otherwise(
        TIMEOUT_SECONDS
    )
    return (
        file_responses.filter(F.col("elapsed_ms").isNotNull())
        .groupBy(url_host(F.col("url")).alias("host"), "method")
        .agg(
            F.count("*").alias("replies"),
            F.count_if(F.col("elapsed_ms") >= timeout * 1000).alias("at_timeout"),
            *(percentiles[index].alias(name) for index, name in enumerate(levels)),
        )
    )
