"""Reports on the sync log, which records the per-file outcomes of each mirror run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmirror.functions.numbers import safe_divide
from statmirror.functions.times import epoch_seconds, parse_http_date
from statmirror.functions.urls import url_host
from statmirror.operators.skew import SkewAwareWindow, exact_median
from statmirror.scratch import materialize

OUTCOMES = ["copied", "skipped", "deleted", "failed"]


def is_outcome(*outcomes: str) -> Column:
    """Return whether an entry's outcome is one of ``outcomes``."""
    return F.col("outcome").isin(*outcomes)


def deduplicate_entries(log: DataFrame, *columns: str | Column) -> DataFrame:
    """Select distinct ``entry_id`` and ``columns``. Redelivered entries are exact duplicates."""
    return log.select("entry_id", *columns).distinct()


def summarize_outcomes(log: DataFrame) -> DataFrame:
    """Count each run's entries by outcome. ``succeeded`` is true only if no entry failed."""
    entries = deduplicate_entries(log, "root_id", "run_id", "outcome", "logged_at")
    return entries.groupBy("root_id", "run_id").agg(
        F.count("*").alias("entries"),
        *(F.count_if(is_outcome(outcome)).alias(outcome) for outcome in OUTCOMES),
        (F.count_if(is_outcome("failed")) == 0).alias("succeeded"),
        F.min("logged_at").alias("first_logged_at"),
        F.max("logged_at").alias("last_logged_at"),
    )


def compute_bandwidth_saved(log: DataFrame) -> DataFrame:
    """Total the copied and skipped files and bytes per host and day, with the share saved."""
    outcomes = ["copied", "skipped"]
    entries = deduplicate_entries(
        log.filter(is_outcome(*outcomes)),
        url_host(F.col("url")).alias("host"),
        F.col("logged_at").cast("date").alias("day"),
        "outcome",
        F.coalesce("size_bytes", F.lit(0)).alias("size"),
    )
    totals = entries.groupBy("host", "day").agg(
        *(F.count_if(is_outcome(name)).alias(f"{name}_files") for name in outcomes),
        *(
            F.sum(F.when(is_outcome(name), F.col("size")).otherwise(0)).alias(
                f"{name}_bytes"
            )
            for name in outcomes
        ),
    )
    skipped = F.col("skipped_bytes")
    return totals.withColumn(
        "saved_share", safe_divide(skipped, skipped + F.col("copied_bytes"))
    )


def build_version_history(log: DataFrame) -> DataFrame:
    """Build each file's SCD Type 2 version history, with validity intervals and end reasons."""
    mutations = log.filter(is_outcome("copied", "deleted"))
    window = SkewAwareWindow(mutations, ["url"], "logged_at", "entry_id")

    # The mirrored file's version token after each entry, or null after a delete.
    version_token = F.when(is_outcome("copied"), F.coalesce("last_modified", F.lit("")))
    entries = window.gather(mutations.withColumn("held", version_token))
    entries = deduplicate_entries(entries, "url", "logged_at", "target_key", "held")
    entries = window.with_previous(entries, "held")
    changes = entries.filter(~F.col("held").eqNullSafe(F.col("previous.held")))
    opens_version = F.col("held").isNotNull()
    closes_version = F.col("previous.held").isNotNull()
    changes = window.with_count_before(changes, "versions_before", opens_version)

    # A change closes the previous version, opens a new one, or both.
    prev_version = F.col("versions_before")
    versions = F.array_compact(
        F.array(
            F.when(closes_version, prev_version),
            F.when(opens_version, prev_version + 1),
        )
    )
    is_start = F.col("version") > prev_version
    end_reason = F.when(opens_version, "replaced").otherwise("deleted")
    return (
        changes.withColumn("version", F.explode(versions.cast("array<int>")))
        .groupBy("url", "version")
        .agg(
            F.max(F.when(is_start, F.col("held"))).alias("last_modified"),
            F.max(F.when(is_start, F.col("target_key"))).alias("target_key"),
            F.max(F.when(is_start, F.col("logged_at"))).alias("valid_from"),
            F.max(F.when(~is_start, F.col("logged_at"))).alias("valid_to"),
            F.max(F.when(~is_start, end_reason)).alias("ended_by"),
        )
    )


def failure_streaks(log: DataFrame, min_failures: int = 2) -> DataFrame:
    """Find streaks of consecutive failures per file, with the last error and the recovery time."""
    failed = F.col("failed")
    window = SkewAwareWindow(log, ["url"], "logged_at", "entry_id")
    entries = window.gather(log.withColumn("failed", is_outcome("failed")))
    entries = deduplicate_entries(entries, "url", "logged_at", "failed", "error")
    # Gaps and islands: a streak and the entry that ends it share the same count of prior successes.
    entries = window.with_count_before(entries, "streak", ~failed)

    failure = F.when(failed, F.struct("logged_at", "entry_id", "error"))
    first_failure = F.min(failure)
    last_failure = F.max(failure)
    streaks = entries.groupBy("url", "streak").agg(
        first_failure["entry_id"].alias("first_entry_id"),
        first_failure["logged_at"].alias("started_at"),
        F.count_if(failed).alias("failures"),
        last_failure["error"].alias("last_error"),
        F.max(F.when(~failed, F.col("logged_at"))).alias("recovered_at"),
    )
    return streaks.filter(F.col("failures") >= min_failures).select(
        "first_entry_id", "url", "started_at", "failures", "last_error", "recovered_at"
    )


def compute_mirror_lag(log: DataFrame) -> DataFrame:
    """Compute each host's exact median and maximum lag, in seconds, from file change to copy."""
    changed_at = parse_http_date(F.col("last_modified"))
    lag = epoch_seconds(F.col("logged_at")) - epoch_seconds(changed_at)
    host = url_host(F.col("url")).alias("host")
    copies = log.filter(is_outcome("copied"))
    lags = materialize(deduplicate_entries(copies, host, lag.alias("lag")), "lags")
    totals = lags.groupBy("host").agg(
        F.count("*").alias("copies"),
        F.count_if(F.isnull("lag")).alias("unreadable"),
        F.max("lag").alias("max_lag_seconds"),
    )
    return totals.join(exact_median(lags, ["host"], "lag"), "host", "left").select(
        "host",
        "copies",
        "unreadable",
        F.col("median").alias("median_lag_seconds"),
        "max_lag_seconds",
    )
