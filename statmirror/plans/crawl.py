"""Queries on the recorded directory pages and HTTP responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmirror.operators import links, replies, walk
from statmirror.plans import inputs
from statmirror.scratch import scratch_folder
from statmirror.sources.tables import read_table
from statmirror.sources.versioned import report_problems


def extract_links(spark: SparkSession, tables: str) -> DataFrame:
    """Extract every anchor's href from the directory pages, in page order."""
    return links.extract_links(inputs.pages(spark, tables))


def resolve_links(spark: SparkSession, tables: str) -> DataFrame:
    """Resolve links to absolute URLs and classify as file, directory, navigation or outside."""
    return links.classify_links(extract_links(spark, tables))


def walk_directory(spark: SparkSession, tables: str) -> DataFrame:
    """List the files under each fully traversed root, with their relative paths and target keys."""
    walk_result = inputs.walk(spark, tables)
    failed_roots = walk_result.roots.filter(~F.col("is_complete")).select("root_id")
    report_problems(
        failed_roots, scratch_folder(spark, "broken_walks"), "Roots whose walk failed"
    )
    return walk_result.files()


def check_mirror_roots(spark: SparkSession, tables: str) -> DataFrame:
    """Check whether each root is safe to sync, before anything is copied or deleted."""
    return inputs.walk(spark, tables).roots.select("root_id", "verdict", "files")


def crawl_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Classify the directories under each root as read, unreadable or unlinked."""
    return walk.crawl_coverage(inputs.roots(spark, tables), inputs.pages(spark, tables))


def probe_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Get each remote file's version token from up to three HEAD attempts, without a download."""
    return replies.get_probe_results(read_table(spark, tables, "file_replies"))


def classify_responses(spark: SparkSession, tables: str) -> DataFrame:
    """Classify API responses as accept, retry or reject, and flag the attempts a client reaches."""
    return replies.classify_responses(read_table(spark, tables, "api_replies"))


def approx_reply_latency(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate response latency percentiles per host and method, for tuning timeouts."""
    return replies.summarize_response_latency(read_table(spark, tables, "file_replies"))
