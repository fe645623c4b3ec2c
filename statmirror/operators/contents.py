"""Reports on object store contents. Contents are hashed to digests before any shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmirror.functions.keys import prefix_at_depth, path_depth
from statmirror.functions.text import fingerprint
from statmirror.operators.relational import project
from statmirror.operators.replies import FILE_RETRY_POLICY, get_final_responses
from statmirror.operators.skew import join_lookup


def with_size(objects: DataFrame) -> DataFrame:
    """Add ``size_bytes``, the length of each object's ``content``."""
    return objects.withColumn("size_bytes", F.octet_length("content").cast("bigint"))


def aggregate_folder_sizes(objects: DataFrame) -> DataFrame:
    """Return object counts, total bytes and last modified time for every folder at every depth.

    Objects are pre-aggregated by parent folder, and only those totals are rolled up to ancestors.
    """
    key = F.col("object_key")
    parent_depth = F.col("own_depth")
    parent_totals = (
        objects.withColumn("own_depth", path_depth(key))
        .filter(parent_depth > 0)
        .groupBy(prefix_at_depth(key, parent_depth).alias("own_folder"), "own_depth")
        .agg(
            F.count("*").alias("objects"),
            F.sum("size_bytes").alias("size_bytes"),
            F.max("modified_at").alias("modified_at"),
        )
    )
    direct_objects = F.when(F.col("depth") == parent_depth, F.col("objects")).otherwise(
        0
    )
    return (
        parent_totals.withColumn("depth", F.explode(F.sequence(F.lit(1), parent_depth)))
        .groupBy(
            prefix_at_depth(F.col("own_folder"), F.col("depth")).alias("folder"),
            "depth",
        )
        .agg(
            F.sum("objects").alias("objects"),
            F.sum(direct_objects).alias("direct_objects"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("modified_at").alias("last_modified_at"),
        )
    )


def duplicate_objects(objects: DataFrame) -> DataFrame:
    """Find non-empty content stored under multiple keys, and the bytes the duplicates use."""
    groups = (
        with_size(objects)
        .filter(F.col("size_bytes") > 0)
        .select(
            "object_key",
            "size_bytes",
            fingerprint(F.col("content")).alias("digest"),
            F.md5("content").alias("content_md5"),
        )
        .groupBy("digest", "content_md5", "size_bytes")
        .agg(F.min("object_key").alias("first_key"), F.count("*").alias("copies"))
    )
    redundant_bytes = F.col("size_bytes") * (F.col("copies") - 1)
    return groups.filter(F.col("copies") > 1).select(
        "first_key",
        "content_md5",
        "size_bytes",
        "copies",
        redundant_bytes.alias("spare_bytes"),
    )


def get_remote_digests(file_responses: DataFrame) -> DataFrame:
    """Return ``remote_digest`` and ``remote_bytes`` for each ``url`` whose final GET is a 200."""
    body = F.coalesce("body", F.lit(b""))
    downloads = file_responses.filter(F.col("method") == "GET").withColumns(
        {
            "remote_digest": fingerprint(body),
            "remote_bytes": F.octet_length(body).cast("bigint"),
        }
    )
    final = get_final_responses(
        downloads, FILE_RETRY_POLICY, "remote_digest", "remote_bytes"
    )
    return final.filter(F.col("status") == 200).select(
        "url", "remote_digest", "remote_bytes"
    )


def find_missed_updates(
    manifest: DataFrame,
    probes: DataFrame,
    remote_digests: DataFrame,
    objects: DataFrame,
) -> DataFrame:
    """Find files whose remote and stored content differ despite an unchanged version token."""
    skipped = manifest.join(probes, ["url", "last_modified"], "semi")
    joined = join_lookup(
        skipped.join(remote_digests, "url"),
        _get_stored_digests(objects),
        ["target_key"],
    )
    return joined.filter(F.col("stored_digest") != F.col("remote_digest")).select(
        "url",
        "root_id",
        "target_key",
        (F.col("last_modified") == "").alias("unversioned"),
        "stored_bytes",
        "remote_bytes",
    )


def find_moved_files(
    changes: DataFrame,
    orphans: DataFrame,
    remote_digests: DataFrame,
    objects: DataFrame,
) -> DataFrame:
    """Find new files whose content is identical to an orphan in the same root.

    Orphans are first aggregated to one row per root and digest to avoid a many-to-many join.
    """
    first_orphan = F.min(F.struct("url", "target_key"))
    sources = (
        join_lookup(orphans, _get_stored_digests(objects), ["target_key"])
        .groupBy("root_id", F.col("stored_digest").alias("remote_digest"))
        .agg(
            first_orphan["url"].alias("old_url"),
            first_orphan["target_key"].alias("old_key"),
            F.count("*").alias("candidates"),
        )
    )
    new_files = changes.filter(F.col("label") == "new").join(
        remote_digests.filter("remote_bytes > 0"), "url"
    )
    new_files = project(
        new_files, "root_id", "remote_digest", new_url="url", new_key="target_key"
    )
    return join_lookup(new_files, sources, ["root_id", "remote_digest"]).drop(
        "remote_digest"
    )


def _get_stored_digests(objects: DataFrame) -> DataFrame:
    return with_size(objects).select(
        F.col("object_key").alias("target_key"),
        fingerprint(F.col("content")).alias("stored_digest"),
        F.col("size_bytes").alias("stored_bytes"),
    )
