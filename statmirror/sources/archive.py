"""Restore files and object stores from archive tables so that jobs can be replayed."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmirror.functions.times import epoch_micros, from_epoch_micros
from statmirror.operators.relational import (
    latest_per_group,
    project,
    union_by_name,
    with_hash,
)
from statmirror.operators.skew import PrefixLookup, hashable_row, prefilter_by_key_hash
from statmirror.scratch import materialize_measured
from statmirror.sources.bucket import Bucket
from statmirror.sources.store import ObjectStore
from statmirror.tasks import (
    CALLS_PER_TASK,
    call_per_row,
    repartition_for_parallelism,
    run_concurrently,
)

# Each directory holds at most 2**12 restored files.
FOLDER_BITS = 12

_ARCHIVE_COLUMNS = "object_key string, size_bytes bigint, content binary"


class ArchivedStore(ObjectStore):
    """A working copy of an archived store that lazily restores objects on open or delete.

    A cycle does not access most objects, and restoring them all would cost more than the cycle
    itself. They stay in the ``archive`` table, which size lookups and listings join against. Writes
    create files as in any store, and a key's file takes precedence over its archived row. A key
    must not be written while another action opens it for the first time.
    """

    @classmethod
    def create(cls, objects_df: DataFrame, root_dir: str) -> ArchivedStore:
        """Copy a table of ``object_key``, ``content`` and ``locked`` into a new ``root_dir``."""
        store = cls(objects_df.sparkSession, root_dir)
        content = F.col("content").cast("binary")
        size = F.octet_length(content).cast("bigint")
        archive_df = objects_df.select(
            "object_key", size.alias("size_bytes"), content.alias("content")
        )
        run_concurrently(
            store.spark,
            lambda: archive_df.write.parquet(f"{root_dir}/archive"),
            lambda: store.lock(objects_df.filter("locked")),
        )
        return store

    def with_sizes(self, df: DataFrame, key: Column, row_count: int = 0) -> DataFrame:
        # Salt null keys with a row hash to avoid skew. Any matches on a salted key are ignored.
        join_key = F.coalesce(key, F.xxhash64(hashable_row(df)).cast("string"))
        keyed_df = with_hash(
            df.withColumns({"_key": key, "_match": join_key}), "_match"
        )
        archive_df = project(self._archive(), "size_bytes", _match="object_key")
        join_cols = ["_hash", "_match"]
        stat_cols = ["_key", "_size"]
        sizes_df = (
            with_hash(archive_df, "_match")
            .groupBy(join_cols)
            .agg(F.max("size_bytes").alias("_size"))
        )
        joined_df = keyed_df.join(sizes_df, join_cols, "left").drop(*join_cols)
        if self.bucket.is_unwritten():
            size = F.when(F.isnotnull("_key"), F.col("_size"))
            return joined_df.withColumn("size_bytes", size).drop(*stat_cols)
        return call_per_row(
            joined_df,
            partial(_stat, self.bucket),
            stat_cols,
            "size_bytes bigint",
            stat_cols,
        )

    def copy(self, keys_df: DataFrame) -> None:
        super().copy(self._restore(keys_df, "object_key", "copy_key"))

    def _per_object(
        self,
        keys_df: DataFrame,
        call: Callable[..., dict],
        result_schema: str,
        arg_cols: Sequence[str] = (),
        row_count: int = 0,
    ) -> DataFrame:
        """Apply ``call`` per row, sorting each key's archive row first so the task restores it."""
        keys_df, row_count = materialize_measured(keys_df, "keys", F.count("*"))
        objects_df = project(
            self._archived(keys_df, row_count), "object_key", _content="content"
        )
        combined_df = union_by_name(
            keys_df, objects_df.withColumn("_is_archived", F.lit(True))
        )
        repartitioned_df = repartition_for_parallelism(
            combined_df, "object_key", tasks=row_count / CALLS_PER_TASK
        )
        archive_cols = ["_is_archived", "_content"]
        results_df = call_per_row(
            repartitioned_df.sortWithinPartitions("object_key", F.desc("_is_archived")),
            partial(_restore_or_call, self.bucket, call),
            arguments=[*archive_cols, "object_key", *arg_cols],
            adds=result_schema,
            drops=["_content"],
        )
        return results_df.filter(F.isnull("_is_archived")).drop("_is_archived")

    def _archive(self) -> DataFrame:
        return self._table("archive", _ARCHIVE_COLUMNS)

    def _archived(self, keys_df: DataFrame, row_count: int) -> DataFrame:
        """Return archived objects matching the ``row_count`` keys, deduplicated by ``object_key``."""
        candidates_df = prefilter_by_key_hash(
            self._archive(), keys_df, "object_key", row_count
        )
        matched_df = candidates_df.join(
            keys_df.select("object_key").hint("merge"), "object_key", "semi"
        )
        return latest_per_group(matched_df, ["object_key"], ["size_bytes", "content"])

    def _files(self, prefixes: PrefixLookup | None) -> tuple[DataFrame, DataFrame]:
        """Include archived objects with a null ``path``, so files with the same key take precedence."""
        live_df, deleted_df = super()._files(prefixes)
        return (
            union_by_name(
                live_df, self._sizes(prefixes).join(deleted_df, "object_key", "anti")
            ),
            deleted_df,
        )

    def _sizes(self, prefixes: PrefixLookup | None = None) -> DataFrame:
        sizes_df = self._archive().drop("content")
        sizes_df = prefixes.join(sizes_df, "object_key") if prefixes else sizes_df
        return sizes_df.groupBy("object_key").agg(
            F.max("size_bytes").alias("size_bytes")
        )

    def _restore(self, df: DataFrame, *key_cols: str) -> DataFrame:
        """Restore the archived objects referenced by ``key_cols`` and return ``df`` materialized."""
        df, row_count = materialize_measured(df, "keys", F.count("*"))
        if not row_count:
            return df
        keys_df = df.select(F.explode(F.array(*key_cols)).alias("object_key"))
        objects_df = self._archived(keys_df, row_count * len(key_cols))
        objects_df = repartition_for_parallelism(
            objects_df, "object_key", tasks=row_count / CALLS_PER_TASK
        )
        restore = partial(_restore_object, self.bucket)
        object_cols = ["object_key", "content"]
        restored_df = call_per_row(
            objects_df.select(object_cols),
            restore,
            object_cols,
            "size_bytes bigint",
            object_cols,
        )
        restored_df.write.format("noop").mode("append").save()
        return df


def restore_store(objects_df: DataFrame, root_dir: str) -> ObjectStore:
    """Restore a table of ``object_key``, ``content`` and ``locked`` as a store in ``root_dir``."""
    store = ObjectStore(objects_df.sparkSession, root_dir)
    run_concurrently(
        store.spark,
        lambda: store.fill(objects_df),
        lambda: store.lock(objects_df.filter("locked")),
    )
    return store


def restore_landed_files(
    versions_df: DataFrame, id_column: str, content_column: str, root_dir: str
) -> str:
    """Write each landed version as a file under ``root_dir`` and return the output directory.

    Files are named ``<landing time>.<id>`` plus the key's extension, so versions of the same key
    do not overwrite each other. Sharding by id keeps each directory small enough for one task to list.
    """
    shard = F.shiftright(id_column, FOLDER_BITS)
    extension = F.regexp_extract("object_key", r"(\.[A-Za-z0-9]{1,16})?\z", 0)
    landed_at = epoch_micros(F.col("landed_at"))
    relative_path = F.format_string(
        "%d/%d.%d%s", shard, landed_at, id_column, extension
    )
    store = ObjectStore(versions_df.sparkSession, root_dir)
    store.fill(
        versions_df.select(
            relative_path.alias("object_key"), F.col(content_column).alias("content")
        )
    )
    return store.objects_folder


def parse_landing_metadata(df: DataFrame, id_column: str) -> DataFrame:
    """Replace a restored file's ``path`` with the id and ``landed_at`` parsed from its name."""
    stem = F.substring_index(F.substring_index("path", "/", -1), ".", 2)
    return df.select(
        F.substring_index(stem, ".", -1).cast("bigint").alias(id_column),
        from_epoch_micros(F.substring_index(stem, ".", 1).cast("bigint")).alias(
            "landed_at"
        ),
        "*",
    ).drop("path")


def _stat(bucket: Bucket, key: str | None, archived_size: int | None) -> dict:
    if key is None or archived_size is None or bucket.has_file(key):
        return bucket.stat(key)
    return {"size_bytes": archived_size}


def _restore_or_call(
    bucket: Bucket,
    call: Callable[..., dict],
    is_archived: bool,
    content: bytes,
    key: str,
    *cells,
) -> dict:
    return _restore_object(bucket, key, content) if is_archived else call(key, *cells)


def _restore_object(bucket: Bucket, key: str, content: bytes) -> dict:
    return {} if bucket.has_file(key) else bucket.write(key, [content])
