"""The object store that files are mirrored to, with bulk operations on DataFrames of keys."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statmirror.functions.times import from_epoch_micros
from statmirror.operators.relational import latest_per_group, union_by_name
from statmirror.operators.skew import PrefixLookup
from statmirror.scratch import materialize_measured
from statmirror.sources import folders
from statmirror.sources.bucket import (
    ENCODED_FOLDER,
    ENCODED_SUFFIX,
    OBJECTS_FOLDER,
    Bucket,
)
from statmirror.sources.listing import list_files
from statmirror.sources.pieces import SPLIT_BYTES, TASK_BYTES, split_into_ranges
from statmirror.sources.tables import empty_table, stream_folder
from statmirror.tasks import CALLS_PER_TASK, call_per_row, repartition_for_parallelism

LOCKED_ERROR = "The object is locked"

# Matches the longest leading part of a prefix that is a safe folder path: short names that do not
# start with a dot.
_PLAIN_FOLDERS_PATTERN = r"^(?:(?!\.)[^/\x00]{1,63}/)*+"


class ObjectStore:
    """A file-backed object store with two small metadata tables.

    ``locks`` lists the objects protected from deletion, and ``events`` holds object-created events.

    The library never physically removes a user's files. Deleting an object writes a delete marker
    (see :mod:`statmirror.sources.markers`), and a later write restores the key. Data is retained
    until the storage owner expires the files in :meth:`reclaimable`, so a host that suddenly
    returns an incorrect listing cannot destroy a mirror.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.objects_folder = f"{folder}/{OBJECTS_FOLDER}"
        self.bucket = Bucket(*folders.resolve_arrow_path(spark, folder))

    def fill(self, objects: DataFrame) -> None:
        """Write each ``content`` to its ``object_key``. The store must not have readers yet."""
        self.bucket.file_system.create_dir(f"{self.bucket.root}/{OBJECTS_FOLDER}")
        written = call_per_row(
            objects.select("object_key", F.col("content").cast("binary")),
            self.bucket.fill,
            arguments=["object_key", "content"],
            adds="size_bytes bigint",
            drops=["object_key", "content"],
        )
        written.write.format("noop").mode("append").save()

    def read(self, keys: DataFrame) -> DataFrame:
        """Add the ``content`` of each ``object_key``, dropping rows whose object does not exist."""
        objects = self._per_object(keys, self.bucket.read, "content binary")
        return objects.filter(F.col("content").isNotNull())

    def with_sizes(self, df: DataFrame, key: Column, row_count: int = 0) -> DataFrame:
        """Add the ``size_bytes`` of the object at ``key``, if any. ``row_count`` is an estimate."""
        partitioned = repartition_for_parallelism(
            df.withColumn("_key", key), tasks=row_count / CALLS_PER_TASK
        )
        return call_per_row(
            partitioned, self.bucket.stat, ["_key"], "size_bytes bigint", ["_key"]
        )

    def copy(self, keys: DataFrame) -> None:
        """Copy each ``object_key`` to its ``copy_key``. A missing source clears the target."""
        partitioned = repartition_for_parallelism(
            keys.select("object_key", "copy_key"), "copy_key"
        )
        copied = call_per_row(
            partitioned, self.bucket.copy, partitioned.columns, "size_bytes bigint"
        )
        copied.write.format("noop").mode("append").save()

    def read_in_pieces(
        self, keys: DataFrame, split_bytes: int = SPLIT_BYTES
    ) -> DataFrame:
        """Like :meth:`read` for text with a header line, but split large objects across rows.

        Each split holds the header followed by complete lines, so splits can be parsed in parallel.
        """
        objects = self._per_object(keys, self.bucket.stat, "size_bytes bigint")
        objects = objects.dropna(subset="size_bytes")
        objects, total_bytes = materialize_measured(
            objects, "sizes", F.sum("size_bytes")
        )
        range_columns = ["object_key", "_start", "_end"]
        ranges = split_into_ranges(objects, split_bytes)
        return call_per_row(
            repartition_for_parallelism(
                ranges, *keys.columns, "_start", tasks=(total_bytes or 0) / TASK_BYTES
            ),
            self.bucket.read_lines,
            arguments=range_columns,
            adds="content binary",
            drops=["_start", "_end", "size_bytes"],
        )

    def list(self, owners: DataFrame | None = None) -> DataFrame:
        """List each object's ``object_key``, ``size_bytes`` and ``locked``, without reading it.

        ``owners`` has a ``prefix`` column whose values end in ``/``. If given, only those folders
        are scanned, and each object is returned once per matching owner, with that owner's columns.
        """
        prefixes = None if owners is None else PrefixLookup.measure(owners, "prefix")
        files, _ = self._files(prefixes)
        # Deduplicate keys stored at both paths: the plain path sorts last and overrides the encoded.
        live_files = latest_per_group(files, ["object_key"], ["path"])
        objects = self.with_locks(live_files.select("object_key", "size_bytes"))
        return prefixes.join(objects, "object_key") if prefixes else objects

    def delete(self, keys: DataFrame, row_count: int = 0) -> DataFrame:
        """Soft-delete each ``object_key`` unless it is locked. Deleting a missing object succeeds.

        Returns the distinct keys with ``locked``, plus an ``error`` for each key not deleted.
        Pass the number of keys as ``row_count``, if known, to keep the tasks short.
        """
        return self.delete_counting_faults(keys, row_count)[0]

    def delete_counting_faults(
        self, keys: DataFrame, row_count: int = 0
    ) -> tuple[DataFrame, int]:
        """Like :meth:`delete`, but also return the number of failures among unlocked keys."""
        bucket = self.bucket

        def delete_if_unlocked(key: str, is_locked: bool) -> dict:
            return {"error": LOCKED_ERROR} if is_locked else bucket.delete(key)

        targets = self.with_locks(keys.select("object_key").distinct())
        results = self._per_object(
            targets, delete_if_unlocked, "error string", ["locked"], row_count
        )
        is_failure = ~F.col("locked") & F.isnotnull("error")
        return materialize_measured(results, "deletes", F.count_if(is_failure))

    def reclaimable(self) -> DataFrame:
        """List the soft-deleted objects that still occupy storage, each with its ``path``."""
        _, deleted = self._files(None)
        return deleted.select("object_key", "path", "size_bytes")

    def lock(self, keys: DataFrame) -> None:
        """Protect each ``object_key`` from deletion. It can still be overwritten."""
        self._append("locks", keys.select("object_key"))

    def with_locks(self, keys: DataFrame) -> DataFrame:
        """Add a ``locked`` flag for each row's ``object_key``."""
        locks = self._table("locks", "object_key string")
        return keys.withColumn("locked", F.col("object_key").isin(locks))

    def announce(self, objects: DataFrame) -> None:
        """Append an object-created event for each ``object_key`` and ``size_bytes``."""
        now = from_epoch_micros(F.lit(time.time_ns() // 1000))
        events = objects.select(
            F.md5(F.concat(F.lit(uuid.uuid4().hex), "object_key")).alias("message_id"),
            F.lit("ObjectCreated:Put").alias("event_name"),
            "object_key",
            "size_bytes",
            now.alias("event_time"),
            now.alias("delivered_at"),
        )
        self._append("events", events)

    def events(self) -> DataFrame:
        """Stream this store's events, starting from the earliest."""
        self.bucket.file_system.create_dir(f"{self.bucket.root}/events")
        return stream_folder(self.spark, f"{self.folder}/events", "store_events")

    def _per_object(
        self,
        keys: DataFrame,
        operation: Callable[..., dict],
        output_schema: str,
        extra_columns: Sequence[str] = (),
        row_count: int = 0,
    ) -> DataFrame:
        """Run a file ``operation`` on each row, passing ``object_key`` and ``extra_columns``."""
        partitioned = repartition_for_parallelism(
            keys, "object_key", tasks=row_count / CALLS_PER_TASK
        )
        return call_per_row(
            partitioned, operation, ["object_key", *extra_columns], output_schema
        )

    def _files(self, prefixes: PrefixLookup | None) -> tuple[DataFrame, DataFrame]:
        """List the live and soft-deleted files that may hold objects under ``prefixes``."""
        owners = prefixes and prefixes.owners.rows
        plain_root = f"{self.bucket.root}/{OBJECTS_FOLDER}/"
        encoded_root = f"{self.bucket.root}/{ENCODED_FOLDER}/"
        full_scan_roots = (
            [plain_root, encoded_root] if owners is None else [encoded_root]
        )
        root_paths = self.spark.range(1).select(
            F.explode(F.lit(full_scan_roots)).alias("path")
        )
        if owners is not None:
            folder = F.concat(
                F.lit(plain_root), F.regexp_extract("prefix", _PLAIN_FOLDERS_PATTERN, 0)
            )
            root_paths = union_by_name(root_paths, owners.select(folder.alias("path")))

        path = F.col("path")
        plain_key = F.substr(path, F.lit(len(plain_root) + 1))
        hex_key = F.replace(
            F.substr(path, F.lit(len(encoded_root) + 1)), F.lit(ENCODED_SUFFIX)
        )
        decoded_key = F.unhex(F.replace(hex_key, F.lit("/"))).cast("string")
        listing = list_files(
            repartition_for_parallelism(root_paths, "path").distinct(),
            self.bucket.file_system,
        )
        key = (
            F.when(path.startswith(plain_root), plain_key)
            .otherwise(decoded_key)
            .alias("object_key")
        )
        return listing.files.select("*", key), listing.deleted.select("*", key)

    def _table(self, name: str, schema: str) -> DataFrame:
        if not folders.exists(self.spark, f"{self.folder}/{name}"):
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")

    def _append(self, name: str, df: DataFrame) -> None:
        df.hint("rebalance").write.mode("append").parquet(f"{self.folder}/{name}")
