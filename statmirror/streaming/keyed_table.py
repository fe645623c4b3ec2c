"""Streaming sink backed by a merge-on-read Parquet table that supports upserts."""

from __future__ import annotations

import json
from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statmirror.operators.relational import top_per_group
from statmirror.sources import folders
from statmirror.sources.tables import empty_table

# Number of buckets for new tables. Existing tables keep their original bucket count.
BUCKETS_SETTING = "spark.statmirror.tableBuckets"

# Buckets with more than this many versions are compacted to keep reads cheap.
COMPACTION_THRESHOLD = 24

_INDEX_FILE = "_buckets.json"


class KeyedTable:
    """A table with one row per key. Upserts append rows, and reads deduplicate them by key.

    Reads keep each key's first row ordered by ``prefer``, falling back to the latest write.
    Upserts are therefore idempotent, so a stream can safely replay a batch after a restart.

    Each write creates a version folder, partitioned by a hash bucket of the first key column. The
    write is committed once that folder contains an index listing each bucket's versions. Key
    lookups and compaction scan only the relevant buckets. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str | StructType,
        keys: Sequence[str],
        prefer: Sequence[Column] = (),
        compact_after: int = COMPACTION_THRESHOLD,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self.keys = list(keys)
        self.prefer = list(prefer)
        self.compact_after = compact_after
        versions = [
            name
            for name in folders.list_child_names(spark, folder)
            if name[1:].isdecimal()
        ]
        self._last_number = int(versions[-1][1:]) if versions else 0
        self._index = self._newest_index(versions)

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert ``df``, which must be unique by key, and return its rows re-read from storage."""
        written_paths = self._write(df, replaces=False)
        to_compact = [
            n
            for n, versions in enumerate(self._index)
            if len(versions) > self.compact_after
        ]
        if to_compact:
            self._write(self._winners(to_compact), replaces=True)
        return self._scan(written_paths)

    def read(self, key_filter: DataFrame | None = None) -> DataFrame:
        """Return all current rows, or only those whose leading key columns match ``key_filter``."""
        if key_filter is None:
            return self._winners(range(len(self._index)))
        buckets = [
            bucket
            for (bucket,) in key_filter.select(self._bucket()).distinct().collect()
        ]
        return self._winners(buckets, key_filter)

    def _winners(
        self, buckets: Sequence[int], key_filter: DataFrame | None = None
    ) -> DataFrame:
        paths = [self._path(version, n) for n in buckets for version in self._index[n]]
        if not paths:
            return self._scan(paths)
        # Version folders are numbered sequentially, so file paths sort in write order.
        df = self._scan(paths).withColumn("_file", F.col("_metadata.file_path"))
        if key_filter is not None:
            lookup_keys = key_filter.distinct().toDF(
                *(f"_{name}" for name in key_filter.columns)
            )
            conditions = [
                F.col(name).eqNullSafe(F.col(f"_{name}")) for name in key_filter.columns
            ]
            df = df.join(lookup_keys, conditions, "semi")
        if any(len(self._index[n]) > 1 for n in buckets):
            df = top_per_group(df, self.keys, [*self.prefer, F.desc("_file")])
        return df.drop("_file")

    def _write(self, df: DataFrame, replaces: bool) -> list[str]:
        self._last_number += 1
        version = f"v{self._last_number:010}"
        bucketed = df.to(self.schema).withColumn("bucket", self._bucket())
        writer = bucketed.hint("rebalance", "bucket").write.partitionBy("bucket")
        writer.parquet(f"{self.folder}/{version}")

        names = folders.list_child_names(self.spark, f"{self.folder}/{version}")
        written_buckets = [
            int(name.partition("=")[2]) for name in names if name.startswith("bucket=")
        ]
        for bucket in written_buckets:
            self._index[bucket] = (
                [version] if replaces else [*self._index[bucket], version]
            )
        index_bytes = json.dumps(self._index).encode()
        folders.write_bytes(
            self.spark, f"{self.folder}/{version}/{_INDEX_FILE}", index_bytes
        )
        return [self._path(version, bucket) for bucket in written_buckets]

    def _newest_index(self, versions: Sequence[str]) -> list[list[str]]:
        for path in (
            f"{self.folder}/{version}/{_INDEX_FILE}" for version in reversed(versions)
        ):
            # Skip an index truncated by an interrupted write; its batch will be replayed.
            with suppress(json.JSONDecodeError):
                if folders.exists(self.spark, path):
                    return json.loads(folders.read_bytes(self.spark, path))
        num_cores = self.spark.sparkContext.defaultParallelism
        return [
            [] for _ in range(int(self.spark.conf.get(BUCKETS_SETTING, str(num_cores))))
        ]

    def _bucket(self) -> Column:
        key = self.schema[self.keys[0]]
        return F.pmod(
            F.xxhash64(F.col(key.name).cast(key.dataType)), F.lit(len(self._index))
        )

    def _path(self, version: str, bucket: int) -> str:
        return f"{self.folder}/{version}/bucket={bucket}"

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, ignoreCorruptFiles=False
        )
