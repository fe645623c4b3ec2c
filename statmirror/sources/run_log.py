"""Append-only sync log, written by mirror cycles and read by the monitoring queries."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statmirror.functions.times import from_epoch_micros
from statmirror.operators.skew import Lookup, join_lookup
from statmirror.sources import folders
from statmirror.sources.tables import SCHEMAS, read_table, table_path

LOG_TABLE = "sync_log"

# New IDs continue from the largest ID within this bound, so existing IDs cannot cause an overflow.
_ID_UPPER_BOUND = 2**62

# Number of low bits that monotonically_increasing_id() uses for the row number in a partition.
_ROW_NUMBER_BITS = 33


class RunLog:
    """Appends and reads one cycle's entries in the ``sync_log`` table in the ``tables`` folder.

    Each root in ``roots`` gets a new ``run_id`` and each entry a new ``entry_id``. Existing entries
    are never modified. Concurrent writers are not supported.
    """

    def __init__(self, roots: DataFrame, tables: str):
        self._spark = roots.sparkSession
        self._tables = tables
        self._first_entry, first_run_id = self._next_ids()
        self._next_entry = self._first_entry
        self._runs = Lookup.measure(
            _with_unique_ids(roots.select("root_id"), "run_id", first_run_id)
        )

    def append(self, outcomes: DataFrame) -> None:
        """Append one entry per outcome, recording its ``remote_token`` as ``last_modified``."""
        entries = join_lookup(outcomes, self._runs, ["root_id"]).withColumns(
            {
                "last_modified": F.col("remote_token"),
                "logged_at": from_epoch_micros(F.lit(time.time_ns() // 1000)),
            }
        )
        columns = StructType.fromDDL(SCHEMAS[LOG_TABLE]).names
        entries = _with_unique_ids(
            entries.select(columns[1:]), "entry_id", self._next_entry
        )
        observation = Observation()
        entries = entries.select(columns).observe(
            observation, (F.max("entry_id") + 1).alias("next")
        )
        entries.write.mode("append").parquet(table_path(self._tables, LOG_TABLE))
        self._next_entry = observation.get["next"] or self._next_entry

    def read(self) -> DataFrame:
        """Read this cycle's entries back from the log."""
        log = read_table(self._spark, self._tables, LOG_TABLE)
        return log.filter(
            F.col("entry_id").between(self._first_entry, self._next_entry - 1)
        )

    def _next_ids(self) -> list[int]:
        if not folders.exists(self._spark, table_path(self._tables, LOG_TABLE)):
            return [1, 1]
        ids = F.col("entry_id"), F.col("run_id")
        max_ids = (
            F.max(F.when(column.between(0, _ID_UPPER_BOUND), column)) for column in ids
        )
        log = read_table(self._spark, self._tables, LOG_TABLE)
        return [(max_id or 0) + 1 for max_id in log.agg(*max_ids).first()]


def _with_unique_ids(df: DataFrame, id_column: str, first_id: int) -> DataFrame:
    """Add unique IDs starting at ``first_id``, interleaved across partitions to limit gaps."""
    n_partitions = df.sparkSession.sparkContext.defaultParallelism
    row_index = F.monotonically_increasing_id() % 2**_ROW_NUMBER_BITS
    return df.coalesce(n_partitions).withColumn(
        id_column, first_id + row_index * n_partitions + F.spark_partition_id()
    )
