"""Test helpers for writing small tables and comparing query results."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmirror.sources.tables import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_tables(base_dir: Path, **tables: Sequence[tuple]) -> str:
    """Append one Parquet file to each named table under ``base_dir``."""
    for name, rows in tables.items():
        fields = [column.split() for column in SCHEMAS[name].split(",")]
        schema = pa.schema(
            [(column, ARROW_TYPES[data_type]) for column, data_type in fields]
        )
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        (base_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table, base_dir / f"{name}.parquet" / f"{uuid.uuid4().hex}.parquet"
        )
    return str(base_dir)


def load_rows(tables: str, name: str) -> list[SimpleNamespace]:
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{tables}/{name}.parquet").to_pylist()
    ]


def run_sql(tables: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` against the Parquet tables in DuckDB and return the column names and rows."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(tables, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        result = conn.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_rows(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual_rows, expected_rows = (
        sorted(map(_normalize_row, rows), key=_order)
        for rows in (actual.collect(), expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"unmatched: {actual_rows[len(expected_rows):][:3]} {expected_rows[len(actual_rows):][:3]}"


def assert_matches_sql(actual: DataFrame, tables: str, sql: str) -> None:
    columns, rows = run_sql(tables, sql)
    assert actual.columns == columns
    assert_rows(actual, rows)


def evaluate(
    spark: SparkSession, column_fn, values: Sequence, data_type: str = "string"
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of shuffle bytes written while ``action`` runs."""

    def get_total_shuffle_bytes() -> int:
        sc = spark.sparkContext._jsc.sc()
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def _normalize_row(row: Sequence) -> tuple:
    return tuple(float(value) if isinstance(value, Decimal) else value for value in row)


def _order(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right
