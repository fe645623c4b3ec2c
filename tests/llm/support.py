"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import assert_rows

# Names that collide with the operators' own columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "row key size count label score kept spans variant text_hash draw copies weight length "
    "n_words words found bucket component_id a.b"
).split()


def generate_text(seed: int, n_words: int, per_line: int = 12) -> str:
    """Generate random text. Texts from different seeds share no long substrings."""
    rng = random.Random(seed)
    letters = "abcdefghiklmnoprstué"
    tokens = [
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(tokens[i : i + per_line]) for i in range(0, n_words, per_line)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return ``(doc_id, text)`` rows with nulls, blanks, long text, and duplicate rows and IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\n"),
        (9004, "12 345 !?"),
        (9005, "word"),
        (9006, generate_text(9006, 120_000)),
        (9007, generate_text(9007, 60)),
        (9007, generate_text(9007, 60)),
        (9008, generate_text(9008, 60)),
        (9008, generate_text(9007, 60)),
        (9009, "nul\0 nb sp 東京 😀 " * 30),
        (9010, "x" * 300_000),
        (None, generate_text(9007, 60)),
        (None, None),
        (-(2**63), generate_text(9011, 40)),
        (2**63 - 1, generate_text(9011, 40)),
    ]


def documents(
    spark: SparkSession, rows: Sequence[tuple], *extra_cols: str
) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text``, string ``extra_cols`` and ``CLASHING_COLUMNS``."""
    schema = pa.schema(
        {"doc_id": pa.int64(), **dict.fromkeys(["text", *extra_cols], pa.string())}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    clashing_cols = {name: F.lit("other") for name in CLASHING_COLUMNS}
    return spark.createDataFrame(table).repartition(3).withColumns(clashing_cols)


def labels(
    spark: SparkSession, rows: Iterable[tuple], label_type: str = "int"
) -> DataFrame:
    return spark.createDataFrame(list(rows), f"doc_id bigint, label {label_type}")


def load(tables_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{tables_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def assert_matches_sql(actual_df: DataFrame, tables_dir: str, sql: str) -> None:
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            conn.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{tables_dir}/{name}.parquet')"
            )
        result = conn.execute(sql)
        assert actual_df.columns == [column[0] for column in result.description]
        assert_rows(actual_df, result.fetchall())
