"""Mirror root configuration, which is edited by hand and therefore validated on read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmirror.sources.tables import SCHEMAS

# Roots with the same ID would share state; roots with the same landing key would share a document.
UNIQUE_SETTINGS = ["root_id", "landing_key"]


class InvalidRootsError(ValueError):
    """The mirror root configuration has missing values or duplicate keys."""


def read_roots(spark: SparkSession, path: str) -> DataFrame:
    """Read and validate the roots from Parquet, or JSON Lines if ``path`` ends in ``.jsonl``."""
    reader = spark.read.schema(SCHEMAS["mirror_roots"])
    roots = (
        reader.json(path, mode="FAILFAST")
        if path.endswith(".jsonl")
        else reader.parquet(path)
    )
    null_counts = [
        F.count_if(F.isnull(name)).alias(f"lack {name}") for name in roots.columns
    ]
    duplicate_counts = [
        (F.count(name) - F.count_distinct(name)).alias(f"repeat {name}")
        for name in UNIQUE_SETTINGS
    ]
    counts = roots.agg(*null_counts, *duplicate_counts).first().asDict()
    violations = [f"{count} {check}" for check, count in counts.items() if count]
    if violations:
        raise InvalidRootsError(f"Of the roots in {path}, {', '.join(violations)}.")
    return roots
