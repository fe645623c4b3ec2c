"""Clean the column names and values of tables formatted for human readers."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmirror.functions.text import trim_space
from statmirror.operators.relational import named


def normalize_columns(df: DataFrame) -> DataFrame:
    """Trim and lowercase column names, and replace each remaining space with ``_``.

    Raises ``ValueError`` if two columns would get the same name.
    """
    names = [header.strip().lower().replace(" ", "_") for header in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(
            f"Several columns would be named {', '.join(map(repr, duplicates))}."
        )
    return df.toDF(*names)


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim Unicode whitespace from every top-level string column."""
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    return df.withColumns({name: trim_space(named(name)) for name in string_columns})


def clean_table(df: DataFrame) -> DataFrame:
    """Normalize column names and trim string values. Idempotent."""
    return trim_strings(normalize_columns(df))


def explode_records(
    df: DataFrame, field: str = "data", keep_empty: bool = False
) -> DataFrame:
    """Explode an array column into one ``record`` per row, with its 1-based ``position``."""
    # A non-outer posexplode would make Spark recompute the array to check whether it is empty.
    records = df.select(
        "*", F.posexplode_outer(named(field)).alias("position", "record")
    )
    records = records.withColumn("position", F.col("position") + 1).drop(field)
    return records if keep_empty else records.filter(F.col("position").isNotNull())


def flatten_struct(df: DataFrame, field: str = "record") -> DataFrame:
    """Replace a struct column with its fields, one level deep."""
    nested_columns = [
        named(field)[name].alias(name) for name in df.schema[field].dataType.names
    ]
    return df.select(
        *(named(name) for name in df.columns if name != field), *nested_columns
    )
