"""Join series and population on year, keeping all columns and fields, including unknown ones."""

from __future__ import annotations

import itertools
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statmirror.functions.text import column_name
from statmirror.jobs.reports import parse_inputs
from statmirror.operators.documents import flatten_records
from statmirror.operators.relational import join_on_key, named, union_by_name
from statmirror.operators.series_files import REQUIRED_COLUMNS
from statmirror.sources.files import read_series_lines, read_whole_files
from statmirror.sources.versioned import write_table

TYPED_COLUMNS = ["path", "line_no", "position", *REQUIRED_COLUMNS, "population"]
EXTRA_MAP_COLUMNS = ["other_cells", "other_members"]


class ExtraColumn(NamedTuple):
    """Mapping from an extra series column or population record field to its output ``column``."""

    side: str
    name: str
    key: str
    column: str


class WideTable(NamedTuple):
    """The joined table, read back after writing, and metadata for its extra string columns."""

    rows: DataFrame
    extras: list[ExtraColumn]

    def with_entries(self) -> DataFrame:
        """Return rows in a fixed schema, with each side's extras as a sorted ``name=text`` array."""

        def build_entries(side: str) -> Column:
            side_extras = (extra for extra in self.extras if extra.side == side)
            entries = F.array(
                *(F.concat(F.lit(f"{e.name}="), named(e.column)) for e in side_extras)
            )
            return F.sort_array(F.array_compact(entries.cast("array<string>"))).alias(
                side
            )

        return self.rows.select(*TYPED_COLUMNS, *map(build_entries, EXTRA_MAP_COLUMNS))


def join_all_columns(
    spark: SparkSession, series_path: str, population_path: str, out: str
) -> WideTable:
    """Join series rows with population records on year and write the result to ``out/joined``.

    Besides the typed columns, the output has a string column for every extra field in any file or
    record, null where it is missing or blank. Name collisions get a numeric suffix (``nation_2``).
    Rejected files and invalid documents are listed in ``out/rejected``.
    """
    lines, documents = parse_inputs(
        read_series_lines(spark, series_path, all_columns=True),
        read_whole_files(spark, population_path).withColumnRenamed("content", "body"),
        out,
        all_columns=True,
    )
    records = flatten_records(documents.drop("path"))
    extras = _find_extra_columns(lines.filter(F.col("kind") == "header"), records)
    joined = join_on_key(lines.filter(F.col("kind") == "row"), records)
    extra_cols = (
        F.try_element_at(e.side, F.lit(e.key)).alias(e.column) for e in extras
    )
    return WideTable(
        write_table(joined.select(*TYPED_COLUMNS, *extra_cols), f"{out}/joined"), extras
    )


def _find_extra_columns(*dfs: DataFrame) -> list[ExtraColumn]:
    """Collect both sides' distinct extra field names, which the driver needs for the schema."""
    keys = union_by_name(
        *(
            df.select(
                F.lit(side).alias("side"), F.explode(F.map_keys(side)).alias("key")
            )
            for side, df in zip(EXTRA_MAP_COLUMNS, dfs)
        )
    )
    extras, used_names = [], set(TYPED_COLUMNS)
    for side, name, key in sorted(
        keys.distinct().select("side", column_name(F.col("key")), "key").collect()
    ):
        suffixed_names = (
            f"{name or 'unnamed'}_{suffix}" for suffix in itertools.count(2)
        )
        candidates = itertools.chain([name or "unnamed"], suffixed_names)
        # Spark resolves column names case-insensitively.
        column = next(c for c in candidates if c.upper().lower() not in used_names)
        used_names.add(column.upper().lower())
        extras.append(ExtraColumn(side, name, key, column))
    return extras
