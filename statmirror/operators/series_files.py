"""Parse tab-separated series files, using each file's own header.

Spark's CSV reader applies one header to all files and interprets quote characters. Published files
reorder and add columns and never quote fields, so they are parsed here as numbered lines instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statmirror.functions.numbers import (
    PLAIN_DECIMAL,
    WHOLE_NUMBER,
    parse_value,
    parse_year,
)
from statmirror.functions.reuse import prevent_filter_pushdown, evaluate_once
from statmirror.functions.text import column_name, has_text, text_or_null, trim_space
from statmirror.operators.series import KEY_COLUMNS, has_full_key

REQUIRED_COLUMNS = ["series_id", "year", "period", "value"]
COLUMNS = [*REQUIRED_COLUMNS, "footnote_codes"]

BLOCK_LINES = 20_000

# Narrowest to widest: each type can represent the values of those before it.
_TYPE_WIDENING_ORDER = ["bigint", "double", "string"]


def parse_header_layout(header: Column) -> Column:
    """Parse a header into a validation ``verdict``, column count (``width``) and column positions.

    A null header represents an empty file.
    """

    def build_layout(names: Column) -> Column:
        missing_cols = F.array_except(F.lit(REQUIRED_COLUMNS), names)
        verdict = (
            F.when(names.isNull(), "empty")
            .when(F.size(F.array_distinct(names)) < F.size(names), "header_clash")
            .when(F.size(missing_cols) > 0, "missing_column")
            .otherwise("ok")
        )
        positions = [
            F.array_position(names, name).cast("int").alias(name) for name in COLUMNS
        ]
        return F.struct(
            verdict.alias("verdict"), F.size(names).alias("width"), *positions
        )

    return evaluate_once(F.transform(_header_cells(header), column_name), build_layout)


def cut_into_blocks(files: DataFrame, lines: int = BLOCK_LINES) -> DataFrame:
    """Split each large file's ``content`` into blocks that can be parsed in parallel.

    Every block starts with the file's header. ``skipped_lines`` is the number of lines between the
    header and the block's first data line in the original file.
    """
    content = F.col("content")
    index = F.col("_index")
    block = F.col("_block")
    split_content = F.regexp_extract_all(
        content, F.lit(rf"(?:[^\n]*+\n|[^\n]++){{1,{lines}}}+"), 0
    )
    blocks = F.when(F.octet_length(content) > lines, split_content).otherwise(
        F.array(content)
    )
    header = F.when(index > 0, F.substring_index(content, "\n", 1))
    return (
        files.select("*", F.posexplode_outer(blocks).alias("_index", "_block"))
        .withColumn("content", F.concat_ws("\n", header, block))
        .withColumn("skipped_lines", F.when(index > 0, index * lines - 1))
        .drop("_index", "_block")
    )


def split_lines(files: DataFrame, all_columns: bool = False) -> DataFrame:
    """Explode each file or block into one row per line, with ``layout``, ``line_no`` and ``line``.

    Other columns are preserved. The CR of a CRLF stays on the line and is treated as whitespace.
    If ``all_columns`` is set, each row also gets the file's full list of column ``names``.
    """
    content = F.col("content")
    index = F.col("line_no")
    line_offset = (
        F.col("skipped_lines") if "skipped_lines" in files.columns else F.lit(None)
    )
    if all_columns:
        names = F.transform(_header_cells(_first_line(content)), column_name)
        files = files.withColumn("names", names)
    return (
        files.withColumn("layout", parse_header_layout(_first_line(content)))
        .select("*", F.posexplode(F.split(content, "\n")).alias("line_no", "line"))
        .filter(line_offset.isNull() | (index > 0))
        .withColumn("line_no", index + 1 + F.coalesce(line_offset, F.lit(0)))
        .drop("content", "skipped_lines")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into typed columns and classify it by ``kind``.

    ``kind`` is ``header``, ``row`` or ``rejected``. A rejected line has a ``reason``: either
    ``overlong_line`` or a file-level validation error, in which case only line 1 is kept. Blank
    lines are dropped. If the input has a ``names`` column, ``other_cells`` is added as a map from
    each optional column to its trimmed text.
    """
    layout, fields = F.col("layout"), F.col("cells")
    is_header = F.col("line_no") == 1
    is_valid_file = layout["verdict"] == "ok"

    def get_field(name: str) -> Column:
        return F.get(fields, layout[name] - 1)

    def get_text_field(name: str) -> Column:
        return text_or_null(get_field(name))

    reason = F.when(~is_valid_file, layout["verdict"]).when(
        F.array_size(fields) > layout["width"], "overlong_line"
    )
    kind = (
        F.when(reason.isNotNull(), "rejected")
        .when(is_header, "header")
        .otherwise("row")
    )
    lines = lines.filter(is_header | (is_valid_file & has_text(F.col("line"))))
    lines = lines.withColumn("cells", F.when(~is_header, F.split("line", "\t")))
    if "names" in lines.columns:
        field_values = F.transform(
            "names", lambda _, index: text_or_null(F.get(fields, index))
        )
        fields_by_name = F.when(is_valid_file, F.map_from_arrays("names", field_values))
        optional_fields = F.map_filter(
            fields_by_name, lambda name, _: ~name.isin(REQUIRED_COLUMNS)
        )
        lines = lines.withColumn("other_cells", optional_fields)
    return (
        lines.drop("names")
        .withColumns(
            {
                "kind": kind,
                "reason": reason,
                "series_id": get_text_field("series_id"),
                "year": parse_year(get_field("year")),
                "period": get_text_field("period"),
                "value": parse_value(get_field("value")),
                "footnote_codes": get_text_field("footnote_codes"),
                "is_short": F.array_size(fields) < layout["width"],
                "has_value_text": has_text(get_field("value")),
                "line": F.when(reason.isNotNull(), F.col("line")),
            }
        )
        .drop("layout", "cells")
    )


def loaded_rows(parsed: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the valid rows from :func:`parse_lines`: ``extra_cols``, then the typed columns."""
    data_cols = [name for name in COLUMNS if name in parsed.columns]
    return parsed.filter(F.col("kind") == "row").select(*extra_cols, *data_cols)


def get_rejected_lines(parsed: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the files and lines rejected by :func:`parse_lines`, each with its reason."""
    return parsed.filter(F.col("kind") == "rejected").select(
        *extra_cols, "line_no", "reason", "line"
    )


def reject_missing_keys(parsed: DataFrame) -> DataFrame:
    """Mark rows without a series, year or period as rejected, with reason ``missing_key``."""
    is_missing_key = (F.col("kind") == "row") & ~has_full_key()
    return prevent_filter_pushdown(parsed).withColumns(
        {
            "kind": F.when(is_missing_key, "rejected").otherwise(F.col("kind")),
            "reason": F.when(is_missing_key, "missing_key").otherwise(F.col("reason")),
        }
    )


def validate_files(parsed: DataFrame, file_col: str) -> DataFrame:
    """Return each file's validation ``verdict`` and, if it is ``ok``, its data quality counts."""
    is_row = F.col("kind") == "row"
    has_value_text = F.col("has_value_text")
    checks = {
        "loaded_rows": is_row,
        "overlong_lines": F.col("reason") == "overlong_line",
        "short_rows": is_row & F.col("is_short"),
        "bad_keys": is_row & ~has_full_key(),
        "missing_values": is_row & ~has_value_text,
        "malformed_values": is_row & has_value_text & F.col("value").isNull(),
    }
    verdict = F.coalesce(F.when(F.col("line_no") == 1, F.col("reason")), F.lit("ok"))
    counts_per_key = parsed.groupBy(
        file_col, verdict.alias("verdict"), *KEY_COLUMNS
    ).agg(*(F.count_if(condition).alias(name) for name, condition in checks.items()))
    row_count = F.col("loaded_rows")
    duplicate_count = F.when(has_full_key() & (row_count > 0), row_count - 1).otherwise(
        0
    )
    is_valid_file = F.col("verdict") == "ok"
    return (
        counts_per_key.withColumn("repeated_keys", duplicate_count)
        .groupBy(file_col, "verdict")
        .agg(
            *(
                F.when(is_valid_file, F.sum(name)).alias(name)
                for name in [*checks, "repeated_keys"]
            )
        )
    )


def infer_schemas(files: DataFrame, file_col: str) -> DataFrame:
    """Infer each file's schema: raw and normalized column names and the narrowest data types."""
    lines = files.select(
        file_col,
        "content",
        F.explode(F.array(_header_cells(_first_line(F.col("content"))))).alias(
            "header"
        ),
    ).select(
        file_col,
        "header",
        F.posexplode(F.split("content", "\n")).alias("index", "line"),
    )
    fields = (
        lines.withColumn("cells", F.split("line", "\t"))
        .withColumn(
            "cells", F.when(F.size("cells") <= F.array_size("header"), F.col("cells"))
        )
        .select(
            file_col, "header", "index", F.posexplode("cells").alias("position", "cell")
        )
        .withColumn("cell", trim_space(F.col("cell")))
    )
    field = F.col("cell")
    type_index = (
        F.when((F.col("index") == 0) | (field == ""), None)
        .when(field.rlike(rf"^{WHOLE_NUMBER}\z"), _TYPE_WIDENING_ORDER.index("bigint"))
        .when(field.rlike(rf"^{PLAIN_DECIMAL}\z"), _TYPE_WIDENING_ORDER.index("double"))
        .otherwise(_TYPE_WIDENING_ORDER.index("string"))
    )
    column_types = (
        fields.groupBy(
            file_col, "position", F.get("header", "position").alias("raw_name")
        )
        .agg(F.max(type_index).alias("step"))
        .withColumn("name", column_name(F.col("raw_name")))
    )
    return column_types.select(
        file_col,
        (F.col("position") + 1).alias("position"),
        "raw_name",
        "name",
        F.coalesce(F.get(F.lit(_TYPE_WIDENING_ORDER), "step"), F.lit("string")).alias(
            "data_type"
        ),
        (F.count("*").over(Window.partitionBy(file_col, "name")) > 1).alias("clashes"),
    )


def _first_line(content: Column) -> Column:
    return F.when(
        content != "", F.substring_index(F.substring_index(content, "\r\n", 1), "\n", 1)
    )


def _header_cells(header: Column) -> Column:
    return F.split(F.regexp_replace(header, "^\ufeff", ""), "\t")
