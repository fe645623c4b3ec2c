"""Revision history across releases, and upserts from newly landed files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmirror.operators.relational import latest_per_group, union_by_name
from statmirror.operators.series import (
    KEY_COLUMNS,
    repartition_by_series,
    select_rows_with_full_key,
)
from statmirror.operators.skew import SkewAwareWindow

# Landed rows with the same key are deduplicated to the latest by these columns.
LANDING_ORDER = ["landed_at", "file_id", "line_no"]

# Columns that identify and order releases.
RELEASE_COLUMNS = ["released_at", "release_id"]


def build_revision_history(observations: DataFrame) -> DataFrame:
    """Summarize revision count, size and timing for each key whose value changed across releases."""
    window = SkewAwareWindow(
        observations, KEY_COLUMNS, *RELEASE_COLUMNS, group=["series_id"]
    )
    rows = select_rows_with_full_key(observations, *RELEASE_COLUMNS, "value")
    # Keep columns that repeat across a series' rows adjacent to improve shuffle compression.
    rows = rows.select("period", "series_id", *RELEASE_COLUMNS, "value", "year")
    return union_by_name(*(_find_revised_keys(*part) for part in window.split(rows)))


def _find_revised_keys(window: SkewAwareWindow, rows: DataFrame) -> DataFrame:
    # Deduplicate with a window to share the lag's sort; an aggregate would also hash nearly every row.
    deduplicated = latest_per_group(
        window.gather(rows), [*window.keys, *RELEASE_COLUMNS], ["value"]
    )
    transitions = window.with_previous(deduplicated, "value").filter(
        F.col("previous").isNotNull()
    )

    value = F.col("value")
    previous = F.col("previous.value")
    is_revision = ~value.eqNullSafe(previous)
    history = transitions.groupBy(*window.keys).agg(
        (F.count("*") + 1).alias("releases"),
        F.count_if(is_revision).alias("revisions"),
        F.min("previous")["value"].alias("first_value"),
        F.max(F.struct(*RELEASE_COLUMNS, "value"))["value"].alias("latest_value"),
        F.max(F.abs(value - previous)).alias("largest_step"),
        F.max(F.when(is_revision, F.col("released_at"))).alias("last_revised_at"),
    )
    return history.filter(F.col("revisions") > 0).drop("_salt")


def upsert(current: DataFrame, landed: DataFrame) -> DataFrame:
    """Upsert landed rows into the current values. Rows are never deleted; landed nulls overwrite.

    Each row includes its ``previous_value`` and an ``action``: inserted, updated, unchanged or kept.
    """
    deduplicated = latest_per_group(
        landed.select(*KEY_COLUMNS, "value", *LANDING_ORDER), KEY_COLUMNS, LANDING_ORDER
    )
    source = deduplicated.selectExpr(
        *KEY_COLUMNS, "value AS landed_value", "true AS is_landed"
    )
    target = current.selectExpr(
        *KEY_COLUMNS, "value AS previous_value", "true AS is_known"
    )

    is_target_only = F.col("is_landed").isNull()
    landed_value = F.col("landed_value")
    action = (
        F.when(is_target_only, "kept")
        .when(F.col("is_known").isNull(), "inserted")
        .when(landed_value.eqNullSafe(F.col("previous_value")), "unchanged")
        .otherwise("updated")
    )
    return target.join(source, KEY_COLUMNS, "full").select(
        *KEY_COLUMNS,
        F.when(is_target_only, F.col("previous_value"))
        .otherwise(landed_value)
        .alias("value"),
        "previous_value",
        action.alias("action"),
    )


def compare_best_years(merged: DataFrame) -> DataFrame:
    """Compute each series' best year and total before and after an :func:`upsert`, in one pass."""
    grouped = repartition_by_series(merged).groupBy("series_id", "year")
    totals = grouped.agg(
        F.sum("previous_value").alias("old"),
        F.sum("value").alias("new"),
        F.bool_or(F.col("action") != "inserted").alias("existed"),
    )

    def build_sort_key(total_col: str) -> Column:
        return F.struct(
            F.col(total_col).alias("value"), (-F.col("year")).alias("earliness"), "year"
        )

    old_best = F.max(F.when(F.col("existed"), build_sort_key("old")))
    new_best = F.max(build_sort_key("new"))
    return totals.groupBy("series_id").agg(
        old_best["year"].alias("old_year"),
        old_best["value"].alias("old_value"),
        new_best["year"].alias("new_year"),
        new_best["value"].alias("new_value"),
    )


def filter_changed_best_years(best_years: DataFrame) -> DataFrame:
    """Filter the output of :func:`compare_best_years` to rows whose best year or total changed."""
    same_year = F.col("old_year").eqNullSafe(F.col("new_year"))
    same_value = F.col("old_value").eqNullSafe(F.col("new_value"))
    return best_years.filter(~(same_year & same_value))
