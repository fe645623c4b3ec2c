"""Prevent Spark from evaluating an expensive expression more than once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def prevent_filter_pushdown(df: DataFrame) -> DataFrame:
    """Return the same rows with an optimizer barrier that blocks predicate pushdown.

    Spark pushes a filter below a projection by inlining the projection's expressions into it.
    After expensive parsing, this repeats the work and prunes nothing. Filters on generator
    output are not pushed down.
    """
    return df.select(F.inline(F.array(F.struct("*"))))
