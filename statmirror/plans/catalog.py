"""Discovery of the named queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from statmirror.plans import (
    crawl,
    mirror,
    population,
    reports,
    series,
    series_files,
    steps,
    store,
    streams,
    sync_log,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = [
    series,
    series_files,
    population,
    reports,
    crawl,
    store,
    mirror,
    sync_log,
    streams,
    steps,
]


def named_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
