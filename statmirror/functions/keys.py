"""Column expressions for object keys and prefixes. Key matching is exact and case-sensitive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ensure_trailing_slash(path: Column) -> Column:
    """Append ``/`` to the path unless it already ends with one."""
    return F.when(path.endswith("/"), path).otherwise(F.concat(path, F.lit("/")))


def folder_prefix(prefix: Column) -> Column:
    """Ensure a non-empty prefix ends with ``/``, so that ``a`` never matches ``a2/x``."""
    return F.when(prefix == "", prefix).otherwise(ensure_trailing_slash(prefix))


def target_key(prefix: Column, rel_path: Column) -> Column:
    """Build the object key for a mirrored file, converting backslashes to slashes."""
    return F.replace(F.concat(folder_prefix(prefix), rel_path), F.lit("\\"), F.lit("/"))


def climbs_out(key: Column) -> Column:
    """Check whether a key has a ``..`` segment, which allows path traversal outside its prefix."""
    return F.concat(F.lit("/"), key, F.lit("/")).contains("/../")


def path_depth(path: Column) -> Column:
    """Return the directory depth of a path, counted as its number of slashes."""
    return F.octet_length(path) - F.octet_length(F.replace(path, F.lit("/")))


def prefix_at_depth(path: Column, depth: Column) -> Column:
    """Return the path up to and including its ``depth``-th slash, which must exist."""
    return F.concat(
        F.call_function("substring_index", path, F.lit("/"), depth), F.lit("/")
    )
