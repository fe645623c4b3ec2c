"""Directory traversal from each root to its files, in a fixed number of shuffles.

A link is followed only if its target extends its page's URL. Every route to a directory therefore
passes through prefixes of that directory's URL, and the links to those prefixes are enough to find
the shortest route. These few links are collected per directory and each route is resolved
independently, so no per-level job is needed, regardless of tree depth.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmirror.functions.keys import (
    climbs_out,
    prefix_at_depth,
    path_depth,
    target_key,
    ensure_trailing_slash,
)
from statmirror.operators.links import extract_directory_entries, is_success_status
from statmirror.operators.relational import union_by_name, top_per_group, with_hash
from statmirror.operators.skew import (
    NUMBER_ROW_BYTES,
    Lookup,
    join_lookup,
    join_on_prefix,
    size_bytes,
)
from statmirror.scratch import materialize_measured

# Sentinel status, never sent by a host, for a page skipped because of the crawl's depth limit.
TOO_DEEP_STATUS = -(2**31)


@dataclass(frozen=True)
class WalkResult:
    """The result of traversing a set of roots.

    ``found`` has ``root_id``, ``url``, ``rel_path``, ``depth`` and ``target_key`` for each file
    discovered, including under roots whose walk is incomplete. ``roots`` has each root's
    ``target_prefix``, ``verdict``, count of ``files`` and ``is_complete``.
    """

    found: DataFrame
    n_found: int
    roots: DataFrame
    n_roots: int

    def files(self) -> DataFrame:
        """Return the files under roots whose directories were all read successfully."""
        return self._of_roots(self.found, F.col("is_complete"))

    def syncable_roots(self) -> DataFrame:
        """Return the roots that are safe to sync."""
        return self.roots.filter(F.col("verdict") == "ok")

    def of_syncable_roots(self, rows: DataFrame) -> DataFrame:
        """Filter any DataFrame with a ``root_id`` column to the syncable roots."""
        return self._of_roots(rows, F.col("verdict") == "ok")

    def _of_roots(self, rows: DataFrame, condition: Column) -> DataFrame:
        ids = Lookup(
            self.roots.filter(condition).select("root_id"),
            self.n_roots * NUMBER_ROW_BYTES,
        )
        return join_lookup(rows, ids, ["root_id"], "semi")


def walk_directory(roots: DataFrame, pages: DataFrame) -> WalkResult:
    """Find the files under each root's ``base_url`` and check whether the root is safe to sync."""
    entries, link_bytes = _materialize_entries(pages)
    reachable = with_hash(
        _find_reachable_directories(roots, entries, link_bytes), "url"
    )
    statuses = with_hash(pages.select("url", "status"), "url")
    reachable = reachable.join(statuses, ["_hash", "url"], "left")
    directories = Lookup.measure(reachable.withColumnRenamed("url", "page_url"))

    file_entries = with_hash(entries.filter(~F.col("is_dir")), "page_url")
    reachable_files = join_lookup(file_entries, directories, ["_hash", "page_url"])
    rel_path = F.concat("folder", "name")
    routes = reachable_files.select(
        "root_id",
        "url",
        rel_path.alias("rel_path"),
        "depth",
        target_key(F.col("target_prefix"), rel_path).alias("target_key"),
    )
    files = top_per_group(
        routes, ["root_id", "url"], [F.asc("depth"), F.asc("rel_path")]
    )
    files, file_count = materialize_measured(files, "files", F.count("*"))
    verdicts = _validate_roots(directories.rows, files)
    return WalkResult(
        files, file_count, *materialize_measured(verdicts, "verdicts", F.count("*"))
    )


def crawl_coverage(roots: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the ``state`` of each directory under each root: read, unreadable or unlinked."""
    root_pages = join_on_prefix(
        pages.select("url", "status"), "url", _get_base_urls(roots), "base"
    )
    directories = (
        union_by_name(
            _find_reachable_directories(roots, *_materialize_entries(pages)), root_pages
        )
        .groupBy("root_id", "url")
        .agg(F.min("depth").alias("depth"), F.max("status").alias("status"))
    )
    state = (
        F.when(F.col("depth").isNull(), "unlinked")
        .when(is_success_status(), "read")
        .otherwise("unreadable")
    )
    return directories.select("root_id", "url", state.alias("state"), "depth", "status")


def _get_base_urls(roots: DataFrame) -> DataFrame:
    return roots.select(
        "root_id",
        "target_prefix",
        ensure_trailing_slash(F.col("base_url")).alias("base"),
    )


def _materialize_entries(pages: DataFrame) -> tuple[DataFrame, int]:
    """Materialize all page entries and return them with the byte size of the directory links."""
    entries = extract_directory_entries(pages)
    return materialize_measured(
        entries, "entries", size_bytes(entries, F.col("is_dir"))
    )


def _find_reachable_directories(
    roots: DataFrame, entries: DataFrame, link_bytes: int
) -> DataFrame:
    """Return each root's base and reachable directories, with ``depth`` and ``folder``."""
    bases = _get_base_urls(roots)
    url, base = F.col("url"), F.col("base")

    # Within a single URL, the prefix length uniquely identifies a directory.
    link = F.struct(
        F.length("page_url").alias("start"), F.length("url").alias("end"), "name"
    )
    links = (
        entries.filter("is_dir")
        .select(url.alias("stop"), link.alias("link"))
        .distinct()
    )
    links = Lookup(with_hash(links, "stop"), link_bytes)
    candidate_links = (
        join_on_prefix(
            entries.filter("is_dir").select("url").distinct(), "url", bases, "base"
        )
        .filter(url != base)
        .withColumn(
            "level", F.explode(F.sequence(path_depth(base) + 1, path_depth(url)))
        )
        .withColumn("stop", prefix_at_depth(url, F.col("level")))
        .transform(with_hash, "stop")
        .transform(join_lookup, links, ["_hash", "stop"])
        .groupBy(*bases.columns, "url")
        .agg(F.sort_array(F.collect_set("link")).alias("links"))
    )
    base_route = F.array(_route_struct(F.length(base), F.lit(0), F.lit("")))
    shortest_routes = F.aggregate(
        "links",
        base_route,
        _extend_routes,
        finish=lambda known: _shortest_routes(known, F.length(url)),
    )
    # Fast path: if each link starts where the previous one ends, there is only one route.
    end_offsets = F.concat(F.array(F.length(base)), F.col("links.end"))
    is_chain = end_offsets == F.concat(F.col("links.start"), F.array(F.length(url)))
    folder = F.concat(F.array_join(F.col("links.name"), "/"), F.lit("/"))
    chain_route = F.array(_route_struct(F.length(url), F.size("links"), folder))
    routes = F.when(is_chain, chain_route).otherwise(shortest_routes)
    subdirs = candidate_links.select(
        "root_id", "target_prefix", "url", F.inline(routes)
    )
    base_dirs = bases.select(
        "root_id", "target_prefix", base.alias("url"), F.inline(base_route)
    )
    return union_by_name(base_dirs, subdirs).drop("end")


def _route_struct(end: Column, depth: Column, folder: Column) -> Column:
    return F.struct(end.alias("end"), depth.alias("depth"), folder.alias("folder"))


def _extend_routes(known: Column, link: Column) -> Column:
    """Extend the shortest routes to a link's page by that link. Expects links sorted by start."""

    def extend(route: Column) -> Column:
        folder = F.concat(route["folder"], link["name"], F.lit("/"))
        return _route_struct(link["end"], route["depth"] + 1, folder)

    return F.concat(known, F.transform(_shortest_routes(known, link["start"]), extend))


def _shortest_routes(known: Column, end: Column) -> Column:
    """Return the routes to ``end`` with the fewest links, breaking ties by folder sort order.

    Folders that start with the smallest one are also kept, since they may sort first once another
    name is appended.
    """
    routes = F.array_distinct(F.filter(known, lambda route: route["end"] == end))
    depth, folder = (F.array_min(routes)[field] for field in ("depth", "folder"))
    return F.filter(
        routes,
        lambda route: (route["depth"] == depth) & route["folder"].startswith(folder),
    )


def _validate_roots(directories: DataFrame, files: DataFrame) -> DataFrame:
    key_counts = files.groupBy("root_id", "target_key").agg(F.count("*").alias("urls"))
    checks = union_by_name(
        directories.select(
            "root_id", "target_prefix", "status", is_success_status().alias("is_read")
        ),
        key_counts.select(
            "root_id", "urls", climbs_out(F.col("target_key")).alias("is_unsafe")
        ),
    )
    prefix = F.max("target_prefix")
    is_complete = F.bool_and("is_read")
    file_count = F.coalesce(F.sum("urls"), F.lit(0))
    verdict = (
        F.when(prefix == "", "no_prefix")
        .when(F.min("status") == TOO_DEEP_STATUS, "too_deep")
        .when(~is_complete, "unreadable")
        .when(file_count == 0, "empty")
        .when(F.bool_or("is_unsafe"), "unsafe_path")
        .when(F.max("urls") > 1, "key_clash")
        .otherwise("ok")
    )
    return checks.groupBy("root_id").agg(
        prefix.alias("target_prefix"),
        is_complete.alias("is_complete"),
        verdict.alias("verdict"),
        F.when((prefix != "") & is_complete, file_count).alias("files"),
    )
