"""Distributed recursive file listing on the executors.

Spark's file sources skip empty files and names that start with ``_`` or a dot, and they collect
the listing on the driver. That makes them unsuitable for inventories and raw file ingestion.
"""

from __future__ import annotations

import itertools
import os
from collections import deque
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmirror.operators.relational import union_by_name
from statmirror.operators.skew import Lookup, join_lookup
from statmirror.scratch import materialize_measured
from statmirror.sources.markers import MARKERS_FOLDER, marked_file_path, get_marker_path
from statmirror.tasks import repartition_for_parallelism, ship_package

# Maximum number of subfolders a task scans. The rest are repartitioned for the next pass.
SUBFOLDERS_PER_TASK = 2_000

_PAGE_ENTRIES = 10_000
_ENTRY_COLUMNS = "path string, size_bytes bigint, is_marker boolean, is_pending boolean"
_ENTRY_SCHEMA = pa.schema(
    {"path": "string", "size_bytes": "int64", "is_marker": "bool", "is_pending": "bool"}
)


class Listing(NamedTuple):
    """The ``path`` and ``size_bytes`` of live and soft-deleted files, with size stats over both."""

    files: DataFrame
    deleted: DataFrame
    total_bytes: int
    largest_bytes: int


def list_files(
    root_paths: DataFrame,
    file_system: arrow_fs.FileSystem,
    budget: int = SUBFOLDERS_PER_TASK,
) -> Listing:
    """List every file at or under each ``path`` in ``root_paths``, without reading its content.

    A small tree takes one pass; a large one fans out to more tasks with each pass. Delete markers
    are also listed as rows, then joined to the files.
    """
    ship_package(root_paths.sparkSession)
    scan = partial(_scan_directories, file_system, budget)
    file_size = F.when(~F.col("is_marker"), F.col("size_bytes"))
    metrics = (
        F.count_if("is_pending"),
        F.count_if("is_marker"),
        F.sum(file_size),
        F.max(file_size),
    )
    results = []
    pending = root_paths.select("path")
    total_markers = 0
    total_bytes = 0
    max_bytes = 0
    while True:
        entries = pending.mapInArrow(scan, _ENTRY_COLUMNS)
        entries, n_pending, n_markers, pass_bytes, pass_max = materialize_measured(
            entries, "listing", *metrics
        )
        results.append(entries.filter(~F.col("is_pending")).drop("is_pending"))
        total_markers = total_markers + n_markers
        total_bytes = total_bytes + (pass_bytes or 0)
        max_bytes = max(max_bytes, pass_max or 0)
        if not n_pending:
            return Listing(
                *_split_live_and_deleted(union_by_name(*results), total_markers),
                total_bytes,
                max_bytes,
            )
        pending = repartition_for_parallelism(
            entries.filter("is_pending").select("path"),
            "path",
            tasks=n_pending / budget,
        )


def _split_live_and_deleted(
    entries: DataFrame, n_markers: int
) -> tuple[DataFrame, DataFrame]:
    files = entries.filter(~F.col("is_marker")).drop("is_marker")
    if not n_markers:
        return files, files.limit(0)
    active_markers = entries.filter(F.col("is_marker") & (F.col("size_bytes") > 0))
    deleted_paths = Lookup.measure(
        active_markers.select(marked_file_path(F.col("path")).alias("path"))
    )
    live_files = join_lookup(files, deleted_paths, ["path"], "anti")
    return live_files, join_lookup(files, deleted_paths, ["path"], "semi")


def _scan_directories(
    file_system: arrow_fs.FileSystem, budget: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries = []
    for root_path in (path.as_py() for batch in batches for path in batch["path"]):
        queue = deque([root_path])
        while queue:
            for info, is_marker in _list_children(file_system, queue.popleft()):
                is_folder = info.type == arrow_fs.FileType.Directory
                if is_folder and budget > 0:
                    budget -= 1
                    queue.append(info.path)
                elif is_folder or info.is_file:
                    entries.append((info.path, info.size, is_marker, is_folder))
                if len(entries) == _PAGE_ENTRIES:
                    yield pa.record_batch(list(zip(*entries)), schema=_ENTRY_SCHEMA)
                    entries = []
    if entries:
        yield pa.record_batch(list(zip(*entries)), schema=_ENTRY_SCHEMA)


def _list_children(
    file_system: arrow_fs.FileSystem, path: str
) -> Iterator[tuple[arrow_fs.FileInfo, bool]]:
    """Yield ``(info, is_marker)`` for a file or a folder's children, plus their delete markers."""
    info = file_system.get_file_info(path)
    if info.type != arrow_fs.FileType.Directory:
        yield info, False
        if (marker := file_system.get_file_info(get_marker_path(path))).is_file:
            yield marker, True
        return
    for child in itertools.chain.from_iterable(_iter_listing_pages(file_system, path)):
        if (
            child.type == arrow_fs.FileType.Directory
            and child.base_name == MARKERS_FOLDER
        ):
            for page in _iter_listing_pages(file_system, child.path):
                yield from ((marker, True) for marker in page if marker.is_file)
        else:
            yield child, False


def _iter_listing_pages(
    file_system: arrow_fs.FileSystem, folder: str
) -> Iterator[list[arrow_fs.FileInfo]]:
    """Yield pages of entries. Arrow does not paginate, so local folders use ``os.scandir``."""
    if not isinstance(file_system, arrow_fs.LocalFileSystem):
        yield file_system.get_file_info(arrow_fs.FileSelector(folder))
        return
    with os.scandir(folder) as children:
        while page := [
            child.path for child in itertools.islice(children, _PAGE_ENTRIES)
        ]:
            yield file_system.get_file_info(page)
