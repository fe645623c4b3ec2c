"""Soft-delete markers, which hide a file from the store and from every job that reads raw files.

The marker for ``folder/name`` is ``folder/.deleted/name``, and is active while non-empty. Markers
do not rely on timestamps and are stored next to their files, so they survive copying the folder.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Sequence

from pyarrow import fs as arrow_fs
from pyspark.sql import Column
from pyspark.sql import functions as F

MARKERS_FOLDER = ".deleted"


def are_marked_deleted(
    file_system: arrow_fs.FileSystem, paths: Sequence[str]
) -> list[bool]:
    """Return whether each path has an active delete marker."""
    markers = file_system.get_file_info([get_marker_path(path) for path in paths])
    return [bool(marker.size) for marker in markers]


def set_delete_marker(
    file_system: arrow_fs.FileSystem, path: str, is_deleted: bool
) -> None:
    """Soft-delete or restore a file."""
    if are_marked_deleted(file_system, [path]) == [is_deleted]:
        return
    marker_path = get_marker_path(path)
    content = b"deleted\n" if is_deleted else b""
    file_system.create_dir(posixpath.dirname(marker_path))
    if isinstance(file_system, arrow_fs.LocalFileSystem):
        # Only the size matters, so create a sparse file, which uses no disk blocks.
        with open(marker_path, "wb", buffering=0) as output:
            output.truncate(len(content))
    else:
        with file_system.open_output_stream(marker_path, compression=None) as output:
            output.write(content)


def get_marker_path(path: str) -> str:
    """Return the path of a file's delete marker."""
    folder, name = posixpath.split(path)
    return posixpath.join(folder, MARKERS_FOLDER, name)


def marked_file_path(marker_path: Column) -> Column:
    """Return the path of the file that a delete marker applies to."""
    return F.regexp_replace(
        marker_path, rf"{re.escape(MARKERS_FOLDER)}/(?=[^/]*\z)", ""
    )
