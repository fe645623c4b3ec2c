"""Byte-range reads of text files with a header line, so tasks can read one file in parallel.

A line belongs to the range in which it starts. Files are read as raw bytes and never decompressed,
regardless of their extension.
"""

from __future__ import annotations

import io

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_BYTES = 4 * 1024 * 1024
TASK_BYTES = 128 * 1024 * 1024


def split_into_ranges(files: DataFrame, split_bytes: int) -> DataFrame:
    """Return one row per byte range, with ``_start`` and ``_end``. An empty file gets one range."""
    offsets = F.sequence(
        F.lit(0), F.greatest(F.col("size_bytes") - 1, F.lit(0)), F.lit(split_bytes)
    )
    ranges = files.withColumn("_start", F.explode(offsets))
    return ranges.withColumn("_end", F.col("_start") + split_bytes)


def read_range(
    file_system: arrow_fs.FileSystem, path: str, start: int, end: int
) -> tuple[bytes, bytes]:
    """Return the file's header line and the data lines that start within the byte range."""
    with io.BufferedReader(file_system.open_input_file(path)) as reader:
        header = reader.readline()
        if start > len(header):
            reader.seek(start - 1)
            reader.readline()
        lines = reader.read(max(end - reader.tell(), 0))
        if lines and not lines.endswith(b"\n"):
            lines += reader.readline()
    return header, lines
