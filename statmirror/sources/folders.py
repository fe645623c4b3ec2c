"""Path utilities backed by the Hadoop file system that Spark uses for each path."""

from __future__ import annotations

import re
from contextlib import closing

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names of a small directory, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as output:
        output.write(content)


def read_bytes(spark: SparkSession, path: str, size: int | None = None) -> bytes:
    """Read a small file in full, or the first ``size`` bytes of any file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as source:
        return bytes(source.readAllBytes() if size is None else source.readNBytes(size))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, including its scheme."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def resolve_arrow_path(
    spark: SparkSession, path: str
) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve ``path`` to a PyArrow file system and path for use in Python tasks."""
    return arrow_fs.FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", qualify_path(spark, path))
    )


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
