"""Read and write individual store objects from within a task."""

from __future__ import annotations

import errno
import hashlib
import itertools
import os
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from functools import partial

import pyarrow as pa
from pyarrow import fs as arrow_fs

from statmirror.sources.markers import (
    MARKERS_FOLDER,
    are_marked_deleted,
    set_delete_marker,
)
from statmirror.sources.pieces import read_range

OBJECTS_FOLDER = "objects"
ENCODED_FOLDER = "encoded"
UPLOADS_FOLDER = "uploads"
ENCODED_SUFFIX = ".object"

CHUNK_BYTES = 1024 * 1024

_RESERVED_NAMES = frozenset([b"", b".", b"..", MARKERS_FOLDER.encode()])
_MAX_NAME_BYTES = 255
_ENCODED_NAME_LENGTH = 240


class Bucket:
    """Maps keys to files under ``root``, on any file system that Arrow supports.

    Objects are stored at ``objects/<key>``. Some keys cannot be used as paths: ``a/../b``, ``a//b``,
    or ``a/b`` when ``a`` is also an object. These are hex-encoded under ``encoded/``, which allows
    any key to be stored and prevents path traversal.
    """

    def __init__(self, file_system: arrow_fs.FileSystem, root: str):
        self.file_system = file_system
        self.root = root

    def write(
        self, key: str, chunks: Iterable[bytes], copy_key: str | None = None
    ) -> dict:
        """Write the chunks to ``key`` and return ``size_bytes`` and ``content_md5``.

        The write is atomic: any existing object stays visible until it completes. If given,
        ``copy_key`` receives the same bytes, regardless of concurrent writes to ``key``.
        """
        size = 0
        digest = hashlib.md5(usedforsecurity=False)
        chunks = iter(chunks)
        first_chunks = list(itertools.islice(chunks, 2))
        # Skip unchanged small files, since comparing content is far cheaper than replacing it.
        if (
            len(first_chunks) < 2
            and copy_key is None
            and self._holds(key, content := b"".join(first_chunks))
        ):
            digest.update(content)
            return {"size_bytes": len(content), "content_md5": digest.hexdigest()}

        # Use one staging directory per process to avoid contention between writers.
        staging_path = f"{self.root}/{UPLOADS_FOLDER}/{os.getpid()}/{uuid.uuid4().hex}"
        try:
            with self._open(staging_path) as output:
                for chunk in itertools.chain(first_chunks, chunks):
                    output.write(chunk)
                    digest.update(chunk)
                    size += len(chunk)
            if copy_key is not None:
                self._copy_file(staging_path, copy_key)
            self._at_free_path(key, partial(self._move, staging_path))
        except BaseException:
            with suppress(OSError):
                self.file_system.delete_file(staging_path)
            raise
        return {"size_bytes": size, "content_md5": digest.hexdigest()}

    def fill(self, key: str, content: bytes) -> dict:
        """Write directly to the object's file. Faster than :meth:`write`, but not atomic."""

        def create_file(path: str) -> None:
            with self._open(path) as output:
                output.write(content)

        self._at_free_path(key, create_file)
        return {"size_bytes": len(content)}

    def copy(self, key: str, copy_key: str) -> dict:
        """Copy ``key`` to ``copy_key``, or delete ``copy_key`` if the source does not exist."""
        info = self._find(key)
        return self._copy_file(info.path, copy_key) if info else self.delete(copy_key)

    def delete(self, key: str) -> dict:
        """Soft-delete the object if it exists. Return the ``error`` on failure."""
        try:
            for info in self.file_system.get_file_info(self._paths(key)):
                if info.is_file:
                    set_delete_marker(self.file_system, info.path, is_deleted=True)
        except OSError as exc:
            return {"error": str(exc)}
        return {}

    def stat(self, key: str | None) -> dict:
        """Return the object's ``size_bytes``, or an empty dict if it does not exist."""
        info = None if key is None else self._find(key)
        return {"size_bytes": info.size} if info else {}

    def has_file(self, key: str) -> bool:
        """Return whether the key was ever written, even if it has since been soft-deleted."""
        return next(self._files(key), None) is not None

    def is_unwritten(self) -> bool:
        """Return whether the bucket has never had an object written to it."""
        data_dirs = [f"{self.root}/{name}" for name in (OBJECTS_FOLDER, ENCODED_FOLDER)]
        dir_infos = self.file_system.get_file_info(data_dirs)
        return all(info.type == arrow_fs.FileType.NotFound for info in dir_infos)

    def read(self, key: str) -> dict:
        """Return the object's ``content``, or an empty dict if it does not exist."""
        info = self._find(key)
        if not info:
            return {}
        with self.file_system.open_input_file(info.path) as source:
            return {"content": source.read()}

    def read_lines(self, key: str, start: int, end: int) -> dict:
        """Return the header line and the later lines that start in the byte range as ``content``."""
        return {
            "content": b"".join(
                read_range(self.file_system, self._find(key).path, start, end)
            )
        }

    def _copy_file(self, path: str, key: str) -> dict:
        with self.file_system.open_input_file(path) as source:
            return self.write(key, iter(partial(source.read, CHUNK_BYTES), b""))

    def _holds(self, key: str, content: bytes) -> bool:
        """Return whether the object's bytes equal ``content``, or False if it is unreadable."""
        with suppress(OSError):
            if (info := self._find(key)) and info.size == len(content):
                with self.file_system.open_input_file(info.path) as source:
                    return source.read() == content
        return False

    def _find(self, key: str) -> arrow_fs.FileInfo | None:
        for info in self._files(key):
            if not are_marked_deleted(self.file_system, [info.path])[0]:
                return info
        return None

    def _files(self, key: str) -> Iterator[arrow_fs.FileInfo]:
        try:
            for info in map(self.file_system.get_file_info, self._paths(key)):
                if info.is_file:
                    yield info
        except OSError as exc:
            if exc.errno != errno.ENAMETOOLONG:
                raise

    def _paths(self, key: str) -> list[str]:
        """Return the object's candidate paths in order of preference."""
        hex_key = key.encode().hex()
        width = _ENCODED_NAME_LENGTH
        segments = [
            hex_key[start : start + width] for start in range(0, len(hex_key), width)
        ]
        encoded_path = (
            f"{self.root}/{ENCODED_FOLDER}/{'/'.join(segments)}{ENCODED_SUFFIX}"
        )
        if _is_valid_path(key):
            return [f"{self.root}/{OBJECTS_FOLDER}/{key}", encoded_path]
        return [encoded_path]

    def _open(self, path: str) -> pa.NativeFile:
        try:
            return self.file_system.open_output_stream(path, compression=None)
        except FileNotFoundError:
            self.file_system.create_dir(posixpath.dirname(path))
            return self.file_system.open_output_stream(path, compression=None)

    def _move(self, staging_path: str, path: str) -> None:
        parent_info, target_info = self.file_system.get_file_info(
            [posixpath.dirname(path), path]
        )
        if target_info.type == arrow_fs.FileType.Directory:
            raise IsADirectoryError(path)
        # Creating a directory locks its parent against all other writers, even if it already exists.
        if parent_info.type != arrow_fs.FileType.Directory:
            self.file_system.create_dir(parent_info.path)
        self.file_system.move(staging_path, path)

    def _at_free_path(self, key: str, create_file: Callable[[str], None]) -> None:
        """Create the object's file at its plain path, falling back to the encoded path on conflict."""
        paths = self._paths(key)
        try:
            create_file(path := paths[0])
        except OSError:
            if not self._is_blocked(path):
                raise
            create_file(path := paths[-1])
        set_delete_marker(self.file_system, path, is_deleted=False)

    def _is_blocked(self, path: str) -> bool:
        """Return whether ``path`` is a directory or any of its ancestors is a file."""
        parents = [
            path[:end] for end in range(len(self.root), len(path)) if path[end] == "/"
        ]
        target_info, *parent_infos = self.file_system.get_file_info([path, *parents])
        return target_info.type == arrow_fs.FileType.Directory or any(
            info.is_file for info in parent_infos
        )


def _is_valid_path(key: str) -> bool:
    segments = key.encode().split(b"/")
    has_valid_segments = _RESERVED_NAMES.isdisjoint(segments) and "\0" not in key
    return has_valid_segments and max(map(len, segments)) <= _MAX_NAME_BYTES
