"""Vectorized processing of text batches within a task, backed by one UTF-8 byte array."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from statmirror.llm.arrays import (
    SPLITMIX64_CONSTANTS,
    sizes_to_offsets,
    concat_ranges,
    mix64,
    slices_by_weight,
)
from statmirror.llm.frames import prepare_python_tasks

# A word is a run of anything but ASCII whitespace, defined as a regex and as a byte lookup table.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_BYTES = bytes(not bytes([byte]).isspace() for byte in range(256))

# Approximate batch size in bytes. Each row adds an overhead of ROW_BYTES, which also limits
# the number of rows per batch.
CHUNK_BYTES = 512 * 1024
ROW_BYTES = 1024

# A short key stores up to this many bytes, plus the length.
SHORT_KEY_BYTES = 15

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Tokens:
    """The words or lines of a batch of texts, in order."""

    starts: np.ndarray
    sizes: np.ndarray
    hashes: np.ndarray
    per_text: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each token."""
        return np.repeat(np.arange(len(self.per_text)), self.per_text)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-token shingles and the shingle count per text.

        A text with at least one token but fewer than ``width`` yields one shingle of all its tokens.
        """
        counts = np.maximum(self.per_text - width + 1, self.per_text > 0)
        shingle_starts = concat_ranges(sizes_to_offsets(self.per_text)[:-1], counts)
        n_tokens = np.repeat(self.per_text, counts)
        hashes = np.zeros(len(shingle_starts), np.uint64)
        for offset in range(width):
            token_hashes = self.hashes.take(shingle_starts + offset, mode="clip") * (
                offset < n_tokens
            )
            hashes = hashes * SPLITMIX64_CONSTANTS[0] + token_hashes
        return mix64(hashes), counts


class Texts:
    """Texts concatenated in ``data``, each followed by a newline. Nulls are treated as empty."""

    def __init__(self, column: pa.Array):
        self.column = column
        self.values = [
            text or b"" for text in column.cast(pa.large_binary()).to_pylist()
        ]
        self.sizes = np.fromiter(map(len, self.values), np.int64, len(self.values))
        self.starts = sizes_to_offsets(self.sizes + 1)[:-1]
        # Pad the buffer so an 8-byte read from any text position stays in bounds.
        self._joined = b"\n".join([*self.values, b"\n" * 8])
        self.data = np.frombuffer(self._joined, np.uint8)
        self.octets = np.ndarray(len(self.data) - 7, "<u8", self._joined, strides=(1,))

    def __len__(self) -> int:
        return len(self.values)

    def translate(self, table: bytes) -> np.ndarray:
        """Map each byte of ``data`` through a 256-entry lookup table."""
        return np.frombuffer(self._joined.translate(table), np.uint8)

    def runs(
        self, token_bytes: bytes = WORD_BYTES
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the starts and sizes of maximal runs of token bytes, and the run count per text.

        ``token_bytes`` must not flag the newline byte.
        """
        edges = np.flatnonzero(
            np.diff(self.translate(token_bytes).view(bool), prepend=False)
        )
        starts = edges[::2]
        sizes = edges[1::2] - edges[::2]
        return (
            starts,
            sizes,
            np.diff(np.searchsorted(starts, self.starts), append=len(starts)),
        )

    def tokens(self, token_bytes: bytes = WORD_BYTES) -> Tokens:
        """Tokenize the texts with :meth:`runs` and hash each token."""
        starts, sizes, token_counts = self.runs(token_bytes)
        return Tokens(starts, sizes, self.hash_spans(starts, sizes), token_counts)

    def spans(self, starts: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        """Return the bytes of each span of ``data``."""
        return [
            self._joined[start : start + size]
            for start, size in zip(starts.tolist(), sizes.tolist())
        ]

    def short_keys(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Encode each span as two 64-bit integers, collision-free for spans up to SHORT_KEY_BYTES."""
        sizes = np.minimum(sizes, SHORT_KEY_BYTES + 1)
        head_sizes = np.minimum(sizes, 8)
        head = self.octets[starts] & _LOW_BYTES[head_sizes]
        tail = self.octets[starts + head_sizes] & _LOW_BYTES[sizes - head_sizes]
        return np.column_stack([head, tail << 8 | sizes.view(np.uint64)])

    def sort_keys(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Encode each span of ``data`` as a row of 64-bit symbols, preserving lexicographic order."""
        offsets = 8 * np.arange((sizes.max() + 7) // 8)
        blocks = self.octets[starts[:, None] + np.minimum(offsets, sizes[:, None])]
        blocks &= _LOW_BYTES[np.clip(sizes[:, None] - offsets, 0, 8)]
        return np.column_stack([blocks.byteswap(), sizes.astype(np.uint64)])

    def hash_spans(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each span of ``data``. Spans must be non-empty."""
        counts = (sizes + 7) >> 3
        ends = np.cumsum(counts)
        block_indices = concat_ranges(0, counts)
        blocks = self.octets[np.repeat(starts, counts) + 8 * block_indices]
        blocks[ends - 1] &= _LOW_BYTES[sizes - 8 * (counts - 1)]
        block_hashes = mix64(
            blocks + (block_indices + 1).view(np.uint64) * SPLITMIX64_CONSTANTS[0]
        )
        return mix64(
            np.add.reduceat(block_hashes, ends - counts) + sizes.astype(np.uint64)
        )


def iter_text_batches(
    column: pa.Array, batch_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, Texts]]:
    """Yield batches of about ``batch_bytes`` bytes without splitting any individual text."""
    sizes = pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
    for rows in slices_by_weight(sizes + ROW_BYTES, batch_bytes):
        yield rows, Texts(column[rows])


def per_text(
    text: Column, compute: Callable[[Texts], Sequence], schema_ddl: str
) -> Column:
    """Apply ``compute`` as a struct-valued Arrow UDF. It must return one column per schema field."""
    prepare_python_tasks(SparkSession.active())
    return_type = StructType.fromDDL(schema_ddl)
    schema = to_arrow_schema(return_type)

    def run(column: pa.Array) -> pa.Array:
        batches = (
            pa.record_batch([*compute(texts)], schema=schema)
            for _, texts in iter_text_batches(column)
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    return F.arrow_udf(run, return_type)(text)


def raw_text() -> Column:
    """Return the ``text`` column as raw bytes."""
    return F.col("text").cast("string").cast("binary")


def valid_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 sequences replaced so it can be decoded."""
    return F.make_valid_utf8(F.col("text").cast("string"))
