"""Small NumPy helpers for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
SPLITMIX64_CONSTANTS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """A fixed permutation of the unsigned 64-bit numbers that looks random."""
    values = (values ^ (values >> 30)) * SPLITMIX64_CONSTANTS[1]
    values = (values ^ (values >> 27)) * SPLITMIX64_CONSTANTS[2]
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where pieces of these sizes begin when laid end to end, followed by their total."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and size, laid end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """True for each row that differs from the one before it in some column."""
    heads = np.zeros(len(columns[0]), bool)
    heads[:1] = True
    for column in columns:
        heads[1:] |= column[1:] != column[:-1]
    return heads


def run_bounds(heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the size of each run."""
    starts = np.flatnonzero(heads)
    return starts, np.diff(starts, append=len(heads))


def reduce_over_runs(
    reduction: np.ufunc, values: np.ndarray, heads: np.ndarray
) -> np.ndarray:
    """For each row, the reduction of the values of its whole run."""
    starts, sizes = run_bounds(heads)
    return np.repeat(reduction.reduceat(values, starts), sizes)


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that weigh at most ``limit``, or hold one heavier item."""
    offsets, start = sizes_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_lists(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Cut flat values into an Arrow column of lists."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """One list per row."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The rows of a non-empty column of equally long lists."""
    whole = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return whole.flatten().to_numpy().reshape(len(whole), len(whole[0]))
