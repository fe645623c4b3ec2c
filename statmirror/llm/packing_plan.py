"""Plan the bin packing of chunks into sequences from a histogram of chunk lengths.

Sequences with the same layout are planned together, so time and memory depend on the capacity
rather than the corpus size.
"""

from __future__ import annotations

import bisect
import math
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class Layout(NamedTuple):
    """``(length, repeats)`` runs shared by ``sequences`` sequences with ``gap`` unused tokens."""

    gap: int
    runs: tuple[tuple[int, int], ...]
    sequences: int


def plan_layouts(counts: Mapping[int, int], capacity: int) -> list[Layout]:
    """Pack chunks into exactly filled sequences where possible, and the rest by best fit.

    Each sequence starts with the longest remaining chunk and is completed by up to three chunks
    whose lengths sum to the gap. Until such chunks are found, the longest chunk that fits is added.
    """
    inventory = _ChunkInventory(counts, capacity)
    layouts = []
    residual = {}
    while longest := inventory.longest(capacity):
        if used := inventory.exact_fill(longest):
            sequences = min(
                int(inventory.counts[length]) // count for length, count in used.items()
            )
            layouts.append(Layout(0, tuple(used.items()), sequences))
            inventory.consume(
                {length: count * sequences for length, count in used.items()}
            )
        else:
            residual[longest] = int(inventory.counts[longest])
            inventory.consume({longest: residual[longest]})
    return layouts + best_fit_decreasing(residual, capacity)


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[Layout]:
    """Assign each chunk, longest first, to the sequence with the smallest gap that fits it."""
    layouts: list[Layout] = []
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            index = bisect.bisect_left(layouts, (length,))
            best_fit = (
                layouts.pop(index)
                if index < len(layouts)
                else Layout(capacity, (), remaining)
            )
            repeats = min(remaining, best_fit.gap // length)
            sequences = min(best_fit.sequences, remaining // repeats)
            runs = (*best_fit.runs, (length, repeats))
            bisect.insort(
                layouts, Layout(best_fit.gap - length * repeats, runs, sequences)
            )
            if best_fit.runs and sequences < best_fit.sequences:
                bisect.insort(
                    layouts, best_fit._replace(sequences=best_fit.sequences - sequences)
                )
            remaining -= repeats * sequences
    return layouts


class _ChunkInventory:
    """Remaining chunk counts by length, with an index of the sums of up to three lengths."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self._capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(counts)] = list(counts.values())
        # _ways[n][total] counts the n-tuples of available lengths that sum to total. Totals are
        # bounded by the capacity, so they index the array directly.
        self._ways = np.zeros((4, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for n_chunks in (1, 2, 3):
            self._ways[n_chunks] = np.convolve(
                self._ways[n_chunks - 1], self.counts > 0
            )[: capacity + 1]

    def longest(self, limit: int, counts: np.ndarray | None = None) -> int:
        available = np.flatnonzero(
            (self.counts if counts is None else counts)[: limit + 1]
        )
        return int(available[-1]) if len(available) else 0

    def exact_fill(self, length: int) -> Counter | None:
        remaining = self.counts.copy()
        used = Counter()
        gap = self._capacity
        while length:
            # Add chunks in bulk: three chunks cannot fill a gap over three times the longest one.
            repeats = min(int(remaining[length]), max(1, gap // length - 3))
            used[length] += repeats
            remaining[length] -= repeats
            gap -= length * repeats
            for n_chunks in range(4):
                if (
                    complement := self._complement(gap, n_chunks, remaining)
                ) is not None:
                    return used + Counter(complement)
            length = self.longest(gap, remaining)
        return None

    def consume(self, used: Mapping[int, int]) -> None:
        for length, count in used.items():
            self.counts[length] -= count
            if not self.counts[length]:
                self._unindex(length)

    def _complement(
        self, gap: int, n_chunks: int, remaining: np.ndarray
    ) -> list[int] | None:
        if not self._ways[n_chunks, gap]:
            return None
        if not n_chunks:
            return []
        candidates = np.flatnonzero(
            (remaining[: gap + 1] > 0) & (self._ways[n_chunks - 1, gap::-1] > 0)
        )
        # Try similarly sized chunks first to save the short chunks for small gaps.
        for length in candidates[candidates * n_chunks >= gap].tolist():
            remaining[length] -= 1
            rest = self._complement(gap - length, n_chunks - 1, remaining)
            remaining[length] += 1
            if rest is not None:
                return [length, *rest]
        return None

    def _unindex(self, length: int) -> None:
        """Remove all tuples containing ``length`` from the index."""
        for n_chunks in (1, 2, 3):
            for repeats in range(1, min(n_chunks, self._capacity // length) + 1):
                other_ways = self._ways[n_chunks - repeats, : -repeats * length]
                self._ways[n_chunks, repeats * length :] -= (
                    math.comb(n_chunks, repeats) * other_ways
                )
