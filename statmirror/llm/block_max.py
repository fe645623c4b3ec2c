"""Exact top-k search over sparse vectors with a block-max inverted index (Ding and Suel, 2011)."""

from __future__ import annotations

import numpy as np

from statmirror.llm.arrays import concat_ranges, run_start_mask

BLOCK_ROWS = 128

# Exceeds the rounding error of a dot product, so a block with a tied score is never pruned.
SCORE_TOLERANCE = 1e-9


class BlockMaxIndex:
    """Inverted index that splits posting lists into row blocks and stores each block's max weight.

    Only non-empty (term, block) pairs are stored, so size scales with the number of postings.
    """

    def __init__(
        self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_terms: int
    ):
        """Index a sparse matrix of positive ``weights`` given in coordinate (COO) format."""
        self._n_blocks = int(rows.max(initial=0)) // BLOCK_ROWS + 1
        block_keys = terms * self._n_blocks + rows // BLOCK_ROWS
        order = np.argsort(block_keys, kind="stable")
        self._rows = rows[order].astype(np.int32)
        self._weights = weights[order]
        starts = np.flatnonzero(run_start_mask(block_keys[order]))
        self._cells = block_keys[order[starts]]
        self._offsets = np.append(starts, len(block_keys))
        self._maxima = np.maximum.reduceat(self._weights, starts)
        self._first_cells = np.searchsorted(
            self._cells, np.arange(n_terms + 1) * self._n_blocks
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows by positive dot product, and their scores.

        Blocks are scored in growing batches, highest upper bound first. Blocks whose bound is below
        the current k-th best score are pruned. Ties are broken by lowest row index.
        """
        sizes = self._first_cells[terms + 1] - self._first_cells[terms]
        query_cells = concat_ranges(self._first_cells[terms], sizes)
        term_bounds = self._maxima[query_cells] * np.repeat(weights, sizes)
        upper_bounds = np.bincount(
            self._cells[query_cells] % self._n_blocks, term_bounds
        )
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        rows = np.zeros(0, np.int64)
        scores = np.zeros(0)
        batch_size = 4
        while len(pending):
            new_rows, new_scores = self._score_blocks(
                terms, weights, pending[:batch_size]
            )
            rows = np.concatenate([rows, new_rows])
            scores = np.concatenate([scores, new_scores])
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            if len(rows) == k:
                pending = pending[upper_bounds[pending] + SCORE_TOLERANCE >= scores[-1]]
        return rows, scores

    def _score_blocks(
        self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        block_keys = (blocks[:, None] + terms * self._n_blocks).ravel()
        starts, ends = self._offsets[
            np.searchsorted(self._cells, [block_keys, block_keys + 1])
        ]
        sizes = ends - starts
        postings = concat_ranges(starts, sizes)
        block_idx, term_idx = np.divmod(
            np.repeat(np.arange(len(block_keys)), sizes), len(terms)
        )
        slots = block_idx * BLOCK_ROWS + self._rows[postings] % BLOCK_ROWS
        scores = np.bincount(slots, self._weights[postings] * weights[term_idx])
        hits = np.flatnonzero(scores)
        return blocks[hits // BLOCK_ROWS] * BLOCK_ROWS + hits % BLOCK_ROWS, scores[hits]
