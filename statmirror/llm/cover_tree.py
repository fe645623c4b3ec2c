"""Cover tree index over a block of vectors, with dual-tree traversal for similarity search.

The metric is chord distance (Euclidean distance between unit vectors). It satisfies the triangle
inequality, and a cosine similarity threshold translates to an upper bound on it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from statmirror.llm.arrays import sizes_to_offsets, concat_ranges, slices_by_weight

# A node with at most this many points has the points themselves as its children.
LEAF_SIZE = 32

# Margin added to distance bounds. Exceeds the rounding error of a distance.
DISTANCE_TOLERANCE = 1e-6

# Small sibling nodes are traversed in batches of about this many points.
DESCENT_POINTS = 256

# Target number of point pairs scored per tile.
TILE_PAIRS = 500_000


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize the vectors in double precision. All vectors must be non-zero."""
    scaled = _rescale_vectors(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


@dataclass(frozen=True)
class CoverTree:
    """Array-backed cover tree with node 0 as the root.

    Node ``n`` covers ``sizes[n]`` vectors of ``order``, starting at ``starts[n]``. The first is the
    centre of both the node and its first child, so the levels are nested. Sibling centres are
    separated by more than their level's radius, which halves at every level. ``radii`` holds the
    actual distance from each node's centre to its farthest point.
    """

    vectors: np.ndarray
    order: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    first_children: np.ndarray
    n_children: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray) -> CoverTree:
        """Build the tree breadth-first. Requires at least one vector."""
        points = unit_vectors(vectors)
        order = np.arange(len(vectors))
        queue, nodes = [(0, len(order), 2.0)], []
        for node_id, (start, size, level_radius) in enumerate(queue):
            if size == 1:
                nodes.append((start, 1, 0.0, node_id, 1))
                continue
            members = order[start : start + size]
            radius = chord_distance(points[members] @ points[members[0]]).max()
            level_radius /= 2
            while level_radius >= max(radius, DISTANCE_TOLERANCE):
                level_radius /= 2
            is_leaf = size <= LEAF_SIZE or level_radius < DISTANCE_TOLERANCE
            assignments = (
                np.arange(size)
                if is_leaf
                else _greedy_net(points[members], level_radius)
            )
            members[:] = members[np.argsort(assignments, kind="stable")]
            counts = np.unique_counts(assignments).counts
            nodes.append((start, size, radius, len(queue), len(counts)))
            queue += [
                (start + offset, count, level_radius)
                for offset, count in zip(sizes_to_offsets(counts), counts)
            ]
        return cls(vectors, order, *map(np.array, zip(*nodes)))

    @cached_property
    def points(self) -> np.ndarray:
        return unit_vectors(self.vectors)

    def centres(self, nodes: np.ndarray) -> np.ndarray:
        """Return the row index in ``vectors`` of each node's centre."""
        return self.order[self.starts[nodes]]

    def children(self, nodes: np.ndarray | list) -> np.ndarray:
        """Return the children of ``nodes``. A single-point node is its own child."""
        return concat_ranges(self.first_children[nodes], self.n_children[nodes])

    def split(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split ``nodes`` into single-point nodes and internal nodes."""
        return nodes[self.sizes[nodes] == 1], nodes[self.sizes[nodes] > 1]


def find_similar_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each (left, right) row pair with cosine similarity >= ``threshold`` once, in batches.

    Uses dual-tree traversal. A node pair is pruned when the distance between its centres exceeds
    the threshold's chord distance plus both covering radii.
    """
    max_dist = chord_distance(threshold) + DISTANCE_TOLERANCE
    stack = [(False, [0], [0])]
    while stack:
        swapped, query_nodes, ref_nodes = stack.pop()
        query, ref = (right, left) if swapped else (left, right)
        ref_children = ref.children(ref_nodes)
        query_points, query_internal = query.split(query.children(query_nodes))
        ref_points, ref_internal = ref.split(ref_children)
        for candidates in _iter_candidate_nodes(
            query, query_internal, ref, ref_children, max_dist
        ):
            stack.append((swapped, *candidates))
        # Single points cannot be expanded further, so swap roles and descend the other tree.
        for candidates in _iter_candidate_nodes(
            ref, ref_internal, query, query_points, max_dist
        ):
            stack.append((not swapped, *candidates))
        for a, b in _verify_pairs(query, query_points, ref, ref_points, threshold):
            yield (b, a) if swapped else (a, b)


def _iter_candidate_nodes(
    query: CoverTree,
    nodes: np.ndarray,
    ref: CoverTree,
    ref_nodes: np.ndarray,
    max_dist: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of query ``nodes``, each with the ``ref_nodes`` that survive radius pruning."""
    ref_centres = ref.points[ref.centres(ref_nodes)] if len(nodes) else None
    for batch in (
        nodes[part] for part in slices_by_weight(query.sizes[nodes], DESCENT_POINTS)
    ):
        distances = chord_distance(query.points[query.centres(batch)] @ ref_centres.T)
        in_range = (
            distances <= max_dist + query.radii[batch, None] + ref.radii[ref_nodes]
        ).any(axis=0)
        if in_range.any():
            yield batch, ref_nodes[in_range]


def _verify_pairs(
    query: CoverTree,
    query_points: np.ndarray,
    ref: CoverTree,
    ref_points: np.ndarray,
    threshold: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs meeting ``threshold`` in float32, rechecking borderline pairs in float64."""
    rows = query.centres(query_points)
    columns = ref.centres(ref_points)
    ref_vectors = ref.points[columns].astype(np.float32)
    error_bound = (ref_vectors.shape[1] + 4) * float(np.finfo(np.float32).eps)
    for tile in np.array_split(rows, 1 + len(rows) * len(columns) // TILE_PAIRS):
        cosines = query.points[tile].astype(np.float32) @ ref_vectors.T
        hits = np.flatnonzero(cosines >= threshold - error_bound)
        if len(hits):
            a = tile[hits // len(columns)]
            b = columns[hits % len(columns)]
            is_match = cosines.take(hits) > threshold + error_bound
            borderline = np.flatnonzero(~is_match)
            is_match[borderline] = (
                _rowwise_cosine(
                    query.vectors[a[borderline]], ref.vectors[b[borderline]]
                )
                >= threshold
            )
            yield a[is_match], b[is_match]


def _greedy_net(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point to the first centre within ``radius``, or make it a new centre."""
    assignments = np.full(len(points), -1)
    for i in range(len(points)):
        if assignments[i] < 0:
            covered = points[i:] @ points[i] >= 1 - radius**2 / 2
            assignments[i:][covered & (assignments[i:] < 0)] = assignments[i] = i
    return assignments


def _rowwise_cosine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise cosines from the raw vectors, so borderline pairs don't depend on tiling."""
    left = _rescale_vectors(left)
    right = _rescale_vectors(right)
    return (left * right).sum(axis=1) / np.sqrt(
        (left**2).sum(axis=1) * (right**2).sum(axis=1)
    )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two (lossless) so its squares don't overflow or underflow."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
