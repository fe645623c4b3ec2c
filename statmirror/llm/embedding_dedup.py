"""Exact near-duplicate detection for embeddings using dual-tree traversal of cover trees.

Vectors are partitioned into cells around sampled centres, forming the top level of the tree. Each
cell is stored as bounded-size blocks with one cover tree per block. Cell pairs are pruned by their
covering radii like any other nodes, and each task traverses the two trees of a candidate pair.

The result is always exact, but the cost depends on the data: clustered vectors prune well, while
uniformly distributed high-dimensional vectors allow no cell pruning, as with any exact method.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmirror.llm.arrays import lists_to_matrix
from statmirror.llm.components import connected_components, with_components
from statmirror.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    chord_distance,
    find_similar_pairs,
    unit_vectors,
)
from statmirror.llm.frames import map_partitions, eager_shuffle_cleanup
from statmirror.operators.relational import union_by_name
from statmirror.operators.skew import join_lookup
from statmirror.scratch import materialize, materialize_measured
from statmirror.tasks import split_into_batches

COSINE_THRESHOLD = 0.9
BLOCK_VECTORS = 8192

# Maximum number of sampled centres, the only vectors collected. Larger cells get more blocks.
MAX_CELLS = 1024

# Block pairs are processed in batches of this many per block to bound shuffle disk usage.
WAVE_PAIRS_PER_BLOCK = 8


class _Block(NamedTuple):
    ids: np.ndarray
    copies: np.ndarray
    tree: CoverTree


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Link rows (``vec_id``, ``embedding``) whose cosine similarity is at least ``threshold``.

    Returns, for each row, ``vec_id``, ``n_links`` (the number of other rows linked to it),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether it has that
    id). Pairs are counted and merged in the task that finds them, so the pairs of a large cluster
    are never materialized.

    A row has no links if its id is null, or if its vector is null, empty, all zeros or contains a
    null or non-finite value. Vectors of different dimensions are never linked. Each duplicate row
    counts as one additional link. Other columns are ignored.
    """
    embeddings = _prepare_embeddings(vectors)
    distinct_vectors, blocks, pair_batches = build_index(
        embeddings, threshold, block_vectors
    )

    def aggregate_links(left: _Block, right: _Block) -> Iterator[tuple]:
        ids = np.concatenate([left.ids, right.ids])
        copies = np.concatenate([left.copies, right.copies])
        link_counts = np.zeros(len(ids), np.int64)
        roots = np.arange(len(ids))
        for a, b in _iter_block_matches(left, right, threshold):
            b = b + len(left.ids)
            np.add.at(link_counts, a, copies[b])
            np.add.at(link_counts, b, copies[a])
            _union_sets(roots, a, b)
        linked_idx = np.flatnonzero(link_counts)
        yield *ids[linked_idx].T, link_counts[linked_idx], ids[roots[linked_idx], 0]

    schema = "first_id bigint, vector_hash bigint, n_links bigint, reaches bigint"
    matches = _map_block_pairs(blocks, pair_batches, aggregate_links, schema)
    degrees = matches.groupBy("first_id", "vector_hash").agg(
        F.sum("n_links").alias("n_links")
    )
    n_links = F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
    linked_vectors = (
        distinct_vectors.join(degrees, ["first_id", "vector_hash"], "left")
        .select("embedding", "first_id", n_links.alias("n_links"))
        .filter("n_links > 0")
    )
    members = join_lookup(embeddings, linked_vectors, ["embedding"], "left").drop(
        "embedding"
    )
    members = materialize(members.fillna({"n_links": 0}), "vector-classes")
    edges = matches.select("first_id", "reaches").union(
        members.select("vec_id", "first_id")
    )
    return with_components(
        members.drop("first_id"), "vec_id", connected_components(edges)
    )


def find_duplicate_pairs(
    vectors: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Return every near-duplicate pair of distinct vectors as ``low_id`` and ``high_id``.

    Identical vectors are represented by their smallest id.
    """
    _, blocks, pair_batches = build_index(
        _prepare_embeddings(vectors), threshold, block_vectors
    )

    def iter_id_pairs(left: _Block, right: _Block) -> Iterator[np.ndarray]:
        for a, b in _iter_block_matches(left, right, threshold):
            yield np.sort([left.ids[a, 0], right.ids[b, 0]], axis=0)

    return _map_block_pairs(
        blocks, pair_batches, iter_id_pairs, "low_id bigint, high_id bigint"
    )


def _prepare_embeddings(vectors: DataFrame) -> DataFrame:
    """Select ``vec_id`` and a double-precision ``embedding``, which is null for invalid rows."""
    embedding = F.col("embedding").cast("array<double>")
    is_finite = F.forall(embedding, lambda value: F.abs(value) < math.inf)
    is_normalizable = is_finite & F.exists(embedding, lambda value: value != 0)
    valid_embedding = F.when(F.col("vec_id").isNotNull() & is_normalizable, embedding)
    return vectors.select(
        F.col("vec_id").cast("bigint"), valid_embedding.alias("embedding")
    )


def build_index(
    embeddings: DataFrame, threshold: float, block_vectors: int
) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
    """Return the distinct vectors, their cover tree blocks and batches of candidate block pairs."""
    spark = embeddings.sparkSession
    distinct_vectors, n_vectors = materialize_measured(
        embeddings.dropna()
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("vector_hash", F.xxhash64("embedding")),
        "vectors",
        F.count("*"),
    )
    n_cells = min(MAX_CELLS, math.ceil(2 * n_vectors / block_vectors))
    sample = distinct_vectors.orderBy("vector_hash").limit(n_cells)
    centres = _unit_vectors_of_modal_dimension(
        sample.select("embedding").toArrow()["embedding"]
    )
    assigned = materialize(_assign_cells(distinct_vectors, centres), "cells")

    parts = F.ceil(F.count("*") / block_vectors).alias("parts")
    radius = F.max("distance").alias("radius")
    cells = assigned.groupBy("cell").agg(parts, radius).toArrow().sort_by("cell")
    n_blocks = max(1, sum(cells["parts"].to_pylist()))
    blocks = (
        join_lookup(assigned, spark.createDataFrame(cells), ["cell"])
        .withColumn("part", F.pmod("vector_hash", "parts"))
        .repartition(n_blocks, "cell", "part")
        .groupBy("cell", "part")
        .applyInArrow(_build_block, "cell bigint, part bigint, block binary")
    )
    cell_pairs = _find_candidate_cell_pairs(cells, centres, threshold)
    n_pairs = cell_pairs["parts"].to_numpy() @ cell_pairs["other_parts"].to_numpy()
    n_batches = math.ceil(n_pairs / n_blocks / WAVE_PAIRS_PER_BLOCK)
    pair_batches = split_into_batches(
        _expand_to_block_pairs(spark.createDataFrame(cell_pairs)),
        n_batches,
        "left",
        "right",
    )
    return distinct_vectors, materialize(blocks, "cover-trees"), pair_batches


def _unit_vectors_of_modal_dimension(sample: pa.ChunkedArray) -> np.ndarray:
    if not len(sample):
        return np.zeros((0, 0))
    dims = pc.list_value_length(sample)
    modal_dim = pc.mode(dims)[0]["mode"]
    return unit_vectors(lists_to_matrix(sample.filter(pc.equal(dims, modal_dim))))


def _assign_cells(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add each vector's nearest centre (``cell``) and its ``distance`` to that centre.

    Vectors whose dimension differs from the centres' get one negative cell id per dimension.
    """
    centres_bc = vectors.sparkSession.sparkContext.broadcast(centres)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            dims = pc.list_value_length(batch["embedding"]).to_numpy().astype(np.int64)
            cells, distances = -dims, np.zeros(len(dims))
            if (same_dim := dims == centres_bc.value.shape[1]).any():
                points = unit_vectors(
                    lists_to_matrix(batch["embedding"].filter(same_dim))
                )
                cosines = points @ centres_bc.value.T
                cells[same_dim], distances[same_dim] = cosines.argmax(
                    axis=1
                ), chord_distance(cosines.max(axis=1))
            yield *batch.columns, cells, distances

    return map_partitions(
        vectors, assign, f"{_fields(vectors)}, cell bigint, distance double"
    )


def _fields(df: DataFrame) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


def _build_block(members: pa.Table) -> pa.Table:
    vectors = lists_to_matrix(members["embedding"])
    # Most embeddings originate as float32, so a lossless downcast halves their shuffle size.
    with np.errstate(over="ignore"):
        vectors_f32 = vectors.astype(np.float32)
    tree = CoverTree.build(
        vectors_f32 if np.array_equal(vectors_f32, vectors) else vectors
    )
    ids = np.column_stack([members["first_id"], members["vector_hash"]])
    block = pickle.dumps(_Block(ids, members["copies"].to_numpy(), tree))
    return (
        members.select(["cell", "part"]).slice(0, 1).append_column("block", [[block]])
    )


def _find_candidate_cell_pairs(
    cells: pa.Table, centres: np.ndarray, threshold: float
) -> pa.Table:
    """Return the cell pairs that survive radius pruning at the top level of the traversal."""
    cell_ids = cells["cell"].to_numpy()
    radii = cells["radius"].to_numpy()
    modal_idx = np.flatnonzero(cell_ids >= 0)
    is_candidate = np.eye(len(cell_ids), dtype=bool)
    points = centres[cell_ids[modal_idx]]
    max_distance = (
        chord_distance(threshold)
        + DISTANCE_TOLERANCE
        + radii[modal_idx, None]
        + radii[modal_idx]
    )
    is_candidate[np.ix_(modal_idx, modal_idx)] = (
        chord_distance(points @ points.T) <= max_distance
    )
    left, right = map(
        cells.select(["cell", "parts"]).take, np.nonzero(np.triu(is_candidate))
    )
    return pa.table(
        [*left.columns, *right.columns], ["cell", "parts", "other_cell", "other_parts"]
    )


def _expand_to_block_pairs(cell_pairs: DataFrame) -> DataFrame:
    def build_block_keys(cell_col: str, parts_col: str) -> Column:
        part_ids = F.sequence(F.lit(0), F.col(parts_col) - 1)
        return F.transform(
            part_ids, lambda n: F.struct(F.col(cell_col).alias("cell"), n.alias("part"))
        )

    left_blocks = cell_pairs.withColumn(
        "left", F.explode(build_block_keys("cell", "parts"))
    ).repartition("left")
    pairs = left_blocks.select(
        "left", F.explode(build_block_keys("other_cell", "other_parts")).alias("right")
    )
    return pairs.filter(F.col("left") <= F.col("right"))


def _map_block_pairs(
    blocks: DataFrame,
    pair_batches: list[DataFrame],
    func: Callable[[_Block, _Block], Iterator],
    schema: str,
) -> DataFrame:
    """Co-locate the blocks of each pair, apply ``func`` to them and materialize the results."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator:
        block_iter = (
            (is_self_pair.as_py(), pickle.loads(block.as_buffer()))
            for batch in batches
            for is_self_pair, block in zip(batch["alone"], batch["block"])
        )
        for is_self_pair, block in block_iter:
            yield from func(block, block if is_self_pair else next(block_iter)[1])

    def process_pair_batch(pairs: DataFrame) -> DataFrame:
        colocated = (
            pairs.select(
                "left", "right", F.inline(F.array_distinct(F.array("left", "right")))
            )
            .join(blocks.hint("merge"), ["cell", "part"])
            .repartition("left", "right")
            .sortWithinPartitions("left", "right")
            .select((F.col("left") == F.col("right")).alias("alone"), "block")
        )
        return materialize(
            map_partitions(colocated, process_partition, schema), "vector-links"
        )

    with eager_shuffle_cleanup(blocks.sparkSession):
        return union_by_name(*map(process_pair_batch, pair_batches))


def _iter_block_matches(
    left: _Block, right: _Block, threshold: float
) -> Iterator[tuple]:
    for a, b in find_similar_pairs(left.tree, right.tree, threshold):
        yield (a[a < b], b[a < b]) if left is right else (a, b)


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of each ``a``, ``b`` pair in place, keeping ``roots`` fully path-compressed."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
