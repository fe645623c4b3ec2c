"""Distributed suffix sort that finds suffixes also present in an earlier document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmirror.llm.arrays import (
    sizes_to_offsets,
    reduce_over_runs,
    concat_ranges,
    run_bounds,
    run_start_mask,
)
from statmirror.llm.frames import map_partitions
from statmirror.llm.texts import Texts
from statmirror.operators.skew import join_lookup
from statmirror.scratch import materialize

SPAN_COLUMNS = ["doc_id", "variant", "start", "end"]
SORT_RESULT_FIELDS = "doc_id bigint, variant int, start int, end int, border binary"


def find_repeated_suffixes(sort_rows: DataFrame, n_buckets: int) -> DataFrame:
    """Return the spans of suffixes that also occur in a row with a smaller ``doc_id``.

    Each row represents all suffixes of its ``bytes`` of length at least ``depth``, compared on their
    first ``depth`` bytes. Rows are range-partitioned into ``n_buckets`` using sampled boundaries:

    - A single suffix is keyed by its bytes and then its ``doc_id``, which avoids skew even when a
      third of all documents share it.
    - A row with multiple suffixes is keyed by its ``anchor``, which all equal suffixes share.

    Each bucket is sorted independently to group equal suffixes. Only its first and last single
    suffixes can also occur in another bucket, so only those are compared across boundaries.
    """
    is_single = F.isnull("anchor")
    partition_keys = F.coalesce("anchor", "bytes"), F.when(is_single, F.col("doc_id"))
    partitioned = sort_rows.repartitionByRange(n_buckets, *partition_keys)
    partitioned = partitioned.select(
        *SPAN_COLUMNS[:-1], "bytes", "depth", is_single.alias("is_single")
    )
    results = materialize(
        map_partitions(partitioned, _sort_bucket, SORT_RESULT_FIELDS), "suffix-matches"
    )
    boundary_rows = results.filter(F.col("border").isNotNull())
    first_docs = boundary_rows.groupBy("border").agg(F.min("doc_id").alias("first_doc"))
    boundary_matches = join_lookup(boundary_rows, first_docs, ["border"]).filter(
        "doc_id > first_doc"
    )
    return (
        results.filter(F.col("border").isNull())
        .select(SPAN_COLUMNS)
        .union(boundary_matches.select(SPAN_COLUMNS))
    )


def multikey_quicksort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row sort order of ``keys`` and a mask marking where each run of equal rows starts.

    Each range is partitioned three ways around a pivot symbol at its current depth, and only the
    equal partition advances to the next symbol (Bentley and Sedgewick, 1997). All unsorted ranges
    are partitioned in the same pass.
    """
    n_rows, width = keys.shape
    order = np.arange(n_rows)
    is_run_start = np.zeros(n_rows, bool)
    starts, sizes, depths = np.array([0]), np.array([n_rows]), np.array([0])
    rng = np.random.default_rng(0)
    while sizes.any():
        rows = order[concat_ranges(starts, sizes)]
        symbols = keys.take(rows * width + np.repeat(depths, sizes))
        a, b, c = (
            symbols[sizes_to_offsets(sizes)[:-1] + rng.integers(sizes)]
            for _ in range(3)
        )
        pivots = np.repeat(np.clip(c, np.minimum(a, b), np.maximum(a, b)), sizes)

        subranges = []
        for compare, depth_step in ((np.less, 0), (np.equal, 1), (np.greater, 0)):
            mask = compare(symbols, pivots)
            counts = np.add.reduceat(mask, sizes_to_offsets(sizes)[:-1], dtype=np.int64)
            order[concat_ranges(starts, counts)] = rows.compress(mask)
            is_run_start[starts[counts > 0]] = True
            needs_sort = (counts > 1) & (depths + depth_step < width)
            subranges.append(
                (
                    starts[needs_sort],
                    counts[needs_sort],
                    depths[needs_sort] + depth_step,
                )
            )
            starts = starts + counts
        starts, sizes, depths = map(np.concatenate, zip(*subranges))
    return order, is_run_start


def _sort_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the bucket's repeated spans, then the first occurrences of its boundary suffixes.

    Boundary rows hold their suffix in ``border`` for comparison across buckets.
    """
    if not (buffered := list(batches)):
        return
    bucket = pa.concat_batches(buffered)
    texts = Texts(bucket["bytes"])
    depths = bucket["depth"].to_numpy()
    counts = texts.sizes - depths + 1
    rows = np.repeat(np.arange(len(texts)), counts)
    offsets = concat_ranges(0, counts)
    order, is_run_start = multikey_quicksort(
        texts.sort_keys(texts.starts[rows] + offsets, depths[rows])
    )
    doc_ids = bucket["doc_id"].to_numpy()[rows[order]]
    is_repeat = np.empty(len(rows), bool)
    group_ids = np.empty(len(rows), np.int64)
    is_repeat[order] = doc_ids > reduce_over_runs(np.minimum, doc_ids, is_run_start)
    group_ids[order] = np.cumsum(is_run_start)

    def build_spans(run_starts: np.ndarray, run_lengths: np.ndarray | int) -> list:
        starts = bucket["start"].to_numpy()[rows[run_starts]] + offsets[run_starts]
        ends = starts + depths[rows[run_starts]] + run_lengths - 1
        return [
            *bucket.select(SPAN_COLUMNS[:2]).take(rows[run_starts]).columns,
            starts,
            ends,
        ]

    run_starts, run_lengths = run_bounds(run_start_mask(rows, is_repeat))
    repeated = is_repeat[run_starts]
    yield *build_spans(run_starts[repeated], run_lengths[repeated]), pa.nulls(
        repeated.sum(), pa.binary()
    )

    is_single = bucket["is_single"].to_numpy(zero_copy_only=False)[rows]
    if is_single.any():
        is_boundary = np.isin(
            group_ids, [group_ids[is_single].min(), group_ids[is_single].max()]
        )
        boundary_indices = np.flatnonzero(is_boundary & is_single & ~is_repeat)
        yield *build_spans(boundary_indices, 1), bucket["bytes"].take(
            rows[boundary_indices]
        )
