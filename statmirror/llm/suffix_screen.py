"""Prefilter that selects candidate suffixes for sorting, with no false negatives.

Each string of ``min_bytes`` has an anchor (a minimizer): the minimum hash of its substrings of
``anchor_bytes``. Equal strings have equal anchors. Adjacent positions usually share an anchor and
form a segment, so one small record per segment is enough to distinguish three cases:

- The anchor occurs in no other document. The segment's suffixes cannot match and are not sorted.
- Other documents contain an identical segment. Only its first suffix is sorted, compared over the
  full segment length, and it represents all the others.
- The anchor also occurs in different segments, which may match partially. Every suffix of the
  segment is sorted, for the first document that contains it. The suffixes are shuffled as one row,
  unless the anchor is a hot key and they must be distributed across partitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from statmirror.llm.arrays import (
    SPLITMIX64_CONSTANTS,
    reduce_over_runs,
    concat_ranges,
    run_bounds,
    run_start_mask,
    mix64,
)
from statmirror.llm.frames import map_partitions
from statmirror.llm.texts import Texts, iter_text_batches

# A record with zero suffixes is a placeholder indicating that its anchor is hot in another batch.
SEGMENT = np.dtype(
    [
        ("anchor", "<u8"),
        ("digest", "<u8"),
        ("doc_id", "<i8"),
        ("variant", "<i4"),
        ("start", "<i4"),
        ("suffixes", "u1"),
        ("anchor_at", "u1"),
        ("verdict", "u1"),
    ]
)
SORT_WHOLE, SORT_TOGETHER, SORT_SPREAD = 1, 2, 4
CANDIDATE_FIELDS = (
    "doc_id bigint, variant int, start int, suffixes int, anchor_at int, verdict int"
)

# Counts and offsets within a segment must fit in one byte.
MAX_SEGMENT_SUFFIXES = 255

HASH_BATCH_BYTES = 128 * 1024
SHUFFLE_BATCH_BYTES = 4 * 1024 * 1024
SEGMENTS_PER_TASK = 500_000

# An anchor found in more than this many documents of one batch is hot and is resolved locally.
HOT_ANCHOR_DOCUMENTS = 8

# An anchor with more than this many segments in total is also hot.
HOT_ANCHOR_SEGMENTS = 1_000


def select_candidate_suffixes(
    texts: DataFrame, n_bytes: int, min_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Return the segments to sort, with one row per segment and sort strategy (``verdict``).

    Each segment covers ``suffixes`` consecutive positions from ``start``. ``texts`` has the columns
    ``doc_id``, ``variant`` and ``text``, and totals about ``n_bytes``. To limit skew, even a passage
    found in a third of all documents sends only one placeholder per batch to its anchor's partition.
    """
    estimated_segments = 2 * n_bytes / (min_bytes - anchor_bytes + 2)
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, math.ceil(estimated_segments / SEGMENTS_PER_TASK))

    def map_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for rows, chunk in iter_text_batches(batch["text"], SHUFFLE_BATCH_BYTES):
                segments = np.concatenate(
                    list(_iter_segments(chunk, batch[rows], min_bytes, anchor_bytes))
                )
                yield _serialize_partitions(
                    np.concatenate(_resolve_hot_anchors(segments)), n_partitions
                )

    def reduce_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        pending = [np.zeros(0, SEGMENT)]
        n_newly_buffered = 0
        for batch in batches:
            segments = np.concatenate(
                [_deserialize_partition(payload) for payload in batch["parcel"]]
            )
            yield from _iter_candidates(segments)
            pending.append(segments.compress(segments["verdict"] == 0))
            n_newly_buffered += len(pending[-1])
            if n_newly_buffered > 2 * SEGMENTS_PER_TASK:
                resolved, unresolved = _resolve_hot_anchors(np.concatenate(pending))
                pending, n_newly_buffered = [unresolved], 0
                yield from _iter_candidates(resolved)
        yield from _iter_candidates(_judge(np.concatenate(pending)))

    payloads = map_partitions(texts, map_segments, "task int, parcel binary")
    return map_partitions(
        payloads.repartitionById(n_partitions, "task"),
        reduce_segments,
        CANDIDATE_FIELDS,
    )


def _iter_segments(
    texts: Texts, batch: pa.RecordBatch, min_bytes: int, anchor_bytes: int
) -> Iterator[np.ndarray]:
    window_size = min_bytes - anchor_bytes + 1
    ends = texts.starts + np.maximum(texts.sizes - min_bytes + 1, 0)
    boundaries = np.concatenate([texts.starts, ends])
    for offset in range(0, ends[-1], HASH_BATCH_BYTES):
        count = min(HASH_BATCH_BYTES, ends[-1] - offset)
        octets = texts.octets[offset : offset + count + min_bytes - 8]
        anchors, anchor_positions = _compute_anchors(octets, anchor_bytes, window_size)
        is_run_start = run_start_mask(anchors)
        is_run_start[
            boundaries[(boundaries >= offset) & (boundaries < offset + count)] - offset
        ] = True
        starts, sizes = run_bounds(is_run_start)

        # Periodic text can repeat one anchor indefinitely, so split runs at the window size.
        n_splits = (sizes + window_size - 1) // window_size
        split_offsets = window_size * concat_ranges(0, n_splits)
        starts = offset + np.repeat(starts, n_splits) + split_offsets
        sizes = np.minimum(np.repeat(sizes, n_splits) - split_offsets, window_size)
        text_indices = np.searchsorted(texts.starts, starts, "right") - 1
        in_bounds = starts < ends[text_indices]
        starts = starts[in_bounds]
        sizes = sizes[in_bounds]
        text_indices = text_indices[in_bounds]

        segments = np.zeros(len(starts), SEGMENT)
        segments["anchor"] = mix64(anchors[starts - offset])
        segments["anchor_at"] = anchor_positions[starts - offset] - (
            starts - offset
        ).astype(np.uint8)
        segments["digest"] = texts.hash_spans(starts, sizes + min_bytes - 1)
        segments["start"], segments["suffixes"] = (
            starts - texts.starts[text_indices],
            sizes,
        )
        for name in ("doc_id", "variant"):
            segments[name] = batch[name].to_numpy()[text_indices]
        yield segments


def _compute_anchors(
    octets: np.ndarray, anchor_bytes: int, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum substring hash in each sliding window, and its position modulo 256."""
    octets = mix64(octets.copy())
    count = len(octets) - anchor_bytes + 8
    hashes = octets[-count:] * SPLITMIX64_CONSTANTS[0]
    for offset in range(0, anchor_bytes - 8, 8):
        hashes += octets[offset : offset + count]
        hashes *= SPLITMIX64_CONSTANTS[1]
    hashes.view(np.uint8)[::8] = np.arange(count).astype(np.uint8)
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width = width + step
    return hashes >> 8, hashes.view(np.uint8)[::8]


def _resolve_hot_anchors(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the resolved hot-anchor segments, and the rest plus one placeholder per hot anchor."""
    frequent = _filter_by_anchor(
        segments, _find_frequent_anchors(segments["anchor"], HOT_ANCHOR_DOCUMENTS)
    )
    frequent = frequent.take(np.lexsort((frequent["doc_id"], frequent["anchor"])))
    is_counted = run_start_mask(frequent["anchor"], frequent["doc_id"]) | (
        frequent["suffixes"] == 0
    )
    hot_anchors = _find_frequent_anchors(
        frequent["anchor"][is_counted], HOT_ANCHOR_DOCUMENTS
    )

    placeholders = np.zeros(len(hot_anchors), SEGMENT)
    placeholders["anchor"] = hot_anchors
    resolved = _judge(
        np.concatenate([_filter_by_anchor(frequent, hot_anchors), placeholders])
    )
    # Resolved segments no longer need their anchor. Rekey them to spread them across partitions.
    resolved["anchor"] = mix64(
        resolved["digest"] + resolved["doc_id"].astype(np.uint64)
    )
    return resolved, np.concatenate(
        [_filter_by_anchor(segments, hot_anchors, False), placeholders]
    )


def _judge(segments: np.ndarray) -> np.ndarray:
    """Return the segments that need sorting, with their sort strategy flags in ``verdict``."""
    shared = _filter_by_anchor(segments, _find_frequent_anchors(segments["anchor"], 1))
    shared = shared.take(np.lexsort((shared["digest"], shared["anchor"])))
    anchor_runs = run_start_mask(shared["anchor"])
    digest_runs = run_start_mask(shared["anchor"], shared["digest"])

    def varies_within(field: str, is_run_start: np.ndarray) -> np.ndarray:
        return reduce_over_runs(
            np.logical_or, run_start_mask(shared[field]) & ~is_run_start, is_run_start
        )

    weights = np.where(shared["suffixes"] == 0, HOT_ANCHOR_SEGMENTS, 1)
    is_hot = reduce_over_runs(np.add, weights, anchor_runs) > HOT_ANCHOR_SEGMENTS
    may_overlap = varies_within("digest", anchor_runs) & varies_within(
        "doc_id", anchor_runs
    )
    is_first_doc = shared["doc_id"] == reduce_over_runs(
        np.minimum, shared["doc_id"], digest_runs
    )
    suffix_strategy = (
        np.where(is_hot, SORT_SPREAD, SORT_TOGETHER * may_overlap) * is_first_doc
    )
    shared["verdict"] = (
        SORT_WHOLE * varies_within("doc_id", digest_runs) + suffix_strategy
    )
    return shared.compress((shared["verdict"] > 0) & (shared["suffixes"] > 0))


def _iter_candidates(segments: np.ndarray) -> Iterator[tuple]:
    for strategy in (SORT_WHOLE, SORT_TOGETHER, SORT_SPREAD):
        candidates = segments.compress(segments["verdict"] & strategy)
        candidates["verdict"] = strategy
        yield tuple(candidates[name] for name in SEGMENT.names[2:])


def _find_frequent_anchors(anchors: np.ndarray, threshold: int) -> np.ndarray:
    ordered = np.sort(anchors)
    repeated = ordered[threshold:][ordered[threshold:] == ordered[:-threshold]]
    return repeated[run_start_mask(repeated)]


def _filter_by_anchor(
    segments: np.ndarray, anchors: np.ndarray, include: bool = True
) -> np.ndarray:
    is_match = pc.is_in(pa.array(segments["anchor"]), pa.array(anchors))
    return segments.compress(is_match.to_numpy(zero_copy_only=False) == include)


def _serialize_partitions(
    segments: np.ndarray, n_partitions: int
) -> tuple[np.ndarray, list[bytes]]:
    """Serialize one payload per target partition, in a columnar layout that compresses well."""
    partition_ids = ((segments["anchor"] >> 32) * n_partitions >> 32).astype(np.int32)
    # The low 32 bits identify an anchor within a partition. Collisions only add a few suffixes to sort.
    segments["anchor"] &= 0xFFFFFFFF
    order = np.argsort(partition_ids, kind="stable")
    byte_matrix = (
        segments.take(order).view(np.uint8).reshape(len(order), SEGMENT.itemsize)
    )
    starts, sizes = run_bounds(run_start_mask(partition_ids[order]))
    payloads = [
        byte_matrix[start : start + size].T.tobytes()
        for start, size in zip(starts, sizes)
    ]
    return partition_ids[order[starts]], payloads


def _deserialize_partition(payload: pa.BinaryScalar) -> np.ndarray:
    byte_matrix = np.frombuffer(payload.as_buffer(), np.uint8).reshape(
        SEGMENT.itemsize, -1
    )
    return byte_matrix.T.copy().view(SEGMENT).ravel()
