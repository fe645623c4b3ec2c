"""Pack documents into fixed-capacity training sequences, splitting only oversized documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmirror.llm.frames import (
    doc_id,
    map_partitions,
    row_struct,
    with_exclusive_cumsum,
)
from statmirror.llm.packing_plan import Layout, plan_layouts
from statmirror.llm.texts import iter_text_batches, valid_text
from statmirror.llm.tokens import ID_BYTES, load_encoder, pack_ids
from statmirror.operators.skew import hashable_row, join_lookup
from statmirror.scratch import materialize

MAX_SEQUENCE_LENGTH = 4096

CHUNK_FIELDS = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
SLOT_FIELDS = (
    "length bigint, first_rank bigint, end_rank bigint, first_sequence bigint, repeats bigint, "
    "first_offset bigint"
)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and split into chunks every ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian uint32). A null or empty text yields only ``eos_id``.
    Every row is processed, including duplicates and rows without an id.
    ``tokenizer_file`` must be readable on the executors.
    """
    if capacity < 1:
        raise ValueError("A sequence must have room for a token.")
    packed_eos = pack_ids([eos_id])
    chunk_bytes = capacity * ID_BYTES

    def split_document(document_id: int | None, ids: bytes) -> Iterator[tuple]:
        for chunk_index, start in enumerate(range(0, len(ids), chunk_bytes)):
            chunk = ids[start : start + chunk_bytes]
            yield document_id, chunk_index, chunk_index * capacity, len(
                chunk
            ) // ID_BYTES, chunk

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator]:
        encode = load_encoder(tokenizer_file)
        for batch in batches:
            for rows, texts in iter_text_batches(batch["text"]):
                encoded = zip(batch["doc_id"][rows].to_pylist(), encode(texts))
                yield zip(
                    *(
                        row
                        for key, ids in encoded
                        for row in split_document(key, ids + packed_eos)
                    )
                )

    return map_partitions(
        docs.select(doc_id(), valid_text().alias("text")), tokenize, CHUNK_FIELDS
    )


def pack_chunks(chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset``. ``length`` must be 1 to ``capacity``.

    Packing is planned globally from the length histogram, using exact fits first and then best fit.
    The plan has one numbered slot per chunk, so a chunk's rank among chunks of the same length
    determines its slot. Offsets are contiguous from 0, duplicate rows get distinct slots, and the
    result is deterministic. These two columns are overwritten if present; all others are preserved.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"), "pieces")
    is_valid_length = F.col("length").between(1, capacity)
    counts = dict(
        chunks.groupBy(F.when(is_valid_length, F.col("length"))).count().collect()
    )
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}.")
    slots = chunks.sparkSession.createDataFrame(
        _build_slot_table(plan_layouts(counts, capacity)), SLOT_FIELDS
    )

    key_cols = ["length", "draw", "tie"]
    hashes = (
        F.xxhash64(F.lit(name), hashable_row(chunks)).alias(name)
        for name in key_cols[1:]
    )
    rows = chunks.select(row_struct(), F.col("length").cast("bigint"), *hashes)
    # Rank on hashes so that full rows are shuffled only once. Duplicate rows are aggregated to a
    # count so that they cannot skew a single task.
    ranked = with_exclusive_cumsum(
        rows.groupBy(key_cols).count(), "rank", F.col("count"), *key_cols
    )
    ranked = rows.dropDuplicates(key_cols).join(ranked, key_cols)
    ranks = F.sequence("rank", F.col("rank") + F.col("count") - 1)
    slot_index = F.col("rank") - F.col("first_rank")
    return (
        join_lookup(ranked.withColumn("rank", F.explode(ranks)), slots, ["length"])
        .filter((slot_index >= 0) & (F.col("rank") < F.col("end_rank")))
        .select(
            "row.*",
            F.expr("first_sequence + (rank - first_rank) div repeats").alias(
                "sequence_id"
            ),
            (
                F.col("first_offset") + slot_index % F.col("repeats") * F.col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _build_slot_table(layouts: list[Layout]) -> pa.Table:
    """Build a table mapping each run of each layout to the range of chunk ranks that fills it."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for layout in layouts:
        offset = 0
        for length, repeats in layout.runs:
            end_rank = next_rank[length] + repeats * layout.sequences
            slots.append(
                (length, next_rank[length], end_rank, sequence_id, repeats, offset)
            )
            next_rank[length] = end_rank
            offset += length * repeats
        sequence_id += layout.sequences
    names = [field.split()[0] for field in SLOT_FIELDS.split(",")]
    return pa.table(list(np.array(slots, np.int64).reshape(-1, len(names)).T), names)
