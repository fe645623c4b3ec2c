from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from statmirror.llm import queries, tokens
from statmirror.llm.inputs import VOCABULARY
from statmirror.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from statmirror.llm.packing_plan import best_fit_decreasing, plan_layouts
from statmirror.llm.texts import Texts
from statmirror.llm.tokens import load_encoder, pack_ids, resolve_vocabulary_path
from tests.llm.support import documents, load, make_edge_case_rows
from tests.support import assert_rows


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(resolve_vocabulary_path(VOCABULARY))


def tokenize_into_chunks(tokenizer, rows, capacity):
    for doc_id, text in rows:
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), pack_ids(chunk)


def count_sequences(packed_df, capacity):
    """Assert that each sequence is contiguous and within capacity, then return the count."""
    sequence_lengths = defaultdict(int)
    placements = packed_df.select("sequence_id", "offset", "length").collect()
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_pack_sequences_includes_all_chunks_with_near_minimal_padding(
    spark, sample_tables, tokenizer
):
    packed_df = queries.pack_sequences(spark, sample_tables)
    chunks = list(
        tokenize_into_chunks(
            tokenizer, load(sample_tables, "documents", "doc_id", "text"), 4096
        )
    )
    assert packed_df.columns[5:] == ["sequence_id", "offset"]
    assert_rows(
        packed_df.select(packed_df.columns[:5]),
        [(*c[:4], zlib.crc32(c[4])) for c in chunks],
    )
    assert (
        count_sequences(packed_df, 4096)
        <= math.ceil(sum(c[3] for c in chunks) / 4096) + 1
    )


def test_edge_case_rows_round_trip_through_sequences(spark, tokenizer):
    rows = [
        *make_edge_case_rows(),
        (1, "a " * 63),
        (2, "a " * 64),
        *[(3, "the same <|endoftext|>")] * 200,
    ]
    chunks_df = tokenize_and_chunk(
        documents(spark, rows), resolve_vocabulary_path(VOCABULARY), 1, 64
    )
    packed_df = pack_chunks(chunks_df, 64)
    expected = list(tokenize_into_chunks(tokenizer, rows, 64))
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)
    sequences = assemble_sequences(packed_df).collect()
    assert len(sequences) == count_sequences(packed_df, 64)
    actual = Counter(
        (doc_id, token_bytes[4 * start : 4 * end])
        for _, token_bytes, doc_ids, starts in sequences
        for doc_id, start, end in zip(doc_ids, starts, [*starts[1:], 64])
    )
    assert actual == Counter((chunk[0], chunk[4]) for chunk in expected)


def test_packing_is_independent_of_partitioning_and_extra_column_names(spark):
    chunks_df = spark.range(500).selectExpr(
        "id AS rank", "1 + id * id % 97 AS length", "0 AS offset"
    )
    chunks_df = chunks_df.selectExpr("*", "map('a', rank) AS draw")
    assert_rows(
        pack_chunks(chunks_df.coalesce(1), 100), pack_chunks(chunks_df, 100).collect()
    )


def test_handles_empty_input_and_rejects_oversized_chunks(spark):
    assert pack_chunks(
        tokenize_and_chunk(documents(spark, []), resolve_vocabulary_path(VOCABULARY), 1)
    ).isEmpty()
    with pytest.raises(ValueError, match="2 pieces"):
        pack_chunks(spark.range(12).toDF("length"), 10)


def test_exact_complement_matching_outperforms_best_fit_decreasing():
    length_counts = {51: 60, 27: 60, 26: 60, 23: 120}
    assert (
        sum(layout.sequences for layout in best_fit_decreasing(length_counts, 100))
        == 110
    )
    assert sum(layout.sequences for layout in plan_layouts(length_counts, 100)) == 90


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 4) | st.integers(1, 10**12)))
def test_plan_assigns_each_chunk_exactly_once(length_counts):
    assigned_counts = Counter()
    for gap, runs, sequences in plan_layouts(length_counts, 60):
        assert sequences > 0 and 0 <= gap == 60 - sum(
            length * repeats for length, repeats in runs
        )
        assigned_counts.update(
            {length: repeats * sequences for length, repeats in runs}
        )
    assert assigned_counts == length_counts


@settings(deadline=None, max_examples=400)
@given(st.text() | st.text("aBßÿÉİΣé's.,!&9 \n\t\x1c\x85  "))
@example(text="\u2000")
def test_cached_encoder_matches_tokenizer(tokenizer, text):
    (token_bytes,) = load_encoder(resolve_vocabulary_path(VOCABULARY))(
        Texts(pa.array([text]))
    )
    assert token_bytes == pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)


def test_word_cache_handles_hash_collisions_and_shared_prefixes(tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "SLOT_BITS", 3)
    monkeypatch.setattr(tokens, "BLOCK_WORDS", 5)
    encode = load_encoder.__wrapped__(resolve_vocabulary_path(VOCABULARY))
    stems = [
        stem[:size]
        for stem in ("international" * 2, "0123456789" * 2)
        for size in range(20)
    ]
    words = [stem + suffix for stem in stems for suffix in ("", "\0", "s", "d")]
    texts = [None, " ".join(words), "", *(f"{word} " * 7 for word in words), " "]
    expected = (
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    )
    assert encode(Texts(pa.array(texts))) == list(map(pack_ids, expected))


def test_whitespace_preserving_tokenizer_skips_word_splitting():
    path = resolve_vocabulary_path("byte_bpe_50k.json")
    text = "Two  spaces,\nand Case."
    (token_bytes,) = load_encoder(path)(Texts(pa.array([text])))
    assert token_bytes == pack_ids(Tokenizer.from_file(path).encode(text).ids)
