from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from statmirror.llm import queries
from statmirror.llm.suffix_dedup import remove_repeated_passages
from statmirror.llm.suffix_screen import select_candidate_suffixes
from statmirror.llm.suffix_sort import multikey_quicksort
from statmirror.llm.texts import Texts
from tests.llm.support import documents, load, make_edge_case_rows, generate_text
from tests.support import assert_rows


def brute_force(rows, window_size=50):
    """Yield the expected ``(doc_id, n_bytes, spans, kept)`` by indexing every byte window."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for offset in range(len(text) - window_size + 1):
            first_doc_by_window.setdefault(text[offset : offset + window_size], doc_id)
    for doc_id, text in texts:
        keep_mask = bytearray(b"\1" * len(text))
        for offset in range(len(text) - window_size + 1 if doc_id is not None else 0):
            if first_doc_by_window[text[offset : offset + window_size]] < doc_id:
                keep_mask[offset : offset + window_size] = bytes(window_size)
        spans = [run.span() for run in re.finditer(b"\0+", keep_mask)]
        yield doc_id, len(text), spans, bytes(itertools.compress(text, keep_mask))


def assert_matches_brute_force(spark, rows, window_size=50, **kwargs):
    actual = remove_repeated_passages(
        documents(spark, rows), window_size, **kwargs
    ).collect()
    actual = [
        (doc_id, n, list(map(tuple, spans)), bytes(kept))
        for doc_id, n, spans, kept in actual
    ]
    assert sorted(actual, key=repr) == sorted(brute_force(rows, window_size), key=repr)


def test_query_matches_brute_force(spark, sample_tables):
    expected = [
        (doc_id, n, n - len(kept), len(spans), hashlib.sha256(kept).hexdigest())
        for doc_id, n, spans, kept in brute_force(
            load(sample_tables, "documents", "doc_id", "text")
        )
    ]
    assert_rows(queries.remove_repeated_passages(spark, sample_tables), expected)


def test_handles_edge_cases_and_match_length_boundaries(spark):
    line = "".join(map(str, range(100, 140)))
    rows = [
        (1, line),
        (2, f"<{line[:49]}>"),
        (3, f"[{line[:50]}]"),
        (4, line[:50] + line[70:]),
        (5, line[:25]),
        (6, line[25:55]),
        (7, generate_text(7, 20) * 3),
        (8, "x" * 49),
        (9, "x" * 49),
        (9500, "ab" + "x" * 70),
        (9501, generate_text(9006, 120_000)[300_000:500_000]),
    ]
    assert_matches_brute_force(spark, rows + make_edge_case_rows())


def test_detects_frequent_passage_across_bucket_boundaries(spark):
    passage = generate_text(0, 60)
    rows = [
        (n, generate_text(n, 5) + passage[n % 7 :] + generate_text(-n - 500, 4))
        for n in range(1, 300)
    ]
    assert_matches_brute_force(spark, rows, bucket_suffixes=900)


@pytest.mark.parametrize(("size", "anchor"), [(16, 8), (14, 14), (21, 13)])
def test_handles_overlapping_matches_in_binary_alphabet(spark, size, anchor):
    rng = random.Random(size)
    rows = [
        (doc_id, "".join(rng.choices("a\0", k=rng.randint(0, 200))))
        for doc_id in range(80)
    ]
    assert_matches_brute_force(
        spark, rows, size, anchor_bytes=anchor, bucket_suffixes=500
    )


def test_handles_long_single_letter_runs_with_sparse_uppercase(spark):
    rng = random.Random(0)
    alphabets = [letter * 30 + letter.upper() for letter in "abcdefghijklmnopqrst"]
    rows = [
        (doc_id, "".join(rng.choices(alphabets[doc_id % 20], k=200)))
        for doc_id in range(140)
    ]
    assert_matches_brute_force(spark, rows, bucket_suffixes=300)


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, [])


def test_unique_text_yields_no_candidate_suffixes(spark):
    docs = documents(
        spark, [(doc_id, generate_text(doc_id, 500)) for doc_id in range(40)]
    )
    texts_df = docs.selectExpr("doc_id", "0 AS variant", "text")
    assert select_candidate_suffixes(texts_df, 100_000, 50, 28).count() == 0


@settings(deadline=None)
@given(
    st.lists(st.text("\0a\xff", max_size=20).map(str.encode), min_size=1, max_size=60)
)
def test_multikey_quicksort_matches_lexicographic_byte_order(values):
    texts = Texts(pa.array(values))
    order, is_group_start = multikey_quicksort(
        texts.sort_keys(texts.starts, texts.sizes)
    )
    assert [values[i] for i in order] == sorted(values)
    assert [values[i] for i in order[np.flatnonzero(is_group_start)]] == sorted(
        set(values)
    )
