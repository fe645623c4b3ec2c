"""Language-agnostic statistics that describe the structure of a text."""

from __future__ import annotations

import string

import numpy as np

from statmirror.llm.arrays import run_bounds, run_start_mask
from statmirror.llm.texts import Texts

# Bytes are counted by class. Unlisted bytes, such as lowercase or non-ASCII, count as letters.
BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "line_feeds": "\n",
    "spaces": " \t\v\f\r",
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@\\^_`{|}~",
    "brackets_and_dashes": "\"'()-/[]",
}

STATISTICS = [
    "letters",
    *BYTE_CLASSES,
    "log_words",
    "log_word_size",
    "log_word_size_spread",
    "short_words",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_trigrams",
    "repeated_lines",
]

SHORT_WORD_BYTES = 3

_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(BYTE_CLASSES.values(), 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)
_LINE_BYTES = bytes(byte != ord("\n") for byte in range(256))


def text_statistics(texts: Texts) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text. All but the log features are fractions in [0, 1]."""
    class_ids = texts.translate(_BYTE_TO_CLASS)
    class_counts = [
        np.bincount(class_ids[start : start + size], minlength=len(BYTE_CLASSES) + 1)
        for start, size in zip(texts.starts, texts.sizes)
    ]
    words = texts.tokens()
    lines = texts.tokens(_LINE_BYTES)
    text_indices = words.owners
    n_words = np.maximum(words.per_text, 1)

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts)) / n_words

    mean_word_size = mean_per_text(words.sizes)
    distinct_counts, top_counts = _distinct_and_top_counts(words.hashes, words.per_text)
    return np.column_stack(
        [
            class_counts / np.maximum(texts.sizes, 1)[:, None],
            np.log1p(words.per_text),
            np.log1p(mean_word_size),
            np.log1p(mean_per_text(np.abs(words.sizes - mean_word_size[text_indices]))),
            mean_per_text(words.sizes <= SHORT_WORD_BYTES),
            distinct_counts / n_words,
            top_counts / n_words,
            mean_per_text(~run_start_mask(words.hashes, text_indices)),
            _duplicate_fraction(*words.shingles(3)),
            _duplicate_fraction(lines.hashes, lines.per_text),
        ]
    )


def _duplicate_fraction(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return (counts - _distinct_and_top_counts(hashes, counts)[0]) / np.maximum(
        counts, 1
    )


def _distinct_and_top_counts(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of distinct hashes and the count of its most frequent hash."""
    keys = np.sort(
        np.repeat(np.arange(len(counts), dtype=np.uint64), counts) << 48 | hashes >> 16
    )
    starts, frequencies = run_bounds(run_start_mask(keys))
    text_indices = (keys[starts] >> 48).astype(np.intp)
    top_counts = np.zeros(len(counts), np.int64)
    np.maximum.at(top_counts, text_indices, frequencies)
    return np.bincount(text_indices, minlength=len(counts)), top_counts
