"""Encode texts as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import functools
import itertools
import os
import re
import struct
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from statmirror.llm.arrays import SPLITMIX64_CONSTANTS, sizes_to_offsets
from statmirror.llm.texts import SHORT_KEY_BYTES, Texts

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_BYTES = 4

# Each Python worker has a 16 MB cache. A slot holds one word of at most SLOT_IDS token ids.
SLOT_BITS = 19
SLOT_IDS = 8

# Number of words per cache lookup, regardless of text length.
BLOCK_WORDS = 16_384

# Matches Latin-1 letters followed by optional punctuation.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!#$%&*,.:;?]*)")

# Probe text that detects tokenizers that preserve whitespace or case, or split words differently.
_PROBE = " Über  the\tCAFÉ's 12 niños,\r\nsaid McCoy... well-known?! 東京 \n\n"


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def pack_ids(ids: Sequence[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


@functools.lru_cache(maxsize=1)
def load_encoder(path: str) -> Callable[[Texts], list[bytes]]:
    """Return a function that encodes UTF-8 texts as packed ids, without adding special tokens.

    If the tokenizer encodes words independently, a word cache produces the same ids many times
    faster. The encoder is reused across tasks in the same Python worker.
    """
    encoder = _CachedEncoder(Tokenizer.from_file(path))
    probe = Texts(pa.array([_PROBE]))
    return (
        encoder.by_word
        if encoder.by_word(probe) == encoder.by_text(probe)
        else encoder.by_text
    )


class _CachedEncoder:
    """A tokenizer with a direct-mapped word cache, where a new word evicts its slot's entry.

    Entries are keyed by the word's bytes, so a hash collision never returns another word's ids.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        pre_tokenize = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        ).pre_tokenize_str
        self._spelling = [pre_tokenize(chr(code))[0][0] for code in range(256)]
        self._punctuation_ids = functools.lru_cache(maxsize=1024)(self._ids_of)
        self._no_id = max(tokenizer.get_vocab().values()) + 1
        self._keys = np.zeros((2**SLOT_BITS, 2), np.uint64)
        self._ids = np.zeros((2**SLOT_BITS, SLOT_IDS), np.min_scalar_type(self._no_id))

    def by_text(self, texts: Texts) -> list[bytes]:
        return [pack_ids(self._ids_of(text.decode())) for text in texts.values]

    def by_word(self, texts: Texts) -> list[bytes]:
        starts, sizes, word_counts = texts.runs()
        split_points = range(BLOCK_WORDS, len(starts), BLOCK_WORDS)
        blocks = zip(np.split(starts, split_points), np.split(sizes, split_points))
        ids, counts = map(
            np.concatenate, zip(*(self._look_up(texts, *block) for block in blocks))
        )
        bounds = sizes_to_offsets(counts)[sizes_to_offsets(word_counts)]
        return [ids[start:end].tobytes() for start, end in itertools.pairwise(bounds)]

    def _look_up(
        self, texts: Texts, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per word, caching misses that fit."""
        keys = texts.short_keys(starts, sizes)
        slots = (keys @ SPLITMIX64_CONSTANTS[:2] >> 64 - SLOT_BITS).view(np.int64)
        key_diffs = self._keys.take(slots, axis=0) ^ keys
        is_miss = (key_diffs[:, 0] | key_diffs[:, 1]) != 0
        cached_ids = self._ids.take(slots[~is_miss], axis=0)
        is_valid_id = cached_ids != self._no_id

        new_words = texts.spans(starts[is_miss], sizes[is_miss])
        encoded = list(map(functools.cache(self._ids_of_word), new_words))
        new_ids = np.fromiter(itertools.chain.from_iterable(encoded), np.uint32)
        counts = np.empty(len(starts), np.int64)
        counts[~is_miss], counts[is_miss] = is_valid_id.sum(axis=1), list(
            map(len, encoded)
        )
        ids = np.empty(counts.sum(), "<u4")
        is_from_miss = np.repeat(is_miss, counts)
        ids[~is_from_miss], ids[is_from_miss] = cached_ids[is_valid_id], new_ids

        cacheable = np.flatnonzero(
            is_miss & (sizes <= SHORT_KEY_BYTES) & (counts <= SLOT_IDS)
        )
        target_slots, first_indices = np.unique(slots[cacheable], return_index=True)
        word_indices = cacheable[first_indices]
        offsets = np.arange(SLOT_IDS)
        entries = np.pad(ids, (0, SLOT_IDS)).take(
            sizes_to_offsets(counts)[word_indices, None] + offsets
        )
        self._keys[target_slots] = keys[word_indices]
        self._ids[target_slots] = np.where(
            offsets < counts[word_indices, None], entries, self._no_id
        )
        return ids, counts

    def _ids_of_word(self, word: bytes) -> list[int]:
        match = _PLAIN_WORD.fullmatch(word.decode())
        if not match:
            return self._ids_of(word.decode())
        tokens = self._merge(match[1].lower().translate(self._spelling))
        return [token.id for token in tokens] + self._punctuation_ids(match[2])

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids
