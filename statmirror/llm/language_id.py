"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword, and each bit of the code has a linear classifier on character
n-grams. A text is assigned the language whose codeword is nearest to the predicted bits, so the
prediction tolerates errors in a few classifiers.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmirror.llm.frames import doc_id, prepare_python_tasks
from statmirror.llm.labels import sample_examples
from statmirror.llm.texts import Texts, per_text, valid_text
from statmirror.scratch import materialize_measured

UNDETERMINED = "und"

LONGEST_NGRAM = 4
FEATURE_BITS = 14
HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Each example is augmented with excerpts of these word counts to improve accuracy on short texts.
EXCERPT_WORDS = (2, 8)
SHARD_EXAMPLES = 400
RIDGE = 0.1

# A prediction is ambiguous if the top two probabilities differ by less than this.
MIN_MARGIN = 0.5

_SHARD_FIELDS = (
    "shard int, weights array<float>, truth array<int>, margins array<float>"
)
_LETTERS_ONLY = bytes(
    byte if byte >= 128 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted ECOC language classifier.

    ``code`` and ``trust`` have one row per language; ``weights`` has one per n-gram hash bucket.
    """

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray
    sharpness: float = 1.0

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        """Convert margins to probabilities by loss-weighted decoding (Escalera et al., 2010).

        A codeword's loss is the exponential loss of its bits, each weighted by that classifier's
        accuracy on the language. A lower loss gives a higher probability.
        """
        margins = np.clip(margins, -1, 1).astype(np.float64)
        losses = np.exp(-margins) @ (self.trust * (self.code > 0)).T
        losses += np.exp(margins) @ (self.trust * (self.code < 0)).T
        odds = np.exp(-self.sharpness * (losses - losses.min(axis=1, keepdims=True)))
        return odds / odds.sum(axis=1, keepdims=True)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, its probability ``score`` and ``ambiguous`` per row.

        Predictions use the full text and no other columns. A text that is null or has no letters
        is ``und`` with score 0 and is flagged ambiguous. Ties go to the language that sorts first.
        """

        def predict_batch(texts: Texts) -> tuple:
            margins = np.array(
                [ngram_features(text) @ self.weights for text in texts.values]
            )
            probabilities = self.probabilities(margins)
            second_score, top_score = np.sort(np.pad(probabilities, ((0, 0), (1, 0))))[
                :, -2:
            ].T
            has_letter = pc.match_substring_regex(texts.column, r"\pL").fill_null(False)
            labels = np.array(self.languages, object)[probabilities.argmax(axis=1)]
            labels[~has_letter.to_numpy(zero_copy_only=False)] = UNDETERMINED
            top_score = top_score * (labels != UNDETERMINED)
            return labels, top_score, top_score - second_score < MIN_MARGIN

        prediction = per_text(
            valid_text(),
            predict_batch,
            "lang_pred string, score double, ambiguous boolean",
        )
        return docs.select(doc_id(), prediction.alias("found")).select(
            "doc_id", "found.*"
        )


def fit_language_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 8000
) -> LanguageModel:
    """Train a language classifier on at most ``max_examples`` labelled documents.

    The sample is balanced across languages and split into shards. Each shard fits all bit
    classifiers by ridge regression, and their weights are averaged. The shards' leave-one-out
    margins are then used to set the per-bit decoding weights and calibrate the probabilities.

    Null or conflicting labels and texts without letters are ignored. A model with no training
    examples predicts ``und``.
    """
    prepare_python_tasks(docs.sparkSession)
    valid_docs = docs.select(doc_id(), valid_text().alias("text")).filter(
        F.col("text").rlike(r"\p{L}")
    )
    examples, n_examples, languages = materialize_measured(
        sample_examples(valid_docs, labels, max_examples, balanced=True),
        "examples",
        F.count("*"),
        F.sort_array(F.collect_set("label")),
    )
    languages = list(languages) or [UNDETERMINED]
    codewords = build_codewords(len(languages))
    if len(languages) == 1:
        return LanguageModel(
            languages, codewords, np.zeros((2**FEATURE_BITS, 0), np.float32), codewords
        )

    def fit(shard: pa.Table) -> pa.Table:
        return _fit_shard(shard.sort_by("doc_id"), languages, codewords)

    n_shards = math.ceil(n_examples / SHARD_EXAMPLES)
    fitted = (
        examples.withColumn("shard", F.pmod(F.hash("doc_id"), F.lit(n_shards)))
        .repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(fit, _SHARD_FIELDS)
        .toArrow()
        .sort_by("shard")
    )
    weights, y_true, margins = (
        pc.list_flatten(fitted[name]).to_numpy()
        for name in ("weights", "truth", "margins")
    )
    margins = margins.reshape(len(y_true), -1)
    correct_counts = np.ones(codewords.shape)
    np.add.at(correct_counts, y_true, margins * codewords[y_true] > 0)
    model = LanguageModel(
        languages,
        codewords,
        weights.reshape(len(fitted), 2**FEATURE_BITS, -1).mean(axis=0),
        correct_counts / correct_counts.sum(axis=1, keepdims=True),
    )

    def log_likelihood(candidate: LanguageModel) -> float:
        return np.log(
            candidate.probabilities(margins)[np.arange(len(y_true)), y_true]
        ).sum()

    return max(
        (replace(model, sharpness=s) for s in np.geomspace(1, 32, 16)),
        key=log_likelihood,
    )


def build_codewords(n_languages: int) -> np.ndarray:
    """Build the code matrix, with one row of -1 and 1 per language.

    Up to five languages use an exhaustive code with one bit per binary split. Larger sets use the
    columns of a Hadamard matrix. Up to 64 languages, any two codewords differ in at least half of
    their bits; beyond that, a fixed subset of 63 columns still keeps every codeword unique.
    """
    language_ids = np.arange(n_languages)[:, None]
    if n_languages <= 5:
        return 1.0 - 2 * (np.arange(1, 2 ** (n_languages - 1)) >> language_ids & 1)
    masks = np.random.default_rng(0).permutation(
        np.arange(1, 2 ** (n_languages - 1).bit_length())
    )
    masks = masks[np.argsort(np.bitwise_count(masks) > 1, kind="stable")][:63]
    return 1.0 - 2.0 * (np.bitwise_count(language_ids & masks) & 1)


def ngram_features(text: bytes) -> np.ndarray:
    """Return the square roots of the relative frequencies of hashed n-grams (unit L2 norm)."""
    normalized = f" {text.translate(_LETTERS_ONLY).decode().lower()} "
    code_points = np.frombuffer(normalized.encode("utf-32-le"), np.uint32)
    # Collapse consecutive spaces, including those that replaced digits and punctuation.
    is_letter = code_points != ord(" ")
    code_points = code_points.compress(
        np.concatenate(([True], is_letter[1:] | is_letter[:-1]))
    )
    hashes = [code_points * HASH_MULTIPLIER]
    for size in range(1, LONGEST_NGRAM):
        hashes.append((hashes[-1][:-1] + code_points[size:]) * HASH_MULTIPLIER)
    buckets = np.concatenate(hashes) >> (32 - FEATURE_BITS)
    counts = np.bincount(buckets, minlength=2**FEATURE_BITS).astype(np.float32)
    return np.sqrt(counts * np.float32(1 / len(buckets)))


def _fit_shard(
    shard: pa.Table, languages: list[str], codewords: np.ndarray
) -> pa.Table:
    """Fit ridge regression in dual form, which also gives each example's leave-one-out margins."""
    rng, samples = np.random.default_rng(0), []
    for text in Texts(shard["text"].combine_chunks()).values:
        words = text.translate(_LETTERS_ONLY).split()
        starts = [rng.integers(max(1, len(words) - size + 1)) for size in EXCERPT_WORDS]
        samples += [
            text,
            *(b" ".join(words[i : i + n]) for i, n in zip(starts, EXCERPT_WORDS)),
        ]
    features = np.fromiter(
        map(ngram_features, samples), (np.float32, 2**FEATURE_BITS), len(samples)
    )
    y_true = pc.index_in(shard["label"], pa.array(languages)).to_numpy()
    y_true = np.repeat(y_true, 1 + len(EXCERPT_WORDS))

    gram_inverse = np.linalg.inv(features @ features.T + RIDGE * np.eye(len(samples)))
    dual_coef = gram_inverse @ codewords[y_true]
    margins = codewords[y_true] - dual_coef / np.diag(gram_inverse)[:, None]
    return pa.table(
        {
            "shard": shard["shard"][:1],
            "weights": [(features.T @ dual_coef.astype(np.float32)).ravel()],
            "truth": [y_true],
            "margins": [margins.astype(np.float32).ravel()],
        }
    )
