"""Toxicity scoring with k-nearest neighbours; the neighbours also serve as evidence for a score.

With a full vocabulary, a text's nearest neighbours are texts on the same topic, and the few toxic
words barely affect cosine similarity. The TF-IDF features are therefore limited to terms that are
significantly more common in examples labelled toxic. The search over those features is exact.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmirror.llm.arrays import sizes_to_offsets, run_start_mask, to_lists
from statmirror.llm.block_max import BlockMaxIndex
from statmirror.llm.calibration import Calibration, fit_calibration
from statmirror.llm.frames import doc_id, map_partitions, sum_matrices
from statmirror.llm.labels import sample_examples
from statmirror.llm.minhash import MinHashConfig, sketch_texts
from statmirror.llm.texts import Texts, Tokens, iter_text_batches, per_text, valid_text
from statmirror.operators.skew import join_lookup
from statmirror.scratch import materialize

NUM_NEIGHBOURS = 30
MAX_EVIDENCE_ITEMS = 5
NUM_FOLDS = 5
NEAR_DUPLICATE_CONFIG = MinHashConfig(bands=16)

# Minimum log-likelihood ratio for selecting a term (a p-value of about 0.001).
MIN_SIGNIFICANCE = 5.0

# Terms are runs of letters and digits. The pattern matches common Unicode punctuation blocks.
_TERM_BYTES = bytes(byte >= 128 or chr(byte).isalnum() for byte in range(256))
_PUNCTUATION = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"

SCORE_FIELDS = (
    "score double, terms array<string>, "
    "neighbours array<struct<doc_id: bigint, label: int, cosine: double>>"
)


@dataclass(frozen=True)
class TermCounts:
    """Sparse document-term count matrix in coordinate format, sorted by text and term."""

    texts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    def unit_weights(self, idf: np.ndarray) -> np.ndarray:
        """Return each entry's sublinear TF-IDF weight, L2-normalized per text."""
        weights = (1 + np.log(self.counts)) * idf[self.terms]
        norms = np.sqrt(np.bincount(self.texts, weights**2))[self.texts]
        return weights / np.where(norms > 0, norms, 1)

    def by_text(self, n_texts: int) -> Iterator[slice]:
        offsets = sizes_to_offsets(np.bincount(self.texts, minlength=n_texts))
        return itertools.starmap(slice, itertools.pairwise(offsets))


class KnnClassifier:
    """k-NN classifier over labelled TF-IDF vectors. Terms with an ``idf`` of 0 are excluded."""

    def __init__(self, examples: pa.Table, idf: np.ndarray):
        self.idf = idf
        self.doc_ids = examples["doc_id"].to_numpy()
        self.labels = examples["label"].to_numpy()
        tf = _cells(examples)
        weights = tf.unit_weights(idf)
        mask = weights > 0
        self._index = BlockMaxIndex(
            tf.texts[mask], tf.terms[mask], weights[mask], len(idf)
        )

    def poll(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return a text's uncalibrated score, nearest neighbours and their cosine similarities.

        The score is the toxic fraction of the votes, each weighted by cosine similarity times the
        text's number of terms. Adding ``NUM_NEIGHBOURS`` to the denominator smooths the score, so
        a few distant neighbours or a single chance match cannot dominate it.
        """
        terms = terms[weights > 0]
        weights = weights[weights > 0]
        nearest, cosines = self._index.nearest(terms, weights, NUM_NEIGHBOURS)
        votes = cosines * len(terms)
        return (
            votes @ self.labels[nearest] / (votes.sum() + NUM_NEIGHBOURS),
            nearest,
            cosines,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Calibrated k-NN toxicity model. ``vocabulary`` holds the term hashes."""

    vocabulary: np.ndarray
    voters: KnnClassifier
    calibration: Calibration

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the probability ``score``, ``predicted`` and evidence for each row.

        The evidence is the text's highest-weighted ``terms`` and its nearest ``neighbours``. A text
        with no vocabulary terms, such as a null or empty one, has no evidence and gets the lowest
        score. Scores depend only on the text, which is never truncated.
        """
        model_bc = docs.sparkSession.sparkContext.broadcast(self)
        result = per_text(
            valid_text(), lambda texts: zip(*model_bc.value._judge(texts)), SCORE_FIELDS
        )
        return docs.select(doc_id(), result.alias("found")).select(
            "doc_id",
            "found.score",
            (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
            "found.terms",
            "found.neighbours",
        )

    def _judge(self, texts: Texts) -> Iterator[tuple]:
        normalized, tokens = _tokenize(texts)
        tf, first_tokens = _count_terms(tokens, self.vocabulary)
        weights = tf.unit_weights(self.voters.idf)
        knn = self.voters
        empty_result = float(self.calibration(0.0)), [], []
        for row in tf.by_text(len(texts)):
            if row.start == row.stop:
                yield empty_result
                continue
            raw_score, nearest, cosines = knn.poll(tf.terms[row], weights[row])
            top_tokens = first_tokens[row][
                np.argsort(-weights[row], kind="stable")[:MAX_EVIDENCE_ITEMS]
            ]
            spans = zip(tokens.starts[top_tokens], tokens.sizes[top_tokens])
            yield (
                float(self.calibration(raw_score)),
                [
                    normalized.data[start : start + size].tobytes()
                    for start, size in spans
                ],
                list(
                    zip(
                        knn.doc_ids[nearest],
                        knn.labels[nearest],
                        cosines[:MAX_EVIDENCE_ITEMS],
                    )
                ),
            )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> ToxicityModel:
    """Fit a model on up to ``max_examples`` documents that ``labels`` marks toxic (1) or not (0).

    Every significant term is indexed. The broadcast index has one posting per significant term per
    example, so its size scales with the number of examples rather than with ``docs``.

    Document frequencies are computed over all ``docs``. Scores are calibrated by cross-validation:
    each fold is scored against the other folds, using only the terms selected on those folds.

    Null and conflicting labels are ignored. If there are no toxic examples, every text scores 0.
    """
    examples = _deduplicate_examples(
        sample_examples(docs, labels, max_examples, balanced=False)
    )
    vocabulary, term_masks = _select_terms(examples)
    *fold_idfs, idf = term_masks * _inverse_document_frequencies(docs, vocabulary)
    vectors = materialize(_with_term_counts(examples, vocabulary), "example-vectors")
    # Sorting by terms groups similar examples into blocks, which tightens the block-max bounds.
    indexed = vectors.filter(F.size("terms") > 0).orderBy("terms", "doc_id").toArrow()

    train_sets = [
        indexed.filter(pc.not_equal(indexed["fold"], fold)) for fold in range(NUM_FOLDS)
    ]
    models_bc = docs.sparkSession.sparkContext.broadcast(
        list(map(KnnClassifier, train_sets, fold_idfs))
    )

    def score_out_of_fold(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch, (fold, knn) in itertools.product(
            batches, enumerate(models_bc.value)
        ):
            held_out = batch.filter(pc.equal(batch["fold"], fold))
            tf = _cells(held_out)
            weights = tf.unit_weights(knn.idf)
            row_slices = tf.by_text(len(held_out))
            predictions = (knn.poll(tf.terms[row], weights[row]) for row in row_slices)
            yield [raw_score for raw_score, *_ in predictions], held_out["label"]

    scores = map_partitions(vectors, score_out_of_fold, "score double, label int")
    return ToxicityModel(
        vocabulary, KnnClassifier(indexed, idf), fit_calibration(scores, default=0.0)
    )


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Drop near-duplicates, which would make every word of a repeated toxic text significant."""
    sample = materialize(
        sample.withColumn("label", F.col("label").cast("int")), "examples"
    )
    buckets = sketch_texts(sample, NEAR_DUPLICATE_CONFIG).join(
        sample.drop("text"), "doc_id"
    )
    buckets = buckets.select(
        "doc_id", "label", F.explode_outer("buckets").alias("bucket")
    )
    min_ids = buckets.groupBy("label", "bucket").agg(F.min("doc_id").alias("doc_id"))
    canonical = (
        min_ids.groupBy("doc_id")
        .count()
        .filter(F.col("count") == NEAR_DUPLICATE_CONFIG.bands)
    )
    fold = F.pmod(F.hash("doc_id"), F.lit(NUM_FOLDS))
    return join_lookup(sample, canonical, ["doc_id"]).withColumn("fold", fold)


def _select_terms(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return term hashes and significance masks: one per training split, then one for all data."""

    def extract_distinct_terms(texts: Texts) -> tuple:
        tokens = _tokenize(texts)[1]
        hashes = tokens.hashes[np.lexsort((tokens.hashes, tokens.owners))]
        is_first = run_start_mask(tokens.owners, hashes)
        sizes = np.bincount(tokens.owners[is_first], minlength=len(texts))
        return (to_lists(hashes[is_first].view(np.int64), sizes),)

    terms = per_text(valid_text(), extract_distinct_terms, "terms array<bigint>")[
        "terms"
    ]
    term_sets = materialize(
        examples.select("fold", "label", terms.alias("terms")), "example-terms"
    )
    split_filters = [F.col("fold") != fold for fold in range(NUM_FOLDS + 1)]

    def sum_per_split(value: Column) -> Column:
        return F.array(
            *(F.sum(F.when(in_split, value).otherwise(0)) for in_split in split_filters)
        )

    n_terms, label = F.size("terms"), F.col("label")
    toxic_rates = F.zip_with(
        sum_per_split(n_terms * label), sum_per_split(n_terms), F.try_divide
    )
    base_rates = term_sets.agg(toxic_rates).first()[0]
    counts = (
        term_sets.withColumn("term", F.explode("terms"))
        .groupBy("term")
        .agg(
            sum_per_split(label).alias("toxic"), sum_per_split(F.lit(1)).alias("texts")
        )
    )
    significance = [
        _likelihood_ratio(
            F.col("toxic")[split], F.col("texts")[split], base_rate or 0.0
        )
        for split, base_rate in enumerate(base_rates)
    ]
    significant_terms = (
        counts.filter(F.greatest(*significance) >= MIN_SIGNIFICANCE)
        .orderBy(significance[-1].desc(), "term")
        .select("term", *(ratio >= MIN_SIGNIFICANCE for ratio in significance))
    )
    table = np.array(significant_terms.collect(), np.int64).reshape(
        -1, 1 + len(split_filters)
    )
    return table[:, 0].astype(np.uint64), table[:, 1:].T


def _likelihood_ratio(n_toxic: Column, n_texts: Column, base_rate: float) -> Column:
    """Return the log-likelihood ratio of a term's toxic rate to ``base_rate``; 0 if not higher."""

    def log_ratio_term(count: Column, expected_rate: float) -> Column:
        return F.coalesce(
            count * F.log(F.try_divide(count, n_texts * expected_rate)), F.lit(0.0)
        )

    ratio = log_ratio_term(n_toxic, base_rate) + log_ratio_term(
        n_texts - n_toxic, 1 - base_rate
    )
    return F.when(n_toxic > n_texts * base_rate, ratio).otherwise(0)


def _inverse_document_frequencies(
    docs: DataFrame, vocabulary: np.ndarray
) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for _, texts in iter_text_batches(batch["text"]):
                tf, _ = _count_terms(_tokenize(texts)[1], vocabulary)
                doc_freqs = np.bincount(tf.terms, minlength=len(vocabulary))
                yield np.append(float(len(texts)), doc_freqs)[None]

    corpus = docs.select(valid_text().alias("text"))
    (totals,) = sum_matrices(corpus, count_doc_freqs, (1, 1 + len(vocabulary)))
    return 1 + np.log((1 + totals[0]) / (1 + totals[1:]))


def _with_term_counts(examples: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    def vectorize(texts: Texts) -> tuple:
        tf, _ = _count_terms(_tokenize(texts)[1], vocabulary)
        sizes = np.bincount(tf.texts, minlength=len(texts))
        return to_lists(tf.terms, sizes), to_lists(tf.counts, sizes)

    vector = per_text(
        valid_text(), vectorize, "terms array<bigint>, counts array<bigint>"
    )
    return examples.withColumn("counted", vector).select(
        "doc_id", "label", "fold", "counted.*"
    )


def _cells(examples: pa.Table | pa.RecordBatch) -> TermCounts:
    terms = examples["terms"]
    counts = examples["counts"]
    columns = (
        pc.list_parent_indices(terms),
        pc.list_flatten(terms),
        pc.list_flatten(counts),
    )
    return TermCounts(*(column.to_numpy() for column in columns))


def _tokenize(texts: Texts) -> tuple[Texts, Tokens]:
    normalized = Texts(
        pc.utf8_lower(pc.replace_substring_regex(texts.column, _PUNCTUATION, " "))
    )
    return normalized, normalized.tokens(_TERM_BYTES)


def _count_terms(
    tokens: Tokens, vocabulary: np.ndarray
) -> tuple[TermCounts, np.ndarray]:
    """Return the term counts and the index of the first token for each (text, term) pair."""
    terms = (
        pc.index_in(pa.array(tokens.hashes), pa.array(vocabulary))
        .fill_null(-1)
        .to_numpy()
    )
    in_vocab = np.flatnonzero(terms >= 0)
    keys = tokens.owners[in_vocab] << 32 | terms[in_vocab]
    keys, first_indices, counts = np.unique(keys, return_index=True, return_counts=True)
    return TermCounts(keys >> 32, keys & 0xFFFFFFFF, counts), in_vocab[first_indices]
