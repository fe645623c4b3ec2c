"""Score document quality with kernel ridge regression on text statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmirror.llm.arrays import lists_to_matrix, matrix_to_lists
from statmirror.llm.calibration import Calibration, fit_calibration
from statmirror.llm.frames import doc_id, map_partitions, sum_matrices
from statmirror.llm.labels import deduplicate_labels
from statmirror.llm.text_statistics import STATISTICS, text_statistics
from statmirror.llm.texts import Texts, per_text, raw_text
from statmirror.scratch import materialize

# Floor on the standard deviation, so that scaling does not amplify near-constant statistics.
MIN_STDDEV = 0.05

# Number of rows to expand into features at a time.
BLOCK_ROWS = 2048


@dataclass(frozen=True)
class FourierFeatures:
    """Random features whose dot products approximate a Gaussian kernel (Rahimi and Recht, 2007)."""

    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, n_features: int, seed: int
    ) -> FourierFeatures:
        """Sample sine and cosine feature pairs for ``exp(-|(x - y) / length_scales|^2 / 2)``."""
        samples = np.random.default_rng(seed).standard_normal(
            (len(length_scales), n_features // 2)
        )
        return cls(samples / length_scales[:, None])

    @property
    def width(self) -> int:
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Map each row of statistics to Fourier features, appending a 1 for the intercept."""
        angles = statistics @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """Predicts the probability that a text is good. Texts without words score 0."""

    features: FourierFeatures
    weights: np.ndarray
    calibration: Calibration

    def probabilities(self, statistics: np.ndarray) -> np.ndarray:
        has_words = statistics[:, STATISTICS.index("log_words")] > 0
        return self.calibration(self.features(statistics) @ self.weights) * has_words

    def score(self, features_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``predicted`` per :func:`extract_text_features` row."""

        def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for block, statistics in _iter_feature_blocks(batches):
                yield block["doc_id"], self.probabilities(statistics)

        scored = map_partitions(
            features_df, score_partition, "doc_id bigint, score double"
        )
        return scored.withColumn("predicted", _is_good(F.col("score")).cast("int"))

    def keep_good(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` that score at least 0.5, unchanged and without a shuffle."""
        scored = per_text(
            raw_text(),
            lambda texts: [self.probabilities(_statistics_at_storage_precision(texts))],
            "score double",
        )
        return docs.filter(_is_good(scored["score"]))


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Materialize each row's ``doc_id`` and ``statistics`` for fitting and scoring."""
    features = per_text(
        raw_text(),
        lambda texts: [matrix_to_lists(_statistics_at_storage_precision(texts))],
        "statistics array<float>",
    )
    return materialize(
        docs.select(doc_id(), features["statistics"].alias("statistics")), "shapes"
    )


def fit_quality_model(
    features_df: DataFrame,
    labels: DataFrame,
    n_features: int = 512,
    bandwidth: float = 4.0,
    ridge: float = 0.03,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on the rows of ``features_df`` that ``labels`` marks as good (1) or bad (0).

    Each statistic's kernel length scale is ``bandwidth`` times its corpus-wide standard deviation.
    Normal equations are summed across partitions, so the system size depends on ``n_features`` and
    not on the number of labels. Calibration is fitted on leave-one-out scores, which ridge
    regression gives in closed form, so it needs no separate holdout set.

    Null and conflicting labels are ignored. With no usable labels, every text with words scores 0.5.
    """
    stddevs = features_df.agg(
        *(F.std(F.get("statistics", i)) for i in range(len(STATISTICS)))
    )
    # Round so that results are reproducible regardless of the order partitions are summed in.
    scales = np.array(
        [max(round(stddev or 0, 4), MIN_STDDEV) for stddev in stddevs.first()]
    )
    feature_map = FourierFeatures.draw(bandwidth * scales, n_features, seed)

    labelled = features_df.join(deduplicate_labels(labels), "doc_id")
    examples = materialize(
        labelled.select("statistics", F.col("label").cast("double")), "examples"
    )

    def build_normal_equations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        for block, statistics in _iter_feature_blocks(batches):
            design = feature_map(statistics)
            yield np.column_stack(
                [design.T @ design, design.T @ block["label"].to_numpy()]
            )

    system = sum_matrices(
        examples, build_normal_equations, (feature_map.width, feature_map.width + 1)
    )
    # Avoid np.linalg.inv: OpenBLAS's threaded LU can deadlock in a process that forked the JVM.
    eigenvalues, eigenvectors = np.linalg.eigh(system[:, :-1])
    inverse = eigenvectors / (eigenvalues + ridge) @ eigenvectors.T
    weights = inverse @ system[:, -1]

    def score_leave_one_out(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for block, statistics in _iter_feature_blocks(batches):
            design = feature_map(statistics)
            label = block["label"].to_numpy()
            leverage = ((design @ inverse) * design).sum(axis=1)
            yield (design @ weights - leverage * label) / (1 - leverage), label

    loo_scores = map_partitions(
        examples, score_leave_one_out, "score double, label double"
    )
    return QualityModel(feature_map, weights, fit_calibration(loo_scores, default=0.5))


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit on ``labels`` (``doc_id``, ``label``) and return each row's ``score`` and ``predicted``.

    Scores depend only on the text. Null, empty and blank texts score 0.
    """
    features_df = extract_text_features(docs)
    return fit_quality_model(features_df, labels).score(features_df)


def _is_good(score: Column) -> Column:
    return score >= 0.5


def _statistics_at_storage_precision(texts: Texts) -> np.ndarray:
    """Compute statistics as float32, matching the materialized table so scores are consistent."""
    return text_statistics(texts).astype(np.float32)


def _iter_feature_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            block = batch.slice(start, BLOCK_ROWS)
            yield block, lists_to_matrix(block["statistics"])
