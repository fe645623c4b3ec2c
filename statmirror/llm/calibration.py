"""Calibrate raw scores to probabilities with isotonic regression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Scores are binned at this resolution over [0, 1], which bounds the data collected for the fit.
SCORE_BINS = 1000


@dataclass(frozen=True)
class Calibration:
    """A monotonically increasing, piecewise linear mapping from raw scores to probabilities."""

    scores: tuple[float, ...]
    probabilities: tuple[float, ...]

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.probabilities)


def fit_calibration(scored_df: DataFrame, default: float) -> Calibration:
    """Fit ``label`` (0 or 1) against ``score`` with the pool adjacent violators algorithm (PAVA).

    Spark aggregates the labels per score bin. Each pool becomes one point at its mean score, and
    linear interpolation between the points preserves the ranking of the scores in that range.
    If the input is empty, every score maps to ``default``.
    """
    score_bin = F.round(
        SCORE_BINS * F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0))
    )
    bin_stats = scored_df.groupBy(score_bin).agg(F.count("*"), F.sum("label")).collect()

    pools: list[np.ndarray] = []
    for bin_idx, n_rows, n_positives in sorted(bin_stats):
        pool = np.array([n_rows, n_positives, n_rows * bin_idx], np.float64)
        while pools and pools[-1][1] / pools[-1][0] >= pool[1] / pool[0]:
            pool += pools.pop()
        pools.append(pool)
    if not pools:
        return Calibration((0.0,), (default,))
    n_rows, n_positives, bin_idx_sums = np.transpose(pools)
    return Calibration(
        tuple(bin_idx_sums / n_rows / SCORE_BINS), tuple(n_positives / n_rows)
    )
