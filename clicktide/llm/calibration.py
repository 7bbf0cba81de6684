"""Calibrate a classifier's raw scores into probabilities."""

from dataclasses import dataclass

import numpy as np

# Weight of the raw score in the calibrated probability, so that distinct scores are not tied.
TIE_BREAK = 0.01


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing calibration curve from scores (`raw`) to probabilities (`chances`)."""

    raw: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(
        cls, scores: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> "Calibration":
        """Fit an isotonic regression to 0/1 labels with the pool adjacent violators algorithm.

        Unlike a logistic curve, it is not flattened by a few mislabeled samples or outlier scores.
        """
        unique_scores, inverse_indices = np.unique(scores, return_inverse=True)
        weight_sums = np.bincount(inverse_indices, weights * labels), np.bincount(
            inverse_indices, weights
        )
        pools = []
        for max_score, positive_weight, total_weight in zip(
            unique_scores, *weight_sums, strict=True
        ):
            min_score = max_score
            while (
                pools and pools[-1][2] / pools[-1][3] >= positive_weight / total_weight
            ):
                min_score, _, previous_positive, previous_total = pools.pop()
                positive_weight = positive_weight + previous_positive
                total_weight = total_weight + previous_total
            pools.append((min_score, max_score, positive_weight, total_weight))
        pool_stats = np.array(pools or [(0, 0, 1, 2)])
        return cls(
            pool_stats[:, :2].ravel(), np.repeat(pool_stats[:, 2] / pool_stats[:, 3], 2)
        )

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        probabilities = np.interp(scores, self.raw, self.chances)
        return (1 - TIE_BREAK) * probabilities + TIE_BREAK * (1 + np.tanh(scores)) / 2
