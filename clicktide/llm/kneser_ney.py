"""Interpolated Kneser-Ney trigram models, one per class, that back off to shared counts.

Texts are sequences of integer symbols less than `size`. An n-gram is encoded as a base-`size`
integer with one digit per symbol, so modulo drops its oldest symbol and division drops its newest.
"""

from dataclasses import dataclass

import numpy as np

ORDER = 3
DISCOUNT = 0.75
START_SYMBOL = 0


def encode_ngrams(symbols: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Encode the n-gram ending at each symbol of the concatenated texts.

    Each text is left-padded with `START_SYMBOL`.
    """
    position = np.arange(len(symbols)) - np.repeat(
        np.cumsum(lengths) - lengths, lengths
    )
    return sum(
        np.where(position >= lag, np.roll(symbols, lag), START_SYMBOL) * size**lag
        for lag in range(ORDER)
    )


@dataclass(frozen=True)
class Tally:
    """A sparse lookup of sums by key. Missing keys return zero."""

    keys: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, weights: np.ndarray | None = None) -> "Tally":
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        return cls(unique_keys, np.bincount(inverse, weights))

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(keys))
        indices = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.sums[indices], 0)


class KneserNey:
    """A single-class model. Lower orders use continuation counts (distinct preceding symbols)."""

    def __init__(self, ngrams: Tally, size: int):
        self.size = size
        self._orders = []
        for order in range(ORDER, 0, -1):
            contexts = ngrams.keys // size
            self._orders.insert(
                0, (ngrams, Tally.of(contexts, ngrams.sums), Tally.of(contexts))
            )
            ngrams = Tally.of(ngrams.keys % size ** (order - 1))

    @property
    def continuations(self) -> np.ndarray:
        """The number of distinct symbols that precede each symbol."""
        return self._orders[0][0][np.arange(self.size)]

    def probabilities(self, codes: np.ndarray, base_probs: np.ndarray) -> np.ndarray:
        """Return the conditional probability of each n-gram's last symbol.

        `base_probs` is the final backoff distribution.
        """
        probs = base_probs[codes % self.size]
        for order, (counts, totals, types) in enumerate(self._orders, start=1):
            ngrams = codes % self.size**order
            contexts = ngrams // self.size
            mass = (
                np.maximum(counts[ngrams] - DISCOUNT, 0)
                + DISCOUNT * types[contexts] * probs
            )
            total = totals[contexts]
            probs = np.where(total > 0, mass / np.maximum(total, 1), probs)
        return probs


class TwoClassModel:
    """Positive and negative class models that back off to their pooled continuation counts."""

    def __init__(self, positive: Tally, negative: Tally, size: int):
        self.positive = KneserNey(positive, size)
        self.negative = KneserNey(negative, size)
        pooled = self.positive.continuations + self.negative.continuations + 0.5
        self.shared = pooled / pooled.sum()

    def log_ratios(self, codes: np.ndarray) -> np.ndarray:
        """Return the positive-to-negative log-likelihood ratio of each n-gram's last symbol."""
        unique_codes, inverse = np.unique(codes, return_inverse=True)
        pos_probs = self.positive.probabilities(unique_codes, self.shared)
        return np.log(
            pos_probs / self.negative.probabilities(unique_codes, self.shared)
        )[inverse]
