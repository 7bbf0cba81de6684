"""A byte-level language model using context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is predicted as eight binary decisions. Each decision has a tree of contexts (the
preceding bytes), and each node has a Krichevsky-Trofimov (KT) estimate based on its counts of zeros
and ones. A node's weighted probability is the mean of its KT estimate and the product over its
children, so the root is a mixture of all prunings of the tree, at every depth.

The estimates depend only on counts, not on input order. Training is therefore one aggregation per
depth, and the tree is stored in DataFrames, so it can be of any size. A node key is one packed
integer: the context bytes, most recent in the lowest position, followed by a byte that holds a
leading 1 bit and then the bits decided so far.
"""

from dataclasses import dataclass
from functools import partial
from math import log, log10, pi

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.llm.lookup import BROADCAST_KEYS, count_keys, sum_over_keys
from clicktide.llm.unigram import tokens
from clicktide.operators.joins import join_lookup, broadcast_if_few_rows
from clicktide.storage.scratch import materialize

DEPTH = 4
MAX_DEPTH = 6

# This byte never occurs in valid UTF-8. It pads the initial context and marks the end of a text.
BOUNDARY = b"\xff"


def byte_grams(texts: pa.Array, depth: int, normalize: bool) -> pa.ListArray:
    """Pack each byte, including the end marker, into an integer with its `depth` context bytes."""
    if normalize:
        texts = pc.binary_join(tokens(texts), " ")
    ngrams = [
        np.ndarray(len(text) + 1, ">i8", BOUNDARY * 7 + text + BOUNDARY, strides=(1,))
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    values = np.concatenate(ngrams, dtype=np.int64)
    values &= _depth_mask(depth)
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, ngrams)]), values)


@dataclass(frozen=True)
class ContextTree:
    """A context tree stored as one DataFrame of nodes per depth, starting at the root.

    Each `node` has `zeros` and `ones` counts, its log weighted probability, and `own_share`, the
    fraction of that probability that comes from its own KT estimate rather than its children.
    """

    levels: list[DataFrame]
    normalize: bool

    @property
    def depth(self) -> int:
        return len(self.levels) - 1

    @classmethod
    def fit(
        cls, documents: DataFrame, depth: int = DEPTH, normalize: bool = False
    ) -> "ContextTree":
        """Train on every byte of every row, using contexts of up to `depth` bytes.

        With `normalize`, texts are preprocessed as in the unigram model: ASCII letters are
        lowercased, and each word is followed by a single space.
        """
        if not 0 <= depth <= MAX_DEPTH:
            raise ValueError(f"depth must be between 0 and {MAX_DEPTH}")
        extract_ngrams = partial(byte_grams, depth=depth, normalize=normalize)
        nodes = _explode_bit_decisions(
            count_keys(documents, extract_ngrams, "bigint")
        ).select(
            "node",
            F.expr("count * (1 - bit)").alias("zeros"),
            F.expr("count * bit").alias("ones"),
            F.lit(None).cast("double").alias("log_weighted"),
        )
        levels = []
        for level in range(depth, -1, -1):
            nodes = materialize(_aggregate_parent_nodes(nodes, level), "context_tree")
            levels.insert(0, nodes)
        return cls(levels, normalize)

    def score(
        self, documents: DataFrame, broadcast_keys: int = BROADCAST_KEYS
    ) -> DataFrame:
        """Return `doc_id`, `document_key`, `log10_probability` and `bits_per_byte` for each row.

        The end marker is encoded like any byte, so it is the only cost of a null or empty text. The
        model is not updated during scoring, so identical texts get identical scores. A model fitted
        on no rows assigns eight bits to every byte. Empty input returns an empty DataFrame.
        """
        extract_ngrams = partial(byte_grams, depth=self.depth, normalize=self.normalize)
        ngrams = count_keys(documents, extract_ngrams, "bigint")
        lookup = materialize(self._code_lengths(ngrams), "code_lengths")
        return sum_over_keys(
            documents, extract_ngrams, lookup, ["bits"], broadcast_keys
        ).select(
            "doc_id",
            "document_key",
            (-F.col("bits") * log10(2)).alias("log10_probability"),
            (F.col("bits") / F.col("n_keys")).alias("bits_per_byte"),
        )

    def _code_lengths(self, ngrams: DataFrame) -> DataFrame:
        """Add `bits`, the code length of each n-gram's last byte given its context.

        The probability of a decision is the ratio of the root's weighted probability with and
        without it. It is computed from leaf to root, mixing in the KT estimate of each node.
        """
        decisions = _explode_bit_decisions(ngrams).withColumn("chance", F.lit(0.5))
        kt_estimate = F.expr("(if(bit = 1, ones, zeros) + 0.5D) / (zeros + ones + 1)")
        mixture = F.col("own_share") * kt_estimate + (1 - F.col("own_share")) * F.col(
            "chance"
        )
        for level in range(self.depth, -1, -1):
            with_ancestor = decisions.withColumn("node", _ancestor(level))
            decisions = (
                join_lookup(
                    with_ancestor, broadcast_if_few_rows(self.levels[level]), ["node"]
                )
                .withColumn("chance", F.coalesce(mixture, "chance"))
                .select(decisions.columns)
            )
        return decisions.groupBy("key", "count").agg(
            F.sum(-F.log2("chance")).alias("bits")
        )


def _depth_mask(depth: int) -> int:
    return 256 ** (depth + 1) - 1


def _ancestor(depth: int) -> Column:
    return F.col("node").bitwiseAND(_depth_mask(depth))


def _explode_bit_decisions(ngrams: DataFrame) -> DataFrame:
    """Emit one row per `bit` of each n-gram's last byte, with the deepest `node` predicting it."""
    return ngrams.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.lit(7)))
    ).selectExpr(
        "key",
        "count",
        "(key & ~255L) | shiftright(256 | (key & 255), place + 1) AS node",
        "getbit(key, place) AS bit",
    )


def _aggregate_parent_nodes(children: DataFrame, depth: int) -> DataFrame:
    """Aggregate children into nodes at `depth`. Children with null `log_weighted` yield leaves."""
    totals = children.groupBy(_ancestor(depth).alias("node")).agg(
        F.sum("zeros").alias("zeros"),
        F.sum("ones").alias("ones"),
        F.sum("log_weighted").alias("log_split"),
    )
    log_own = F.col("log_own")
    log_split = F.coalesce("log_split", "log_own")
    log_mean = (
        F.greatest(log_own, log_split)
        + F.log1p(F.exp(-F.abs(log_own - log_split)))
        - log(2)
    )
    own_share = 1 / (1 + F.exp(F.col("log_split") - log_own))
    return (
        totals.withColumn("log_own", _log_kt_estimate(F.col("zeros"), F.col("ones")))
        .withColumn("log_weighted", log_mean)
        .withColumn("own_share", F.coalesce(own_share, F.lit(1.0)))
        .drop("log_own", "log_split")
    )


def _log_kt_estimate(zeros: Column, ones: Column) -> Column:
    """Return the Krichevsky-Trofimov log probability of a sequence with the given counts."""
    numerator = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
    return numerator - _log_gamma(zeros + ones + 1.0) - log(pi)


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma with Stirling's series at `x + 4`, accurate to eight decimal places."""
    z = x + 4
    series = (1 / 12 - (1 / 360 - (1 / 1260) / (z * z)) / (z * z)) / z
    shift_correction = F.ln(x * (x + 1) * (x + 2) * (x + 3))
    return (z - 0.5) * F.ln(z) - z + log(2 * pi) / 2 + series - shift_correction
