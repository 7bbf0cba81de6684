"""A word unigram model, used as the baseline for other language models."""

from dataclasses import dataclass
from math import log10

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.llm.lookup import BROADCAST_KEYS, count_keys, sum_over_keys
from clicktide.storage.scratch import materialize

PSEUDO_COUNT = 0.5


def tokens(texts: pa.Array) -> pa.ListArray:
    """Lowercase ASCII letters, split on ASCII whitespace and append '' as the end-of-text token."""
    terminated = pc.binary_join_element_wise(pc.ascii_lower(texts), "", " ")
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))


@dataclass(frozen=True)
class UnigramModel:
    """A table of training token `counts`, with the total token count and vocabulary size."""

    counts: DataFrame
    total: int
    distinct: int

    @classmethod
    def fit(cls, documents: DataFrame) -> "UnigramModel":
        """Count the tokens in every row. A null text contributes only the end-of-text token."""
        counts = materialize(count_keys(documents, tokens, "string"), "unigrams")
        return cls(
            counts, *counts.agg(F.zeroifnull(F.sum("count")), F.count("*")).first()
        )

    def score(
        self, documents: DataFrame, broadcast_keys: int = BROADCAST_KEYS
    ) -> DataFrame:
        """Return `doc_id`, `document_key`, `n_tokens`, `n_known` and `log10_probability` per row.

        Additive smoothing adds 0.5 to each known token and to one shared out-of-vocabulary bucket.
        """
        oov_log_prob = log10(
            PSEUDO_COUNT / (self.total + PSEUDO_COUNT * (self.distinct + 1))
        )
        lookup = self.counts.withColumns(
            {"known": F.lit(1.0), "gain": F.log10(F.col("count") / PSEUDO_COUNT + 1)}
        )
        return sum_over_keys(
            documents, tokens, lookup, ["known", "gain"], broadcast_keys
        ).select(
            "doc_id",
            "document_key",
            F.col("n_keys").alias("n_tokens"),
            F.col("known").cast("bigint").alias("n_known"),
            (F.col("gain") + F.col("n_keys") * oov_log_prob).alias("log10_probability"),
        )
