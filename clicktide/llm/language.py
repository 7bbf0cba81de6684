"""Language identification using multinomial naive Bayes over hashed character n-grams."""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.llm.batches import (
    SLICE_BYTES,
    Batches,
    map_batches,
    map_texts,
    slice_texts,
)
from clicktide.llm.corpus import sanitize_text
from clicktide.operators.joins import collect_bounded

UNDETERMINED = "und"
MIN_SCORE = 0.5
MAX_NGRAM_SIZE = 4
SMOOTHING = 0.1

# These two limits bound the broadcast matrix: 0.5 MB per language, regardless of corpus size.
BUCKET_BITS = 17
MAX_LANGUAGES = 256

BUCKETS = 1 << BUCKET_BITS
GOLDEN_RATIO_MULTIPLIER = np.uint32(0x9E3779B1)
SPACE = ord(" ")
SPACE_BUCKET = SPACE * int(GOLDEN_RATIO_MULTIPLIER) % 2**32 >> (32 - BUCKET_BITS)


@dataclass(frozen=True)
class LanguageModel:
    """A classifier with a log prior and a row of bucket log probabilities for each language."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame) -> "LanguageModel":
        """Train on the full text of every row with non-null `text` and `lang`."""
        labelled = documents.filter(
            F.col("lang").isNotNull() & F.col("text").isNotNull()
        )
        doc_counts = collect_bounded(
            labelled.groupBy("lang").count(), MAX_LANGUAGES, "languages"
        )
        doc_counts.sort()
        languages = [language for language, _ in doc_counts]
        language_array = F.lit(languages).cast("array<string>")
        label = F.array_position(language_array, F.col("lang").cast("string")) - 1
        examples = labelled.select(label.alias("label"), sanitize_text().alias("text"))
        count_buckets = partial(_count_buckets, languages=len(languages))
        partial_counts = map_batches(
            examples, count_buckets, "cell bigint, count bigint"
        )
        cell_counts = (
            partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
        )

        counts = np.full((len(languages), BUCKETS), SMOOTHING)
        counts.flat[cell_counts["cell"].to_numpy()] += cell_counts["count"].to_numpy()
        probs = counts / counts.sum(axis=1, keepdims=True)
        return cls(
            languages,
            np.log([n for _, n in doc_counts]),
            np.log(probs, dtype=np.float32),
        )

    def identify(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, the predicted language `lang_pred` and a confidence `score` per row.

        The score is the language's posterior multiplied by the probability that the text's letters
        come from that language rather than being random. Scripts not seen in training score low.

        A text that is null or has no letters is labelled `und` with score 0, as is every text if
        the model had no training data. Ties are broken alphabetically.
        """
        prediction = self._guess(documents.sparkSession).alias("guess")
        return documents.select("doc_id", prediction).select("doc_id", "guess.*")

    def keep_identified(
        self, documents: DataFrame, min_score: float = MIN_SCORE
    ) -> DataFrame:
        """Filter to rows whose predicted language scores above `min_score`.

        A model with no training data cannot score texts, so it keeps all that contain a letter.
        """
        if not self.languages:
            return documents.filter(F.col("text").rlike(r"\p{L}"))
        return documents.filter(
            self._guess(documents.sparkSession)["score"] > min_score
        )

    def _guess(self, spark: SparkSession) -> Column:
        broadcast_model = spark.sparkContext.broadcast(self)
        schema = "lang_pred string, score double"
        return map_texts(
            spark, lambda texts: broadcast_model.value.predict(texts), schema
        )

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """Score a batch by multiplying its sparse count matrix by the model's weight matrix."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        log_ratios, letter_log_odds = np.zeros((2, len(texts), len(self.languages)))
        for ngram_size, ngrams in hash_ngrams(texts, np.arange(len(texts))):
            cells, counts = np.unique(ngrams, return_counts=True)
            self._add_product(log_ratios, cells, counts)
            if ngram_size == 1:
                self._add_product(
                    letter_log_odds, cells, counts * (cells % BUCKETS != SPACE_BUCKET)
                )

        # N-grams of every size cover the same characters, so scale down to avoid overcounting.
        log_odds = self.log_priors + log_ratios / MAX_NGRAM_SIZE
        log_posteriors = log_odds - np.logaddexp.reduce(log_odds, axis=1, keepdims=True)
        scores = np.exp(log_posteriors - np.logaddexp(0, -letter_log_odds))
        return [
            (
                (self.languages[top], row[top])
                if any(map(str.isalpha, text))
                else (UNDETERMINED, 0.0)
            )
            for text, top, row in zip(
                texts, log_odds.argmax(axis=1), scores, strict=True
            )
        ]

    def _add_product(
        self, totals: np.ndarray, cells: np.ndarray, counts: np.ndarray
    ) -> None:
        """Add each language's log-likelihood ratio against a uniform baseline to `totals`.

        `cells` must be sorted, and `counts` holds the frequency of each cell.
        """
        rows = cells >> BUCKET_BITS
        buckets = cells & (BUCKETS - 1)
        row_starts = np.flatnonzero(np.diff(rows, prepend=-1))
        for language, weights in enumerate(self.log_probabilities):
            log_ratios = (weights[buckets] + np.log(BUCKETS)) * counts
            totals[rows[row_starts], language] += np.add.reduceat(
                log_ratios, row_starts
            )


def hash_ngrams(
    texts: list[str], row_indices: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Hash every n-gram to the flat index `row * BUCKETS + bucket`, given each text's matrix row.

    Texts are lowercased and padded with spaces, and each run of characters other than letters and
    marks is collapsed to one space. Yields (n-gram size, indices) pairs in chunks of bounded size.
    """
    padded = [f" {text.lower()} " for text in texts]
    text_ids = np.repeat(np.arange(len(texts), dtype=np.int32), list(map(len, padded)))
    symbols = _build_codepoint_table()[
        np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    ]
    extra_space = (
        (symbols[1:] == SPACE)
        & (symbols[:-1] == SPACE)
        & (text_ids[1:] == text_ids[:-1])
    )
    keep_mask = np.append(True, ~extra_space)
    symbols = symbols[keep_mask]
    text_ids = text_ids[keep_mask]

    for start in range(0, len(symbols), SLICE_BYTES):
        hashes = np.zeros(SLICE_BYTES, np.uint32)
        for last in range(start, start + MAX_NGRAM_SIZE):
            ends = slice(last, last + SLICE_BYTES)
            hashes = (
                hashes[: len(symbols[ends])] + symbols[ends]
            ) * GOLDEN_RATIO_MULTIPLIER
            cells = (row_indices * BUCKETS)[text_ids[ends]] + (
                hashes >> (32 - BUCKET_BITS)
            )
            yield last - start + 1, cells[
                text_ids[start : start + len(hashes)] == text_ids[ends]
            ]


@cache
def _build_codepoint_table() -> np.ndarray:
    """Build a lookup that maps letters and marks to themselves and other code points to a space."""
    codepoints = range(sys.maxunicode + 1)
    normalized = (
        cp if unicodedata.category(chr(cp))[0] in "LM" else SPACE for cp in codepoints
    )
    return np.fromiter(normalized, np.uint32, len(codepoints))


def _count_buckets(batches: Batches, languages: int) -> Batches:
    counts = np.zeros(languages * BUCKETS, np.int64)
    for batch in batches:
        for row_slice in slice_texts(batch["text"]):
            chunk = batch[row_slice]
            for _, ngrams in hash_ngrams(
                chunk["text"].to_pylist(), chunk["label"].to_numpy()
            ):
                np.add.at(counts, ngrams, 1)
    cells = np.flatnonzero(counts)
    yield pa.record_batch([cells, counts[cells]], names=["cell", "count"])
