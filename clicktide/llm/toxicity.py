"""Toxicity scores from class-conditional Kneser-Ney models.

A text is scored by its per-word log-likelihood ratio between a toxic and a non-toxic trigram model.
Toxic texts consist mostly of neutral words, and counting all of those separately would add more
noise than the few discriminative ones add signal. So only keywords, the words and stems that are
significantly more frequent in toxic texts, get their own counts. Any other word falls back to its
stem if that is a keyword, or else to a shared unknown symbol. There is no built-in word list.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.frames import union_by_name
from clicktide.llm.batches import Batches, map_batches, slice_by_size
from clicktide.llm.calibration import Calibration
from clicktide.llm.corpus import sanitize_text
from clicktide.llm.kneser_ney import START_SYMBOL, TwoClassModel, Tally, encode_ngrams
from clicktide.storage.scratch import materialize

# Maximum number of training documents per class, sampled by a hash of the document id.
EXAMPLES_PER_CLASS = 10_000

# Size limits for the broadcast model. The most significant keywords and most frequent n-grams are kept.
MAX_KEYWORDS = 20_000
MAX_NGRAMS = 1_000_000

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]{1,64}"
STEM_LETTERS = 5

# A keyword needs at least this lift in toxic text, and a G-test statistic with p < 0.00001.
MIN_LIFT = 6.0
MIN_EVIDENCE = 20.0

CALIBRATION_FOLDS = 3
SLICE_WORDS = 500_000
UNKNOWN_SYMBOL = START_SYMBOL + 1


@dataclass(frozen=True)
class Vocabulary:
    """Model symbols in id order: start of text, unknown word, then keywords (words and `stems-`)."""

    cues: pa.Array

    @property
    def size(self) -> int:
        return UNKNOWN_SYMBOL + 1 + len(self.cues)

    def codes(self, texts: pa.ListArray) -> np.ndarray:
        """Return the encoded n-gram ending at each word of the texts."""
        words = texts.flatten()
        prefixes = pc.utf8_slice_codeunits(words, 0, STEM_LETTERS)
        stems = pc.binary_join_element_wise(prefixes, "", "-")
        keyword_indices = pc.coalesce(
            pc.index_in(words, self.cues), pc.index_in(stems, self.cues)
        )
        symbols = (
            keyword_indices.fill_null(-1).to_numpy().astype(np.int64)
            + UNKNOWN_SYMBOL
            + 1
        )
        return encode_ngrams(symbols, texts.value_lengths().to_numpy(), self.size)


@dataclass(frozen=True)
class ClassModels:
    """Toxic and non-toxic language models with a shared vocabulary."""

    alphabet: Vocabulary
    contrast: TwoClassModel

    @classmethod
    def fit(cls, examples: DataFrame, context_counts: DataFrame) -> "ClassModels":
        vocabulary = Vocabulary(
            _select_keywords(context_counts).toArrow()["cue"].combine_chunks()
        )
        count_ngrams = partial(_count_ngrams, alphabet=vocabulary)
        ngrams = (
            map_batches(examples, count_ngrams, "toxic int, code bigint, count bigint")
            .groupBy("toxic", "code")
            .agg(F.sum("count").alias("count"))
            .orderBy(F.desc("count"), "code", "toxic")
            .limit(MAX_NGRAMS)
            .toArrow()
        )
        toxic, codes, counts = (column.to_numpy() for column in ngrams.columns)
        counts_by_class = (
            Tally.of(codes[toxic == label], counts[toxic == label]) for label in (1, 0)
        )
        return cls(vocabulary, TwoClassModel(*counts_by_class, vocabulary.size))

    def log_ratios(self, texts: DataFrame, key: str) -> DataFrame:
        """Return each row's `key` as bigint and its per-word `log_ratio`, null if `words` is empty."""
        broadcast_models = texts.sparkSession.sparkContext.broadcast(self)

        def score_batches(batches: Batches) -> Batches:
            for batch in batches:
                for row_slice in slice_by_size(
                    batch["words"].value_lengths().to_numpy(), SLICE_WORDS
                ):
                    ratios = broadcast_models.value.mean_log_ratios(
                        batch["words"][row_slice]
                    )
                    yield pa.record_batch(
                        {key: batch[key][row_slice], "log_ratio": ratios}
                    )

        rows = texts.select(F.col(key).cast("bigint"), "words")
        return map_batches(rows, score_batches, f"{key} bigint, log_ratio double")

    def mean_log_ratios(self, texts: pa.ListArray) -> pa.Array:
        """Return the per-word log-likelihood ratio (toxic vs. non-toxic) of each tokenized text."""
        lengths = texts.value_lengths().to_numpy()
        ratios = self.contrast.log_ratios(self.alphabet.codes(texts))
        sums = np.bincount(
            np.repeat(np.arange(len(texts)), lengths), ratios, len(texts)
        )
        return pa.array(sums / np.maximum(lengths, 1), mask=lengths == 0)


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class language models with a calibration from log-likelihood ratio to probability."""

    models: ClassModels
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        examples_per_class: int = EXAMPLES_PER_CLASS,
    ) -> "ToxicityModel":
        """Train on the full text of the documents that have a `toxic` value of 1 or 0 in `labels`.

        Null labels and ids are ignored, a document with conflicting labels counts as toxic, and
        identical texts are deduplicated. The calibration is fitted on out-of-fold log ratios.
        With no training examples, every text that contains words scores 0.5.
        """
        examples, weights = _sample_examples(documents, labels, examples_per_class)
        context_counts = _count_word_contexts(examples)
        out_of_fold_ratios = []
        for fold in range(CALIBRATION_FOLDS):
            is_train = F.col("folds") != 1 << fold
            models = ClassModels.fit(
                examples.filter(is_train), context_counts.filter(is_train)
            )
            out_of_fold_ratios.append(
                models.log_ratios(examples.filter(~is_train), "toxic")
            )
        toxic, ratios = (
            column.to_numpy()
            for column in union_by_name(*out_of_fold_ratios).toArrow().columns
        )
        return cls(
            ClassModels.fit(examples, context_counts),
            Calibration.fit(ratios, toxic, weights[toxic]),
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, the per-word `log_ratio` and the toxicity probability `score` per row.

        Identical texts get identical scores. A text that is null or has no words gets a null ratio
        and a score of 0. Empty input returns no rows.
        """
        calibration = self.calibration

        @F.arrow_udf("double")
        def to_probability(ratios: pa.Array) -> pa.Array:
            return pa.array(
                np.nan_to_num(calibration(ratios.to_numpy(zero_copy_only=False)))
            )

        texts = documents.select("doc_id", _tokenize().alias("words"))
        return self.models.log_ratios(texts, "doc_id").withColumn(
            "score", to_probability("log_ratio")
        )


def _tokenize() -> Column:
    return F.regexp_extract_all(F.lower(sanitize_text()), F.lit(WORD_PATTERN), 0)


def _sample_examples(
    documents: DataFrame, labels: DataFrame, limit: int
) -> tuple[DataFrame, np.ndarray]:
    """Return sampled texts with a one-hot `folds` bitmask, and each class's inverse sampling rate."""
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    class_sizes = dict(doc_labels.groupBy("toxic").count().collect())
    samples = (
        doc_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(limit)
        for label in (0, 1)
    )
    texts = documents.select("doc_id", "text").join(
        F.broadcast(union_by_name(*samples)), "doc_id"
    )
    fold_mask = F.expr(f"shiftleft(1, pmod(hash(text), {CALIBRATION_FOLDS}))").alias(
        "folds"
    )
    examples = (
        texts.drop("doc_id")
        .distinct()
        .select("toxic", fold_mask, _tokenize().alias("words"))
    )
    weights = np.array([max(class_sizes.get(label, 0) / limit, 1) for label in (0, 1)])
    return materialize(examples, "examples").filter(F.size("words") > 0), weights


def _count_word_contexts(examples: DataFrame) -> DataFrame:
    """Count each word's distinct contexts (`settings`) by class and by the folds they occur in.

    Counting contexts instead of occurrences, as Kneser-Ney does, keeps repeated passages and
    near-duplicates of one toxic text from making all their words look toxic.
    """
    context_hash = F.expr("hash(get(words, at - 1), get(words, at + 1))").alias(
        "setting"
    )
    occurrences = examples.select("*", F.posexplode("words").alias("at", "word"))
    contexts = occurrences.groupBy("word", "toxic", context_hash).agg(
        F.bit_or("folds").alias("folds")
    )
    context_counts = contexts.groupBy("word", "toxic", "folds").agg(
        F.count("*").alias("settings")
    )
    return materialize(context_counts, "usage")


def _select_keywords(context_counts: DataFrame) -> DataFrame:
    class_sums = [
        F.zeroifnull(F.sum(F.when(F.col("toxic") == label, F.col("settings")))).alias(
            name
        )
        for label, name in ((1, "in_toxic"), (0, "in_ordinary"))
    ]
    total_toxic, total_non_toxic = context_counts.agg(*class_sums).first()
    prior = (total_toxic + 1) / (total_toxic + total_non_toxic + 2)

    toxic = F.col("in_toxic")
    non_toxic = F.col("in_ordinary")
    g_statistic = 2 * sum(
        F.zeroifnull(observed * F.ln(observed / ((toxic + non_toxic) * expected_share)))
        for observed, expected_share in ((toxic, prior), (non_toxic, 1 - prior))
    )
    stem = F.concat(F.substring("word", 1, STEM_LETTERS), F.lit("-"))
    return (
        context_counts.withColumn("cue", F.explode(F.array("word", stem)))
        .groupBy("cue")
        .agg(*class_sums)
        .filter(
            (toxic / prior >= MIN_LIFT * non_toxic / (1 - prior))
            & (g_statistic >= MIN_EVIDENCE)
        )
        .orderBy(g_statistic.desc(), "cue")
        .limit(MAX_KEYWORDS)
    )


def _count_ngrams(batches: Batches, alphabet: Vocabulary) -> Batches:
    for batch in batches:
        for label in (0, 1):
            texts = batch["words"].filter(pc.equal(batch["toxic"], label))
            for row_slice in slice_by_size(
                texts.value_lengths().to_numpy(), SLICE_WORDS
            ):
                codes, counts = np.unique(
                    alphabet.codes(texts[row_slice]), return_counts=True
                )
                labels = np.full(len(codes), label, np.int32)
                yield pa.record_batch(
                    [labels, codes, counts], names=["toxic", "code", "count"]
                )
