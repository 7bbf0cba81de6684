"""Document fingerprinting with closed syncmers (Edgar, 2021), in pure Spark SQL.

A k-mer is a window of `k` tokens. It is a closed syncmer if its first or last s-mer (window of `s`
tokens) has the minimum hash among its s-mers. Selection depends only on the k-mer itself, so a
passage has the same anchors wherever it occurs, and an edit affects only the k-mers it overlaps.
About `2 / (k - s + 1)` of all k-mers are anchors, and every window of `2k - s - 1` tokens contains
at least one.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.operators.joins import join_lookup

# Tokenization patterns. Each Chinese or Japanese character is treated as a separate word.
WORD_PATTERN = r"[぀-鿿]|[^\x00-\x20぀-鿿]+"
CHARACTER_PATTERN = r"(?s)."


@dataclass(frozen=True)
class Syncmers:
    """An anchor selection scheme. Only fingerprints built with the same settings are comparable."""

    k: int = 6
    s: int = 2
    token_pattern: str = WORD_PATTERN

    def __post_init__(self):
        if not 0 < self.s < self.k:
            raise ValueError("s must be positive and less than k")

    def anchors(self, text: Column) -> Column:
        """Return the text's fingerprint: the token `position` and `hash` of each anchor, in order.

        Text too short to contain an anchor gets a single anchor covering all its tokens, so a
        fingerprint is never empty. Null text is treated as empty.
        """
        tokens = F.regexp_extract_all(
            F.coalesce(text, F.lit("")), F.lit(self.token_pattern), 0
        )
        return _bind_once(
            F.transform(tokens, lambda token: F.xxhash64(token)), self._of_hashes
        )

    def _of_hashes(self, tokens: Column) -> Column:
        smer_hashes = F.transform(
            _window_starts(tokens, self.s),
            lambda start: _hash_window(tokens, start, self.s),
        )
        anchor_starts = _bind_once(
            smer_hashes,
            lambda hashes: F.filter(
                _window_starts(tokens, self.k),
                lambda start: self._closed(hashes, start),
            ),
        )
        anchors = F.transform(
            anchor_starts,
            lambda start: _make_anchor(start, _hash_window(tokens, start, self.k)),
        )
        fallback = F.array(_make_anchor(F.lit(0), F.xxhash64(tokens)))
        return _bind_once(
            anchors,
            lambda selected: F.when(F.size(selected) > 0, selected).otherwise(fallback),
        )

    def _closed(self, smer_hashes: Column, start: Column) -> Column:
        first, *middle, last = (
            smer_hashes[start + offset] for offset in range(self.k - self.s + 1)
        )
        boundary_min = F.least(first, last)
        return boundary_min <= (
            F.least(*middle) if len(middle) > 1 else next(iter(middle), boundary_min)
        )

    def fingerprints(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id` and `anchors` per input row, including duplicates; no rows if empty."""
        return documents.select("doc_id", self.anchors(F.col("text")).alias("anchors"))

    def locate(
        self, passages: DataFrame, documents: DataFrame, min_anchors: int = 1
    ) -> DataFrame:
        """Find where parts of `passages` (rows with `passage_id` and `text`) occur in `documents`.

        Matching anchors are grouped by `shift`, the document position minus the passage position.
        Each output row is an aligned segment: `passage_id`, `doc_id`, `shift`, `n_anchors`, and the
        `first` and `last` matching anchor positions in the document.
        """
        passage_anchors = passages.select(
            "passage_id", F.inline(self.anchors(F.col("text")))
        )
        document_anchors = documents.select(
            "doc_id", F.inline(self.anchors(F.col("text")))
        )
        matches = join_lookup(
            document_anchors,
            passage_anchors.withColumnRenamed("position", "offset"),
            ["hash"],
            "inner",
        )
        shift = (F.col("position") - F.col("offset")).alias("shift")
        segments = matches.groupBy("passage_id", "doc_id", shift).agg(
            F.count_distinct("position").alias("n_anchors"),
            F.min("position").alias("first"),
            F.max("position").alias("last"),
        )
        return segments.filter(F.col("n_anchors") >= min_anchors)


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' anchor hashes, ignoring position."""
    hashes = left["hash"], right["hash"]
    return F.size(F.array_intersect(*hashes)) / F.size(F.array_union(*hashes))


def format_fingerprint(anchors: Column) -> Column:
    """Format a fingerprint's hashes as comma-separated hex values, preserving their order."""
    return F.array_join(F.transform(anchors["hash"], lambda value: F.hex(value)), ",")


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once rather than per array element `func` visits."""
    return F.transform(F.array(value), lambda bound_value: func(bound_value))[0]


def _window_starts(tokens: Column, length: int) -> Column:
    last_start = F.size(tokens) - length
    return F.when(last_start >= 0, F.sequence(F.lit(0), last_start)).otherwise(
        F.array().cast("array<int>")
    )


def _hash_window(tokens: Column, start: Column, length: int) -> Column:
    return F.xxhash64(*(tokens[start + offset] for offset in range(length)))


def _make_anchor(position: Column, hash_value: Column) -> Column:
    return F.struct(position.alias("position"), hash_value.alias("hash"))
