"""Detect and redact personally identifiable information (PII) using anchor expansion.

A single Aho-Corasick pass finds every anchor in a text: at-signs, URL schemes, digits and keywords.
Parsers inspect only the text around each anchor, so runtime is linear in the text length. No
shuffle is required.
"""

from collections import defaultdict
from functools import cache
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.llm.batches import map_texts
from clicktide.llm.pii_parsers import PII_KINDS, PiiKind

SPAN_KINDS = [
    f"{prefix}{kind.name}" for prefix in ("", "adjoining_") for kind in PII_KINDS
]


class Span(NamedTuple):
    """A PII match with code point offsets `start` (inclusive) and `end` (exclusive)."""

    kind: str
    start: int
    end: int


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Return `doc_id` and the detected PII `spans` for every input row, including duplicates.

    Spans are sorted by kind in `SPAN_KINDS` order, then by start. Spans of the same kind never
    overlap: the leftmost candidate consumes its characters even if it fails validation. Spans of
    different kinds may overlap. Null or empty text has no spans, and empty input returns no rows.
    """
    schema = "array<struct<kind: string, start: bigint, end: bigint>>"
    spans = map_texts(
        documents.sparkSession, lambda texts: map(find_spans, texts), schema
    )
    return documents.select("doc_id", spans.alias("spans"))


def redact_personal_data(documents: DataFrame) -> DataFrame:
    """Return all rows with each PII span in `text` replaced by a placeholder such as `[EMAIL]`.

    Overlapping spans are merged into one placeholder, labeled with the earliest span's kind. Null
    text stays null. If an `n_chars` column exists, it is recomputed for redacted rows.
    """
    redacted_text = map_texts(
        documents.sparkSession, lambda texts: map(_redact_text, texts), "string"
    )
    rows = documents.select(F.struct("*").alias("row"), redacted_text.alias("cleaned"))
    row = F.col("row").withField("text", F.coalesce("cleaned", "row.text"))
    if "n_chars" in documents.columns:
        length = F.length("cleaned").cast(documents.schema["n_chars"].dataType)
        row = row.withField("n_chars", F.coalesce(length, "row.n_chars"))
    return rows.select(row.alias("row")).select("row.*")


def find_spans(text: str) -> list[Span]:
    """Return the PII spans found in `text`."""
    spans = []
    last_end_by_kind = dict.fromkeys(SPAN_KINDS, 0)
    # Lowercasing bytes affects only A-Z, so character offsets are preserved.
    for last_index, (length, kinds) in _build_anchor_automaton().iter(
        text.encode().lower().decode()
    ):
        anchor = last_index + 1 - length
        for kind in kinds:
            floor = last_end_by_kind[kind.name]
            if anchor >= floor and (bounds := kind.parse(text, anchor, floor)):
                start, end = bounds
                last_end_by_kind[kind.name] = end
                spans += _validate_candidate(kind, text[start:end], start)
    return sorted(spans, key=lambda span: SPAN_KINDS.index(span.kind))


def _validate_candidate(kind: PiiKind, candidate: str, offset: int) -> list[Span]:
    if kind.is_valid(candidate):
        return [Span(kind.name, offset, offset + len(candidate))]
    valid_bounds = kind.salvage(candidate)
    return [
        Span(f"adjoining_{kind.name}", offset + start, offset + end)
        for start, end in valid_bounds
    ]


def _redact_text(text: str) -> str | None:
    """Return the redacted text, or None if it has no PII to avoid serializing it back to Spark."""
    parts, cursor = [], 0
    for span in sorted(find_spans(text), key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]]) if parts else None


@cache
def _build_anchor_automaton() -> ahocorasick.Automaton:
    kinds_by_anchor = defaultdict(list)
    for kind in PII_KINDS:
        for anchor in kind.anchors:
            kinds_by_anchor[anchor].append(kind)
    automaton = ahocorasick.Automaton()
    for anchor, kinds in kinds_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), kinds))
    automaton.make_automaton()
    return automaton
