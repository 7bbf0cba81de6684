"""Scan documents for license texts and notices using patience alignment against templates.

Word bigrams shared by a text and a template identify candidate regions. Each region is aligned with
the template, and its coverage is the fraction of template words that match. Aligning regions
instead of whole texts keeps words unique in long documents, and finds every notice in documents
that contain several. No shuffle is required.
"""

import re
import tomllib
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from importlib.resources import files
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.llm.batches import map_texts
from clicktide.llm.patience import align

MIN_COVERAGE = 0.75

# License categories, ordered from least to most restrictive.
TERMS = (
    "public-domain",
    "permissive",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "reserved",
)

WORD_PATTERN = re.compile(r"[^\W_]+")

FINDING_SCHEMA = "license: string, terms: string, coverage: double, start: bigint, end: bigint, weight: bigint"


class LicenseTemplate:
    """One variant of a license's text.

    Words in [brackets] are required, because they distinguish it from similar licenses.
    """

    def __init__(self, license: str, terms: str, text: str):
        if terms not in TERMS:
            raise ValueError(f"terms must be one of {TERMS}")
        self.license, self.terms = license, terms
        self.words, self.required = [], set()
        for index, part in enumerate(re.split(r"[\[\]]", text)):
            start = len(self.words)
            self.words += _tokenize(part)
            if index % 2:
                self.required.update(range(start, len(self.words)))
        self._counts = Counter(self.words)
        self._seeds = defaultdict(list)
        for position, bigram in enumerate(pairwise(self.words)):
            self._seeds[bigram].append(position)

    def may_match(self, vocabulary: set[str], min_coverage: float) -> bool:
        """Check, before aligning, that all required words exist and `min_coverage` is reachable."""
        if any(self.words[position] not in vocabulary for position in self.required):
            return False
        max_matches = sum(
            count for word, count in self._counts.items() if word in vocabulary
        )
        return max_matches >= min_coverage * len(self.words)

    def regions(self, words: list[str]) -> list[range]:
        """Return the word ranges that may contain the template, based on shared bigrams."""
        bucket_size = len(self.words) // 4 + 1
        buckets = {
            (position - offset) // bucket_size
            for position, bigram in enumerate(pairwise(words))
            for offset in self._seeds.get(bigram, ())
        }
        return [
            range(
                max(bucket - 1, 0) * bucket_size,
                (bucket + 2) * bucket_size + len(self.words) - 1,
            )
            for bucket in sorted(buckets)
        ]


class LicenseFinding(NamedTuple):
    """A template match from `start` to `end`. `weight` is matched minus unmatched word count."""

    license: str
    terms: str
    coverage: float
    start: int
    end: int
    weight: int


def load_standard_templates() -> list[LicenseTemplate]:
    """Load the bundled templates: notices for common licenses, and full texts for short ones."""
    catalog = tomllib.loads(
        (files(__package__) / "licenses.toml").read_text(encoding="utf-8")
    )
    return [
        LicenseTemplate(license, entry["terms"], text)
        for license, entry in catalog.items()
        for text in [*entry["wordings"], f"[SPDX-License-Identifier: {license}]"]
    ]


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Detect licenses in every input row, including duplicates. Empty input returns no rows.

    Returns `doc_id`, the `license` and `coverage` of the highest-weight finding, the most
    restrictive `terms` across all findings, and `findings` by descending weight, with offsets in
    code points. When findings overlap, the one with the higher weight is kept; ties are broken by
    earliest start, then by license name. A text that is null, empty or contains no license has no
    findings, coverage 0, and null `license` and `terms`.
    """
    templates = load_standard_templates() if templates is None else list(templates)
    findings = map_texts(
        documents.sparkSession,
        lambda texts: (find_licenses(text, templates, min_coverage) for text in texts),
        f"array<struct<{FINDING_SCHEMA}>>",
    )
    top_finding = F.get("findings", 0)
    strictest_first = F.array_intersect(F.lit(list(reversed(TERMS))), "findings.terms")
    return documents.select("doc_id", findings.alias("findings")).select(
        "doc_id",
        top_finding["license"].alias("license"),
        F.zeroifnull(top_finding["coverage"]).alias("coverage"),
        F.get(strictest_first, 0).alias("terms"),
        "findings",
    )


def find_licenses(
    text: str, templates: Sequence[LicenseTemplate], min_coverage: float = MIN_COVERAGE
) -> list[LicenseFinding]:
    """Return the non-overlapping license findings in a single text."""
    words = _tokenize(text)
    candidates = set(_find_candidates(words, templates, min_coverage))
    if not candidates:
        return []
    word_spans = [match.span() for match in WORD_PATTERN.finditer(text)]
    covered_positions, findings = set(), []
    for candidate in sorted(candidates, key=lambda c: (-c.weight, c.start, c)):
        if covered_positions.isdisjoint(range(candidate.start, candidate.end)):
            covered_positions.update(range(candidate.start, candidate.end))
            start = word_spans[candidate.start][0]
            end = word_spans[candidate.end - 1][1]
            findings.append(candidate._replace(start=start, end=end))
    return findings


def _find_candidates(
    words: list[str], templates: Sequence[LicenseTemplate], min_coverage: float
) -> Iterator[LicenseFinding]:
    """Yield candidate findings, which may overlap, with `start` and `end` as word offsets."""
    vocabulary = set(words)
    for template in (t for t in templates if t.may_match(vocabulary, min_coverage)):
        n_words = len(template.words)
        for region in template.regions(words):
            region_words = words[region.start : region.stop]
            if not template.may_match(set(region_words), min_coverage):
                continue
            pairs = align(template.words, region_words)
            if (
                len(pairs) >= min_coverage * n_words
                and template.required <= dict(pairs).keys()
            ):
                start = region[pairs[0][1]]
                end = region[pairs[-1][1]] + 1
                n_unmatched = n_words + end - start - 2 * len(pairs)
                coverage = len(pairs) / n_words
                weight = len(pairs) - n_unmatched
                yield LicenseFinding(
                    template.license, template.terms, coverage, start, end, weight
                )


def _tokenize(text: str) -> list[str]:
    return (
        " ".join(WORD_PATTERN.findall(text)).lower().replace("licenc", "licens").split()
    )
