"""Test patience alignment properties and license detection on notices in synthetic text."""

from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from clicktide.llm.licenses import (
    LicenseTemplate,
    find_licenses,
    scan_licenses,
    load_standard_templates,
)
from clicktide.llm.patience import align, longest_increasing_subsequence
from clicktide.llm.queries import document_licenses
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, PROSE, documents
from tests.support import row_multiset

TEMPLATES = load_standard_templates()
WORDS = st.lists(st.sampled_from("abcdefg"), max_size=14)


def names(text):
    return sorted(match.license for match in find_licenses(text, TEMPLATES))


@given(st.permutations(range(7)))
def test_increasing_subsequence_has_maximum_length(values):
    subsequence = longest_increasing_subsequence(list(enumerate(values)))
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(subsequence))
    assert all(
        list(candidate) != sorted(candidate)
        for candidate in combinations(values, len(subsequence) + 1)
    )


@given(WORDS, WORDS)
def test_alignment_pairs_equal_words_in_order(left, right):
    pairs = align(left, right)
    assert all(left[a] == right[b] for a, b in pairs)
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(pairs))
    assert len(align(left, left)) == len(left)


def test_alignment_matches_repeated_words_after_splitting_on_anchors():
    pairs = align("x the y cat z the w".split(), "the cat sat on the mat".split())
    assert pairs == [(1, 0), (3, 1), (5, 4)]


def test_each_template_matches_only_its_own_license():
    for template in TEMPLATES:
        notice = " ".join(template.words)
        text = f"{PROSE}.\n{notice.upper()}\n{PROSE}"
        (match,) = find_licenses(text, TEMPLATES)
        assert (match.license, match.coverage) == (template.license, 1)
        assert text[match.start : match.end].lower() == notice


def test_edited_license_coverage_is_fraction_of_template_words_retained():
    words = max(
        (template.words for template in TEMPLATES if template.license == "MIT"), key=len
    )
    edited = [*words[:20], "by", "Made", "Up", "Ltd", *words[30:]]
    (match,) = find_licenses("\n * ".join(edited), TEMPLATES)
    assert (match.license, match.coverage) == ("MIT", (len(words) - 10) / len(words))
    assert names(" ".join(sorted(words))) == names(" ".join(words[:40])) == []


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("All rights reserved. " * 3, ["LicenseRef-All-Rights-Reserved"] * 3),
        (f"MIT Licence. {LONG_TEXT} Under CC BY-NC 4.0", ["CC-BY-NC-4.0", "MIT"]),
        ("Distributed under the Apache License (version 2)", ["Apache-2.0"]),
        ("Released under the Imaginary License, at MIT.", []),
        ("All seats are reserved, and rights are not.", []),
    ],
    ids=["repeated", "far apart", "reworded", "unknown", "scattered"],
)
def test_detects_all_notices_without_false_positives(text, expected):
    assert names(text) == expected


def test_edge_case_rows_have_no_license(odd, nothing):
    scanned = scan_licenses(odd)
    assert row_multiset(scanned, "license", "coverage", "terms") == {
        (None, 0.0, None): len(EDGE_CASE_ROWS)
    }
    assert scan_licenses(nothing).isEmpty()


def test_scan_reports_highest_weight_license_and_most_restrictive_terms(spark):
    custom_template = LicenseTemplate("House", "reserved", "For [staff] only")
    docs = documents(spark, [(1, "Released under the MIT License. For staff only.")])
    (row,) = scan_licenses(docs, [*TEMPLATES, custom_template]).collect()
    assert (row.license, row.terms, len(row.findings)) == ("MIT", "reserved", 2)


def test_report_detects_notices_in_sample_corpus(spark, data_dir, sample):
    keywords = {
        "Apache-2.0": "apache",
        "CC-BY-NC-4.0": "by-nc",
        "GPL-3.0": "gnu general",
        "LicenseRef-All-Rights-Reserved": "rights reserved",
        "MIT": "mit license",
    }
    report = document_licenses(spark, data_dir("sf0.01"))
    for row in report.join(sample("documents", "sf0.01"), "doc_id").collect():
        assert row.licenses == ",".join(
            name for name in keywords if keywords[name] in row.text.lower()
        )
