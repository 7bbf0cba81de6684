"""Test anchor-based PII detection against full-text regexes. All PII and secrets are synthetic."""

import time
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clicktide.llm.pii import find_personal_data, find_spans, redact_personal_data
from clicktide.llm.queries import COUNTED_KINDS, personal_data_spans
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import row_multiset, multiset_of

FRAGMENTS = [
    *"@.+- ()aZé😀0159_",
    *(
        "255",
        "256",
        "1.2.3.4",
        "a@b.c",
        ".com",
        "4111 1111 1111 1111",
        "+1 (555) 010-9999",
        "0000",
    ),
]


def extract_pii(text):
    return [(kind, text[start:end]) for kind, start, end in find_spans(text)]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_anchor_expansion_matches_full_text_scan(text):
    spans = [span for span in find_spans(text) if span.kind in COUNTED_KINDS]
    assert spans == plain.find_base_pii_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "😀 to Ann.Lee+x@mail.example.org.",
            [("email", "Ann.Lee+x@mail.example.org")],
        ),
        ("from 192.0.2.17, not 192.0.2.256", [("ip", "192.0.2.17")]),
        ("ann [at] example [dot] org", [("spelt_email", "ann [at] example [dot] org")]),
        ("4111 1111 1111 1111 12 2031", [("adjoining_card", "4111 1111 1111 1111")]),
        ("+1 555 010-9999 20250317-0900", [("adjoining_phone", "+1 555 010-9999")]),
        ("host 2001:db8::8a2e:370:7334 is up", [("ipv6", "2001:db8::8a2e:370:7334")]),
        ("ftp://ann:hunter2@localhost/files", [("url_login", "ann:hunter2")]),
        ("<a href=tel:555-010-0199>", [("dialled", "555-010-0199")]),
        ("lives at 12 Made Up Street in town", [("street", "12 Made Up Street")]),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 please",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("Social Security number 123-45-6789", [("ssn", "123-45-6789")]),
        ("Account no. 00123456 is closed", [("account", "00123456")]),
        ('api_key = "notreal12345"', [("secret", "notreal12345")]),
    ],
)
def test_detects_each_pii_type_with_exact_span(text, expected):
    assert extract_pii(text) == expected


@pytest.mark.parametrize(
    "text",
    [
        "Meet @ noon, at 12:30:45, on 2025-03-17; see https://example.org/a@b and std::vector.",
        "IBAN GB83 WEST 1234 5698 7654 32 and 4111 1111 1111 1112 fail their checksums.",
        "Take into account 12 reasons: the secret: patience. A token gesture down the road.",
        "SSN 000-12-3456 was never issued, and version 1.2.3 is out.",
    ],
)
def test_no_false_positives_on_pii_like_text(text):
    assert extract_pii(text) == []


@pytest.mark.parametrize(
    "unit", ["1", "1.", "a@", "+1 ", "a:", "token=", "://", " st.", "ssn"]
)
def test_repeated_anchors_are_scanned_in_linear_time(unit):
    start_time = time.process_time()
    find_spans(unit * 60_000)
    assert time.process_time() - start_time < 5


def test_edge_case_rows_have_no_spans_and_are_unchanged_by_redaction(odd, nothing):
    assert [row.spans for row in find_personal_data(odd).collect()] == [[]] * len(
        EDGE_CASE_ROWS
    )
    assert row_multiset(redact_personal_data(odd)) == row_multiset(odd)
    assert (
        find_personal_data(nothing).isEmpty()
        and redact_personal_data(nothing).isEmpty()
    )


def test_redaction_merges_overlapping_spans_and_updates_length(spark):
    rows = [(1, "é a@192.0.2.1 or +1 (555) 010-9999.", 35), (2, "clean", None)]
    redacted = redact_personal_data(documents(spark, rows, "n_chars bigint"))
    assert row_multiset(redacted, "text", "n_chars") == multiset_of(
        ("é [EMAIL] or [PHONE].", 21), ("clean", None)
    )


def test_sample_report_digests_match_full_text_scan(spark, data_dir, sample):
    texts = dict(sample("documents").select("doc_id", "text").collect())
    rows = personal_data_spans(spark, data_dir("sf0.001")).collect()
    assert len(rows) == len(texts) and any(row.n_email for row in rows)
    for row in rows:
        spans = plain.find_base_pii_spans(texts[row.doc_id])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row.base_sha256 == sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in COUNTED_KINDS
        )
