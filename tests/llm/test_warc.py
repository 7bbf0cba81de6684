"""Test WARC parsing of hand-built archives, and round trips. Sites and corruption are synthetic."""

import gzip
import random
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from clicktide.llm.captures import archive_pages, assemble_captures
from clicktide.llm.queries import archived_pages
from clicktide.llm.warc import read_records
from tests.support import row_multiset, multiset_of, make_df

PAGE_SCHEMA = "page_id bigint, url string, html string, digest int, original int"
HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nServer: made\r\n up\r\n\r\n"
WARC_LIKE_HTML = "<p>é</p>\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\r\n" * 3


def record(record_type, record_id, block=b"", concurrent=(), length=None, extra=()):
    content_type = {"metadata": "application/warc-fields"}.get(
        record_type, "application/http"
    )
    lines = [
        "WARC/1.0",
        *(
            f"WARC-Type: {record_type}",
            f"warc-record-id: <{record_id}>",
            f"Content-Type: {content_type}",
        ),
        *(f"WARC-Concurrent-To: <{concurrent_id}>" for concurrent_id in concurrent),
        *(f"WARC-Target-URI: http://example.org/{record_id}", *extra),
        f"Content-Length: {len(block) if length is None else length}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def pages(spark, rows):
    return make_df(spark, PAGE_SCHEMA, [(*row, 0, 0) for row in rows])


def test_preserves_binary_payloads_in_uncompressed_and_per_record_gzip_files(
    spark, tmp_path
):
    rng = random.Random(1)
    payloads = [
        bytes(rng.choices(b"\r\n\r\n\x00\xff", k=size))
        for size in (*range(40), 300_000)
    ]
    records = [
        record("response", n, HTTP_HEADERS + payload)
        for n, payload in enumerate(payloads)
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))

    rows = read_records(spark, str(tmp_path)).collect()
    assert Counter(bytes(row.payload) for row in rows) == Counter(payloads * 2)
    metadata = {(row.start_line, row.fields["server"], row.damage) for row in rows}
    assert metadata == {("HTTP/1.1 200 OK", "made up", None)}


def test_reads_uncompressed_records_across_split_boundaries(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 211)
    payloads = [
        b"\nWARC/" * 250,
        b"\r\n" * 450,
        WARC_LIKE_HTML.encode(),
        record("response", "inner"),
    ]
    records = [
        record("response", n, HTTP_HEADERS + payload)
        for n, payload in enumerate(payloads)
    ]
    for name in ("a.warc", "b.warc"):
        (tmp_path / name).write_bytes(b"".join(records))
    (tmp_path / "empty.warc").touch()

    rows = read_records(session, str(tmp_path)).collect()
    assert Counter(bytes(row.payload) for row in rows) == Counter(payloads * 2)
    assert {row.damage for row in rows} == {None}


@pytest.mark.parametrize(
    ("name", "encode"), [("a.warc.gz", gzip.compress), ("a.warc", bytes)]
)
def test_flags_corrupt_records_and_reads_adjacent_records(
    spark, tmp_path, name, encode
):
    records = [
        record("response", "unmeasured", HTTP_HEADERS + b"body", length="many"),
        b"stray bytes" + record("response", "sound", HTTP_HEADERS + b"body"),
        record("response", "overlong", HTTP_HEADERS, length=10**9),
        record(
            "response",
            "altered",
            HTTP_HEADERS,
            extra=[f"WARC-Payload-Digest: sha256:{'0' * 64}"],
        ),
        record("response", "cut", HTTP_HEADERS + b"a longer body")[:-12],
    ]
    (tmp_path / name).write_bytes(encode(b"".join(records)))
    assert dict(
        read_records(spark, str(tmp_path)).select("record_id", "damage").collect()
    ) == {
        "<unmeasured>": "no length",
        "<sound>": None,
        "<overlong>": "wrong length",
        "<altered>": "wrong digest",
        "<cut>": "wrong length",
    }


def test_assembles_captures_across_files_regardless_of_reference_direction(
    spark, tmp_path
):
    file_a_records = [
        record("warcinfo", "info"),
        record("response", "r1", HTTP_HEADERS + b"one"),
        record("request", "q2"),
        record("metadata", "m2b", b"via: feed\r\n", concurrent=["q2"]),
        record("request", "q3", concurrent=["lost"]),
    ]
    file_b_records = [
        record("request", "q1", concurrent=["r1"]),
        record("response", "r1", HTTP_HEADERS + b"one"),
        record("revisit", "r2", HTTP_HEADERS, concurrent=["q2", "m2a"]),
        record("metadata", "m2a"),
        record("metadata", "m3", concurrent=["q3"]),
        record("response", "r4", HTTP_HEADERS, concurrent=["r1"]),
    ]
    for name, records in (("a.warc", file_a_records), ("b.warc", file_b_records)):
        (tmp_path / name).write_bytes(b"".join(records))

    captures = sorted(assemble_captures(read_records(spark, str(tmp_path))).collect())
    capture_records = [[row.response, *row.requests, *row.metadata] for row in captures]
    assert [
        [rec and rec.record_id for rec in records] for records in capture_records
    ] == [
        [None, "<q3>", "<m3>"],
        ["<r1>", "<q1>"],
        ["<r2>", "<q2>", "<m2a>", "<m2b>"],
        ["<r4>"],
    ]
    assert captures[1].response.payload == b"one"
    assert captures[2].target_uri == "http://example.org/r2"
    assert captures[2].metadata[1].fields == {"via": "feed"}


def test_written_archives_have_correct_content_lengths_and_deduplicated_payloads(
    spark, tmp_path
):
    rows = [(n, "http://example.org/a b\r\nX: y", WARC_LIKE_HTML) for n in (1, 2)]
    archive_pages(
        pages(spark, rows), str(tmp_path / "out"), F.lit("GET / HTTP/1.1\r\n\r\n")
    )
    remaining = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("out/*.gz")
    )
    assert remaining.count(WARC_LIKE_HTML.encode()) == 1

    type_counts = Counter()
    while remaining:
        header_bytes, remaining = remaining.split(b"\r\n\r\n", 1)
        version, *lines = header_bytes.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        remaining = remaining[int(headers["Content-Length"]) :]
        assert (
            version == "WARC/1.1"
            and "X" not in headers
            and remaining.startswith(b"\r\n\r\n")
        )
        type_counts[headers["WARC-Type"]] += 1
        remaining = remaining[4:]
    assert type_counts == {"request": 2, "response": 1, "revisit": 1, "metadata": 2}


def test_edge_case_pages_round_trip_with_payloads_and_revisit_references(
    spark, tmp_path
):
    url = "http://example.org/"
    large = "é" * 50
    small = "x" * 99
    huge = "long page " * 900_000
    rows = [
        *(
            (5, url, large),
            (3, None, large),
            (3, None, large),
            (9, "", large),
            (None, url, large),
        ),
        *(
            (1, url, small),
            (2, url, small),
            (4, url, None),
            (6, url, ""),
            (7, url, WARC_LIKE_HTML),
        ),
        (8, url, huge),
    ]
    pages(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))

    def make_expected_row(page_id, html):
        payload = (html or "").encode()
        is_revisit = html == large and page_id != 3
        outcome = ("revisit", 3) if is_revisit else ("response", None)
        return page_id, len(payload), sha256(payload).hexdigest(), *outcome

    catalog_df = archived_pages(spark, str(tmp_path))
    assert row_multiset(catalog_df, *catalog_df.columns[:5]) == multiset_of(
        *{make_expected_row(n, html) for n, _, html in rows}
    )


def test_empty_input_returns_empty_catalog(spark, tmp_path):
    pages(spark, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert archived_pages(spark, str(tmp_path)).isEmpty()
