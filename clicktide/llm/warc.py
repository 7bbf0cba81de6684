"""Read and write WARC archives (ISO 28500) on any file system that Spark supports.

Reads and writes use Spark's text format, with the blank line that ends every record as the line
separator. Spark then handles compression, streams files of any size, and commits output so that a
retried task produces only one file.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from clicktide.llm.batches import Batches, map_batches

CRLF = "\r\n"
BLANK_LINE = b"\r\n\r\n"
RECORD_START = b"\nWARC/"
BATCH_BYTES = 8 * 1024 * 1024

# Limit the rows per archive, because a compressed file is read by a single task.
ROWS_PER_FILE = 20_000

FIELDS_TYPE = pa.map_(pa.string(), pa.string())
RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "start_line": pa.string(),
        "fields": FIELDS_TYPE,
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "damage": pa.string(),
    }
)

_VERSION_PATTERN = re.compile(rb"WARC/[0-9]\.[0-9]+\r\n")
_FOLDED_LINE_PATTERN = re.compile(r"\r\n[ \t]+")


def format_record(headers: Mapping[str, Column | str], block: Column) -> Column:
    """A record with these headers, less those that are null, and its `Content-Length`."""
    fields = {**headers, "Content-Length": F.octet_length(block)}
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value)) for name, value in fields.items()
    )
    return F.concat_ws(CRLF, F.lit("WARC/1.1"), *lines, F.lit(""), block)


def write_records(df: DataFrame, records: Iterable[Column], path: str) -> None:
    """Write gzipped archives to a new folder, keeping each row's non-null `records` adjacent."""
    separator = BLANK_LINE.decode()
    options = {"maxRecordsPerFile": ROWS_PER_FILE, "zlib.compress.level": "BEST_SPEED"}
    writer = df.select(F.concat_ws(separator, *records)).write.options(**options)
    writer.text(path, compression="gzip", lineSep=separator)


def read_records(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> DataFrame:
    """Read the `*.gz` and `*.warc` files at `path` into one `RECORD_SCHEMA` row per record.

    `fields` holds the HTTP headers, or the fields of a metadata record, keyed by lowercase name.
    The payload is the raw content after the HTTP headers, and its SHA-256 digest is computed on
    read. Truncation, an invalid length or a digest mismatch is reported in `damage`; bytes between
    records are skipped. Both file types are streamed.
    """
    chunks = _read_compressed_chunks(spark, path).union(
        _read_uncompressed_chunks(spark, path)
    )
    parse = partial(_parse_files, with_payloads=with_payloads)
    return map_batches(chunks, parse, from_arrow_schema(RECORD_SCHEMA))


def _read_compressed_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read each gzipped file as consecutive rows of bytes. Spark never splits a gzipped file."""
    lines = spark.read.text(path, lineSep=BLANK_LINE.decode(), pathGlobFilter="*.gz")
    chunk = F.concat(F.col("value").cast("binary"), F.lit(BLANK_LINE))
    return lines.select("_metadata.file_path", chunk).toDF("file", "chunk")


def _read_uncompressed_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read each uncompressed file as rows of bytes, restoring split order with a spillable sort.

    A split cannot be parsed on its own, since a payload may itself look like a record. The separator
    must not overlap itself: in a run of blank lines, two splits could disagree on the boundaries.
    """
    lines = spark.read.text(
        path, lineSep=RECORD_START.decode(), pathGlobFilter="*.warc"
    )
    chunks = lines.select(
        F.col("_metadata.file_path").alias("file"),
        F.concat(F.lit(RECORD_START), F.col("value").cast("binary")).alias("chunk"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"),
    )
    sorted_chunks = chunks.repartition("file").sortWithinPartitions(
        "file", "split", "row"
    )
    return sorted_chunks.select("file", "chunk")


def _parse_files(batches: Batches, with_payloads: bool) -> Batches:
    chunks = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    for file, rows in groupby(chunks, itemgetter(0)):
        records, buffered_bytes = [], 0
        for headers, block, error in _split_records(map(itemgetter(1), rows)):
            record = _parse_record(headers, block, error) | {"file": file}
            records.append(record if with_payloads else record | {"payload": None})
            buffered_bytes += len(block) + 1024
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


def _split_records(
    chunks: Iterator[bytes],
) -> Iterator[tuple[dict[str, str], bytes, str | None]]:
    """Split a file into (headers, block, error) by declared length, regardless of block content."""
    buffer = bytearray()

    def read_more() -> bool:
        chunk = next(chunks, None)
        buffer.extend(chunk or b"")
        return chunk is not None

    while True:
        while (header_end := buffer.find(BLANK_LINE)) < 0:
            if not read_more():
                return
        version = _VERSION_PATTERN.search(buffer, 0, header_end + len(CRLF))
        headers = version and _fields(buffer[version.end() : header_end])
        del buffer[: header_end + len(BLANK_LINE)]
        if headers is None:
            continue
        if not re.fullmatch("[0-9]{1,18}", headers.get("content-length", "")):
            yield headers, b"", "no length"
            continue
        length = int(headers["content-length"])
        while len(buffer) < length + len(BLANK_LINE) and read_more():
            pass
        is_terminated = buffer.startswith(BLANK_LINE, length)
        if (
            not is_terminated
            and (next_boundary := buffer.find(BLANK_LINE + b"WARC/")) >= 0
        ):
            length = next_boundary
        yield headers, bytes(buffer[:length]), None if is_terminated else "wrong length"
        del buffer[:length]


def _fields(lines: bytes) -> dict[str, str]:
    """Parse `Name: value` lines, joining the values of a repeated name with commas, as in HTTP."""
    fields = {}
    for line in _FOLDED_LINE_PATTERN.sub(" ", lines.decode(errors="replace")).split(
        CRLF
    ):
        name, colon, value = line.partition(":")
        if colon:
            name, value = name.lower(), value.strip()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _parse_record(headers: dict[str, str], block: bytes, error: str | None) -> dict:
    content_type = headers.get("content-type", "")
    start_line, fields, payload = None, {}, block
    if content_type.startswith("application/http"):
        head, _, payload = block.partition(BLANK_LINE)
        first_line, _, header_lines = head.partition(CRLF.encode())
        start_line = first_line.decode(errors="replace")
        fields = _fields(header_lines)
    elif content_type.startswith("application/warc-fields"):
        fields = _fields(block)

    digest = hashlib.sha256(payload).hexdigest()
    declared_digest = re.fullmatch(
        "sha256:([0-9a-f]{64})", headers.get("warc-payload-digest", "")
    )
    if (
        declared_digest
        and declared_digest[1] != digest
        and headers.get("warc-type") != "revisit"
    ):
        error = error or "wrong digest"
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "target_uri": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "concurrent_to": re.findall("<[^>]*>", headers.get("warc-concurrent-to", "")),
        "refers_to": headers.get("warc-refers-to"),
        "start_line": start_line,
        "fields": fields,
        "payload_bytes": len(payload),
        "payload_digest": digest,
        "payload": payload,
        "damage": error,
    }
