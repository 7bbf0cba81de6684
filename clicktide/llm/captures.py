"""Read and write WARC captures: the request, response and metadata records of a single fetch."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.frames import both_ways
from clicktide.llm.corpus import sanitize_text
from clicktide.llm.warc import CRLF, format_record, read_records, write_records
from clicktide.operators.joins import (
    join_lookup,
    join_lookup_salted,
    broadcast_if_few_rows,
)
from clicktide.storage.scratch import materialize

# Below this size, storing a duplicate payload is cheaper than writing a revisit record.
MIN_REVISIT_BYTES = 100

# Row limit for broadcasting revisits. At two digests per row, this is about 20 MB.
BROADCAST_REVISITS = 100_000

# Record types that hold the result of a fetch, and the WARC revisit profile for duplicate payloads.
OUTCOMES = ("response", "revisit", "resource")
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group the output of `read_records` into one nested row per capture.

    Returns `capture_id`, `target_uri`, the `response` (or revisit, or resource), and the arrays
    `requests` and `metadata`, sorted by record id. Two records are linked if either references the
    other in `WARC-Concurrent-To`, even across files. A request is assigned to its response, and
    metadata to its response or request; if several captures match, the lowest id is used. An
    unmatched record forms a capture with a null `response`. Records are deduplicated by id, and
    those with a null id or another type, such as `warcinfo`, are dropped.
    """
    kind = F.col("record_type")
    rank = (
        F.when(kind.isin(*OUTCOMES), 0)
        .when(kind == "request", 1)
        .when(kind == "metadata", 2)
    )
    ranked = records.select(
        "record_id", rank.alias("rank"), F.struct("*").alias("record")
    )
    ranked = materialize(ranked.dropna().dropDuplicates(["record_id"]), "records")

    references = ranked.select(
        "record_id", F.explode("record.concurrent_to").alias("partner")
    )
    links = both_ways(references, "record_id", "partner")
    assigned = ranked.filter("rank = 0").select(
        "record_id", F.col("record_id").alias("capture_id")
    )
    for current_rank in (1, 2):
        capture_lookup = assigned.withColumnRenamed("record_id", "partner")
        candidates = join_lookup(links, capture_lookup, ["partner"], "inner")
        matches = candidates.groupBy("record_id").agg(
            F.min("capture_id").alias("capture_id")
        )
        joined = ranked.filter(F.col("rank") == current_rank).join(
            matches, "record_id", "left"
        )
        joined = joined.select("record_id", F.coalesce("capture_id", "record_id"))
        assigned = materialize(assigned.union(joined), "captured")

    def collect_by_rank(target_rank: int) -> Column:
        group = F.collect_list(F.when(F.col("rank") == target_rank, F.col("record")))
        return F.array_sort(
            group, lambda a, b: F.when(a.record_id < b.record_id, -1).otherwise(1)
        )

    return (
        ranked.join(assigned, "record_id")
        .groupBy("capture_id")
        .agg(
            F.min_by("record.target_uri", F.struct("rank", "record_id")).alias(
                "target_uri"
            ),
            F.get(collect_by_rank(0), 0).alias("response"),
            collect_by_rank(1).alias("requests"),
            collect_by_rank(2).alias("metadata"),
        )
    )


def archive_pages(
    pages: DataFrame,
    path: str,
    request: Column | None = None,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one WARC capture per (`page_id`, `url`, `html`) row to a new directory.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id gets a
    response record, and the others get revisit records that reference it. Null html is treated as
    empty, a null url becomes `about:blank`, and null ids sort last. Record ids are derived from the
    three columns, so duplicate rows produce duplicate records that are read back as one capture.
    The page id is stored in a metadata record. A request record is written where `request`, the
    raw HTTP request, is not null. `fetched_at` defaults to the current time.
    """
    keyed = pages.select(
        "page_id",
        _target_uri().alias("uri"),
        sanitize_text("html").alias("payload"),
        F.lit(request).cast("string").alias("request"),
    )
    keyed = keyed.withColumn("digest", F.sha2("payload", 256)).withColumn(
        "capture", F.sha2(F.concat_ws(" ", "digest", "uri", "page_id"), 256)
    )
    eligible = keyed.filter(F.octet_length("payload") >= min_revisit_bytes)
    eligible = materialize(eligible.select("page_id", "digest", "capture"), "digests")
    original = F.min(F.struct(F.isnull("page_id"), "page_id", "capture"))[
        "capture"
    ].alias("original")
    duplicates = (
        eligible.groupBy("digest")
        .agg(original, F.count("*").alias("pages"))
        .filter("pages > 1")
    )
    revisits = join_lookup_salted(
        eligible, duplicates, ["digest"], spread_by=["capture"], how="inner"
    )
    revisits = (
        revisits.filter("capture != original").select("capture", "original").distinct()
    )
    revisits = broadcast_if_few_rows(
        materialize(revisits, "revisits"), BROADCAST_REVISITS
    )

    warc_date = (
        f"{(fetched_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    write_records(
        join_lookup(keyed, revisits, ["capture"]), _build_page_records(warc_date), path
    )


def read_page_catalog(spark: SparkSession, path: str) -> DataFrame:
    """List the pages written by `archive_pages`, resolving each revisit to its original response.

    Returns `page_id`, `payload_bytes` and `payload_digest` of the full payload, `record_type`,
    `refers_to` (the original page id, for revisits), `target_uri` and `request_line`, if present.
    """
    captures = assemble_captures(read_records(spark, path, with_payloads=False))
    pages = captures.filter(F.col("response").isNotNull()).select(
        F.get("metadata", 0)["fields"]["page-id"].try_cast("bigint").alias("page_id"),
        F.coalesce("response.refers_to", "capture_id").alias("stored_in"),
        "response.record_type",
        "response.payload_bytes",
        "response.payload_digest",
        "target_uri",
        F.get("requests", 0)["start_line"].alias("request_line"),
    )
    pages = materialize(pages, "pages")
    payload_cols = ["payload_bytes", "payload_digest"]
    is_revisit = F.col("record_type") == "revisit"
    originals = pages.filter(~is_revisit).select(
        "stored_in", F.col("page_id").alias("owner"), *payload_cols
    )
    return join_lookup_salted(
        pages.drop(*payload_cols), originals, ["stored_in"], spread_by=["page_id"]
    ).select(
        "page_id",
        *payload_cols,
        "record_type",
        F.when(is_revisit, F.col("owner")).alias("refers_to"),
        "target_uri",
        "request_line",
    )


def _target_uri() -> Column:
    """Make the url safe for a header by encoding spaces and stripping control characters."""
    escaped = F.regexp_replace(
        F.replace("url", F.lit(" "), F.lit("%20")), r"[\x00-\x1F\x7F]", ""
    )
    return F.coalesce(F.nullif(escaped, F.lit("")), F.lit("about:blank"))


def _make_record_id(capture_col: str, record_type: str) -> Column:
    """Build a name-based UUID, or null if `capture_col` is null."""
    digest = F.md5(F.concat(capture_col, F.lit(record_type)))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_page_records(warc_date: str) -> list[Column]:
    def build_record(
        record_type: str, content_type: str, block: Column, headers: dict
    ) -> Column:
        common_headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _make_record_id("capture", record_type),
            "WARC-Date": warc_date,
            "WARC-Target-URI": F.col("uri"),
            "Content-Type": content_type,
        }
        return format_record(common_headers | headers, block)

    is_revisit = F.col("original").isNotNull()
    response_headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, IDENTICAL_PAYLOAD),
        "WARC-Refers-To": _make_record_id("original", "response"),
    }
    link_headers = {"WARC-Concurrent-To": _make_record_id("capture", "response")}

    response = F.concat(
        F.lit(
            f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "
        ),
        F.octet_length("payload"),
        F.lit(CRLF * 2),
        F.when(is_revisit, "").otherwise(F.col("payload")),
    )
    metadata = F.concat_ws("", F.lit("page-id: "), "page_id", F.lit(CRLF))
    request = build_record(
        "request", "application/http; msgtype=request", F.col("request"), link_headers
    )
    return [
        F.when(F.col("request").isNotNull(), request),
        build_record(
            "response", "application/http; msgtype=response", response, response_headers
        ),
        build_record("metadata", "application/warc-fields", metadata, link_headers),
    ]
