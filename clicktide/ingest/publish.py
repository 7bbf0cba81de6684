"""Serialize typed web server records as log lines for the ingest job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.frames import union_by_name
from clicktide.functions.clock import HOUR_MS, truncate_to_unit
from clicktide.functions.lines import (
    LINE_FIELDS,
    inspect_lines,
    format_line,
    filter_valid_lines,
)
from clicktide.functions.text import filled, strip_trailing_newline
from clicktide.schemas import TEXT_FIELDS
from clicktide.sources import tables
from clicktide.sources.log_files import read_log_lines
from clicktide.sources.messages import KAFKA_SCHEME
from clicktide.storage.scratch import create_scratch_folder


def encode_records(records: DataFrame) -> DataFrame:
    """Add the serialized `line`, or a `refusal` reason if the record would not round-trip.

    The format has no escaping. A record with a tab or line break in a field is rejected as
    'separator'. One without a product, whose line would be a field short, is 'no_product'.
    """
    has_separator = F.concat_ws("", *TEXT_FIELDS).rlike(r"[\t\r\n]")
    reject_reason = F.when(has_separator, "separator").when(
        ~filled("product"), "no_product"
    )
    line = F.when(F.col("refusal").isNull(), F.concat(format_line(), F.lit("\n")))
    return records.withColumn("refusal", reject_reason).withColumn("line", line)


def kafka_sink_options(destination: str) -> dict[str, str]:
    """Build Spark's Kafka sink options from a `kafka://host:port/topic` URI."""
    servers, _, topic = destination.removeprefix(KAFKA_SCHEME).partition("/")
    if not topic:
        raise ValueError(f"{destination} names no topic")
    return {"kafka.bootstrap.servers": servers, "topic": topic, "kafka.acks": "all"}


def publish_records(
    records: DataFrame, destination: str, rejects_path: str
) -> DataFrame:
    """Write log lines to a new directory of text files or to `kafka://host:port/topic`.

    Rejected records are written with their reason to a new Parquet table at `rejects_path`.
    Returns the line or rejection reason for every record.
    """
    encoded = encode_records(records)
    is_accepted = F.col("refusal").isNull()
    encoded.filter(~is_accepted).select(
        "record_id", *LINE_FIELDS, "refusal"
    ).write.parquet(rejects_path)

    lines = encoded.filter(is_accepted).select(F.col("line").alias("value"))
    if destination.startswith(KAFKA_SCHEME):
        lines.write.format("kafka").options(**kafka_sink_options(destination)).save()
    else:
        lines.select(strip_trailing_newline("value")).write.text(
            destination, lineSep="\n"
        )
    return encoded.select("record_id", "line", "refusal")


def audit_delivery(records: DataFrame, lines: DataFrame) -> DataFrame:
    """Count source records, rejected records and valid published `lines` per hour.

    `intact` is true if the parsed lines match the accepted records. Both sides are reduced to an
    hourly checksum, which avoids shuffling individual rows.
    """
    hour = truncate_to_unit("event_ms", HOUR_MS).alias("timestamp_hour")
    checksum = F.xxhash64(format_line()).cast("decimal(28,0)")
    is_accepted = F.col("refusal").isNull()
    source_checksums = encode_records(records).select(
        hour,
        is_accepted.alias("accepted"),
        F.when(is_accepted, checksum).otherwise(0).alias("checksum"),
    )
    parsed_checksums = filter_valid_lines(inspect_lines(lines, F.col("line"))).select(
        hour, (-checksum).alias("checksum")
    )
    return (
        union_by_name(source_checksums, parsed_checksums)
        .groupBy("timestamp_hour")
        .agg(
            F.count("accepted").alias("records"),
            F.count_if(~F.col("accepted")).alias("refused"),
            F.count_if(F.col("accepted").isNull()).alias("delivered"),
            (F.sum("checksum") == 0).alias("intact"),
        )
    )


def weblog_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the typed log as text files and return each record's line or rejection reason."""
    output = create_scratch_folder(spark, "published")
    records = tables.weblog_records(spark, data_dir)
    return publish_records(records, (output / "lines").path, (output / "refused").path)


def publish_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the typed log, read the files back and reconcile them with the source per hour."""
    output = create_scratch_folder(spark, "published")
    records = tables.weblog_records(spark, data_dir)
    destination = output / "lines"
    publish_records(records, destination.path, (output / "refused").path)
    return audit_delivery(records, read_log_lines(destination))
