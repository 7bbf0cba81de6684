"""Streaming jobs that emit first occurrences on arrival: deduplicated messages and new visitors.

Spark's `dropDuplicates` keeps an arbitrary row within a batch and cannot extend the state TTL of a
recurring value. These jobs instead store the earliest row of each group as aggregation state,
tagged with its batch timestamp, and emit it only in that batch. A batch retried after a failure has
the same timestamp, so it emits the same rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.frames import union_by_name
from clicktide.functions.clock import (
    MINUTE_MS,
    broker_ms,
    format_duration,
    floor_to_unit,
)
from clicktide.functions.lines import parse_messages
from clicktide.functions.text import filled
from clicktide.schemas import OFFSET_KEY
from clicktide.sources import tables
from clicktide.storage.stream_table import StreamTable
from clicktide.streaming.job import StreamJob
from clicktide.streaming.lagging import with_deadline
from clicktide.streaming.replay import replay

RETRY_HORIZON_MS = 120 * MINUTE_MS


def _stamped(rows: DataFrame, *columns: str) -> DataFrame:
    """Add an `arrival` struct that orders rows by batch timestamp, then by `columns`."""
    return rows.withColumn(
        "arrival", F.struct(F.current_timestamp().alias("batch_ts"), *columns)
    )


def _is_first_seen_in_batch() -> Column:
    return F.col("first.batch_ts") == F.current_timestamp()


def drop_retries(
    messages: DataFrame, job: StreamJob, horizon_ms: int = RETRY_HORIZON_MS
) -> StreamTable:
    """Start a query that drops redeliveries and retries and appends the rest to `unique_messages`.

    A retry has the same topic and value as a message received at most `horizon_ms` earlier, whether
    or not that message was kept. Within a period of that length, only the first message per value
    can be kept, depending on the last one in the previous period. A sliding window over both
    periods stores only these two, and its state is evicted when the window closes.
    """
    window = F.window(
        "broker_ts", format_duration(2 * horizon_ms), format_duration(horizon_ms)
    )
    in_current_period = broker_ms() >= F.unix_millis("window.start") + horizon_ms
    first_ms = F.unix_millis("first.broker_ts")
    previous_ms = F.col("previous_ms")
    non_null_messages = messages.filter(F.col("msg_value").isNotNull())
    deduplicated = (
        job.on_broker_clock(non_null_messages)
        .transform(_stamped, "broker_ts", "kafka_partition", "msg_offset")
        .select(window, "topic", "msg_value", "broker_ts", "arrival")
        .groupBy("msg_value", "topic", "window")
        .agg(
            F.min(F.when(in_current_period, F.col("arrival"))).alias("first"),
            F.max(F.when(~in_current_period, broker_ms())).alias("previous_ms"),
        )
        .filter(
            _is_first_seen_in_batch()
            & (previous_ms.isNull() | (first_ms - previous_ms > horizon_ms))
        )
        .select(
            "topic",
            "first.kafka_partition",
            "first.msg_offset",
            first_ms.alias("broker_ms"),
            "msg_value",
        )
    )
    deadlines = with_deadline(
        non_null_messages, floor_to_unit(broker_ms(), horizon_ms) + horizon_ms
    )
    return job.append_to(
        "unique_messages", deduplicated, mode="update", deadlines=deadlines
    )


def find_new_visitors(
    messages: DataFrame, job: StreamJob, master: DataFrame
) -> StreamTable:
    """Start appending the first log line of each visitor not in `master` to `new_visitors`.

    The first batch seeds the state with the known visitors, so later batches look up only their own
    visitors instead of joining against the full history.
    """
    known_visitors = job.pinned(
        "known_visitors", lambda: master.select("visitor").dropna().distinct()
    )
    seed_rows = job.spark.readStream.schema("visitor string").parquet(
        known_visitors.path
    )
    detail_columns = ("referrer", "page", "product")
    # Seed rows have a null arrival time, so they sort first.
    new_visitors = (
        union_by_name(parse_messages(messages).filter(filled("visitor")), seed_rows)
        .transform(_stamped, "broker_ts", *OFFSET_KEY, *detail_columns)
        .groupBy("visitor")
        .agg(F.min("arrival").alias("first"))
        .filter(_is_first_seen_in_batch() & F.col("first.broker_ts").isNotNull())
        .select("visitor", "first.*")
        .select("visitor", broker_ms().alias("first_seen_ms"), *detail_columns)
    )
    return job.append_to("new_visitors", new_visitors, mode="update")


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained messages with redeliveries and producer retries removed."""
    return replay(tables.weblog_messages(spark, data_dir), drop_retries).read()


def stream_new_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first retained log line of each visitor not in the master dataset."""
    master = tables.master_activity(spark, data_dir)
    return replay(
        tables.weblog_messages(spark, data_dir), find_new_visitors, master=master
    ).read()
