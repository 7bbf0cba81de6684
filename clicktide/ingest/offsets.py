"""Consumer offset reports: batch replay, gap and overlap detection, and consumer lag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.frames import union_by_name
from clicktide.functions.clock import DAY_MS, broker_ms, slot
from clicktide.functions.lines import parse_messages
from clicktide.operators.joins import join_lookup, broadcast_if_small, join_ranges
from clicktide.operators.running import (
    RunningAggregate,
    count_in_ranges,
    running_in_blocks,
)
from clicktide.schemas import PARTITION_KEY, OFFSET_KEY
from clicktide.sources import tables
from clicktide.storage.master import saved_offsets


def _distinct_offset_ranges(ranges: DataFrame) -> DataFrame:
    batch_ms = F.unix_millis("batch_ts").alias("batch_ms")
    return ranges.select(
        batch_ms, *PARTITION_KEY, "from_offset", "until_offset"
    ).distinct()


def replay_ranges(ranges: DataFrame, messages: DataFrame) -> DataFrame:
    """Rebuild each recorded batch's activities from the retained messages.

    Ranges and messages are deduplicated. A message read by two batches appears in both.
    """
    fields = ("timestamp_hour", "action", "visitor", "product")
    activities = parse_messages(messages).select(*OFFSET_KEY, *fields).distinct()
    batch_activities = join_ranges(
        activities,
        _distinct_offset_ranges(ranges),
        PARTITION_KEY,
        "msg_offset",
        "from_offset",
        "until_offset",
    )
    return batch_activities.select(
        "batch_ms", *OFFSET_KEY, "from_offset", "until_offset", *fields
    )


def find_offset_gaps_and_overlaps(ranges: DataFrame, messages: DataFrame) -> DataFrame:
    """Find batches that do not start at the highest previous end offset of their partition.

    A 'gap' skipped the offsets from `first_offset` up to `end_offset`; an 'overlap' read them
    again. The `messages` column counts the retained messages in that range.
    """
    start = F.col("from_offset")
    end = F.col("until_offset")
    max_previous_end = F.col("reached")
    with_previous_end = running_in_blocks(
        _distinct_offset_ranges(ranges),
        PARTITION_KEY,
        ["batch_ms"],
        slot("batch_ms", DAY_MS),
        reached=RunningAggregate(F.max, end, inclusive=False),
    )
    is_gap = start > max_previous_end
    anomalies = with_previous_end.filter(start != max_previous_end).select(
        *PARTITION_KEY,
        "batch_ms",
        F.when(is_gap, "gap").otherwise("overlap").alias("kind"),
        F.least(start, max_previous_end).alias("first_offset"),
        F.when(is_gap, start)
        .otherwise(F.least(max_previous_end, end))
        .alias("end_offset"),
    )
    offsets = messages.select(*OFFSET_KEY).distinct()
    with_counts = count_in_ranges(
        anomalies, offsets, PARTITION_KEY, "msg_offset", "first_offset", "end_offset"
    )
    return with_counts.withColumnRenamed("points", "messages")


def compute_consumer_lag(master: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each partition's resume offset, backlog, and whether any unread messages expired."""
    resume_offsets = broadcast_if_small(saved_offsets(master))
    offset = F.col("msg_offset")
    saved_offset = F.col("saved_offset")
    is_pending = saved_offset.isNull() | (offset >= saved_offset)
    # Union in the saved offsets so that partitions without messages are still reported.
    offsets = union_by_name(
        join_lookup(
            messages.select(*OFFSET_KEY, broker_ms()), resume_offsets, PARTITION_KEY
        ),
        resume_offsets,
    )
    return offsets.groupBy(*PARTITION_KEY, "saved_offset").agg(
        F.min(offset).alias("earliest_offset"),
        (F.max(offset) + 1).alias("end_offset"),
        F.count_distinct(F.when(is_pending, offset)).alias("pending_messages"),
        F.min(F.when(is_pending, F.col("broker_ms"))).alias("oldest_pending_ms"),
        F.coalesce(saved_offset < F.min(offset), F.lit(False)).alias("expired"),
    )


def offset_range_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activities of every recorded batch, with the batch's offset range."""
    return replay_ranges(
        tables.offset_ranges(spark, data_dir), tables.weblog_messages(spark, data_dir)
    )


def offset_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset ranges that the consumer skipped or reread, with affected message counts."""
    return find_offset_gaps_and_overlaps(
        tables.offset_ranges(spark, data_dir), tables.weblog_messages(spark, data_dir)
    )


def resume_offsets_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far the master dataset lags behind the broker in each partition."""
    return compute_consumer_lag(
        tables.master_activity(spark, data_dir), tables.weblog_messages(spark, data_dir)
    )
