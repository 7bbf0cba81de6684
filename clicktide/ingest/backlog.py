"""Consumer lag metrics: backlog size and message wait times at the broker."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.frames import record, union_by_name
from clicktide.functions.clock import HOUR_MS, MINUTE_MS, broker_ms, floor_to_unit, slot
from clicktide.functions.measures import sums
from clicktide.operators.running import (
    POSITIONS_PER_BLOCK,
    RunningAggregate,
    running_in_blocks,
)
from clicktide.schemas import PARTITION_KEY, OFFSET_KEY
from clicktide.sources import tables
from clicktide.storage.scratch import materialize


def compute_message_wait_times(
    messages_df: DataFrame, offset_ranges_df: DataFrame
) -> DataFrame:
    """Return one row per message with its arrival (`broker_ms`) and consumption (`passed_ms`) time.

    `passed_ms` is the time of the earliest batch that ends after the message's offset, but never
    before the message's arrival; it is null if there is no such batch. To avoid a range join, batch
    end offsets are unioned with the messages, and a running minimum in descending offset order
    finds the batch.
    """
    batch_ends_df = offset_ranges_df.select(
        *PARTITION_KEY,
        F.col("until_offset").alias("msg_offset"),
        F.unix_millis("batch_ts").alias("batch_ms"),
        F.lit(False).alias("is_message"),
    )
    arrivals_df = messages_df.select(
        *OFFSET_KEY, broker_ms(), F.lit(True).alias("is_message")
    ).distinct()
    running_min_df = running_in_blocks(
        union_by_name(batch_ends_df, arrivals_df),
        PARTITION_KEY,
        ["msg_offset", "is_message", "batch_ms"],
        slot("msg_offset", POSITIONS_PER_BLOCK),
        reached_ms=RunningAggregate(F.min, F.col("batch_ms"), backward=True),
    )
    consumed_ms = F.when(
        F.col("reached_ms").isNotNull(), F.greatest("reached_ms", "broker_ms")
    )
    return running_min_df.filter("is_message").select(
        *OFFSET_KEY, "broker_ms", consumed_ms.alias("passed_ms")
    )


def backlog_by_hour(wait_times_df: DataFrame) -> DataFrame:
    """Aggregate consumer lag per partition and hour.

    Reports arrived and consumed message counts, peak and ending backlog, and maximum wait time.
    """
    arrival_event = record(ms=F.col("broker_ms"), arrived=1, passed=0)
    consumption_event = record(ms=F.col("passed_ms"), arrived=0, passed=1)
    wait_ms = F.when(F.col("passed") == 1, F.col("ms") - F.col("broker_ms"))
    event_counts_df = (
        wait_times_df.select(
            *PARTITION_KEY,
            "broker_ms",
            F.inline(F.array(arrival_event, consumption_event)),
        )
        .filter(F.col("ms").isNotNull())
        .groupBy(*PARTITION_KEY, "ms")
        .agg(*sums(["arrived", "passed"]), F.max(wait_ms).alias("wait_ms"))
    )
    backlog_delta = F.col("arrived") - F.col("passed")
    hour_ms = floor_to_unit("ms", HOUR_MS)
    backlog_df = running_in_blocks(
        materialize(event_counts_df, "moments"),
        PARTITION_KEY,
        ["ms"],
        slot("ms", MINUTE_MS),
        backlog=RunningAggregate(F.sum, backlog_delta),
    )
    # The backlog before an event counts toward the same hour, unless the event is on the boundary.
    previous_backlog = F.when(F.col("ms") > hour_ms, F.col("backlog") - backlog_delta)
    return backlog_df.groupBy(*PARTITION_KEY, hour_ms.alias("hour_ms")).agg(
        *sums(["arrived", "passed"]),
        F.max(F.greatest("backlog", previous_backlog)).alias("peak_backlog"),
        F.max_by("backlog", "ms").alias("end_backlog"),
        F.max("wait_ms").alias("max_wait_ms"),
    )


def consumer_backlog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly consumer backlog and wait times for the retained messages."""
    messages_df = tables.weblog_messages(spark, data_dir)
    return backlog_by_hour(
        compute_message_wait_times(messages_df, tables.offset_ranges(spark, data_dir))
    )
