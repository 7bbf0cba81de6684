"""Hourly counts that are emitted once and never updated."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.frames import union_by_name
from clicktide.functions.clock import HOUR_MS, broker_ms, format_duration
from clicktide.functions.lines import LINE_FIELDS, parse_messages
from clicktide.functions.measures import COUNT_COLUMNS, action_counts, sums
from clicktide.schemas import OFFSET_KEY, PRODUCT_HOUR_KEY
from clicktide.sources import tables
from clicktide.storage.stream_table import StreamTable
from clicktide.streaming.closing import WatermarkedAggregation
from clicktide.streaming.job import StreamJob
from clicktide.streaming.lagging import with_deadline
from clicktide.streaming.replay import replay

GRACE_PERIOD_MS = 2 * HOUR_MS


@dataclass(frozen=True)
class ClosedHours:
    counts: WatermarkedAggregation
    set_aside: StreamTable


def close_hours(messages: DataFrame, job: StreamJob) -> ClosedHours:
    """Start appending hourly product counts to `closed_hours`, two hours after each hour ends.

    Events that arrive after this grace period, or over two hours before their event time, are
    quarantined in `set_aside_lines`. The watermark uses broker time, so a producer whose clock runs
    ahead cannot make other events late.
    """
    closes_after_ms = HOUR_MS + GRACE_PERIOD_MS
    is_late = F.col("timestamp_hour") <= broker_ms() - closes_after_ms
    is_early = F.col("event_ms") > broker_ms() + GRACE_PERIOD_MS
    events = parse_messages(messages).withColumn(
        "reason", F.when(is_late, "late").when(is_early, "early")
    )
    on_time_df = events.filter(F.col("reason").isNull())

    # Of the sliding windows containing an event's arrival time, one ends just as its hour closes.
    arrival_window = F.window(
        "broker_ts", format_duration(2 * closes_after_ms), format_duration(HOUR_MS)
    )
    hourly_counts = (
        job.on_broker_clock(on_time_df)
        .select(arrival_window, *PRODUCT_HOUR_KEY, "action")
        .filter(
            F.unix_millis("window.end") - closes_after_ms == F.col("timestamp_hour")
        )
        .groupBy("window", *PRODUCT_HOUR_KEY)
        .agg(*action_counts())
    )
    quarantined_df = events.filter(F.col("reason").isNotNull()).select(
        *OFFSET_KEY, broker_ms(), *LINE_FIELDS, "timestamp_hour", "reason"
    )
    deadlines = with_deadline(on_time_df, F.col("timestamp_hour") + closes_after_ms)
    aggregation = WatermarkedAggregation(job, "closed_hours", hourly_counts, deadlines)
    return ClosedHours(aggregation, job.append_to("set_aside_lines", quarantined_df))


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return action counts and the number of quarantined events per product and closed hour."""
    outputs = replay(tables.weblog_messages(spark, data_dir), close_hours)
    quarantined_df = outputs.set_aside.read().select(
        *PRODUCT_HOUR_KEY, F.lit(1).alias("set_aside_rows")
    )
    metric_columns = [*COUNT_COLUMNS, "set_aside_rows"]
    combined_df = union_by_name(outputs.counts.close(), quarantined_df).fillna(
        0, metric_columns
    )
    return combined_df.groupBy(*PRODUCT_HOUR_KEY).agg(*sums(metric_columns))
