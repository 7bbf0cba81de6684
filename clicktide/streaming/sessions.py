"""Streaming sessionization of visitor activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.clock import HOUR_MS, broker_ms, format_duration
from clicktide.functions.lines import parse_messages
from clicktide.functions.measures import action_counts
from clicktide.functions.text import filled
from clicktide.operators.sessions import SESSION_GAP_MS
from clicktide.sources import tables
from clicktide.streaming.closing import WatermarkedAggregation
from clicktide.streaming.job import StreamJob
from clicktide.streaming.lagging import with_deadline
from clicktide.streaming.replay import replay

CLOCK_TOLERANCE_MS = 2 * HOUR_MS


def filter_timely_hits(messages: DataFrame) -> DataFrame:
    """Return the log lines that have a visitor and an event time within two hours of broker time."""
    within_tolerance = F.col("event_ms").between(
        broker_ms() - CLOCK_TOLERANCE_MS, broker_ms() + CLOCK_TOLERANCE_MS
    )
    return parse_messages(messages).filter(filled("visitor") & within_tolerance)


def with_event_time_watermark(hits: DataFrame, job: StreamJob) -> DataFrame:
    """Add `event_ts` and a watermark that drops no hits within the clock skew tolerance.

    The maximum event time may be two hours ahead of broker time and the next hit two hours behind
    it, so the watermark delay covers skew in both directions.
    """
    timestamped = hits.withColumn("event_ts", F.timestamp_millis("event_ms"))
    return timestamped.withWatermark(
        "event_ts", format_duration(2 * CLOCK_TOLERANCE_MS + job.slack_ms)
    )


def build_sessions(messages: DataFrame, job: StreamJob) -> WatermarkedAggregation:
    """Start appending sessions to `live_sessions` once no late hit can extend or merge them."""
    hits = filter_timely_hits(messages)
    sessions = (
        with_event_time_watermark(hits, job)
        .groupBy(
            F.session_window("event_ts", format_duration(SESSION_GAP_MS)), "visitor"
        )
        .agg(
            F.min("event_ms").alias("start_ms"),
            F.max("event_ms").alias("end_ms"),
            F.count("*").alias("hits"),
            *action_counts(),
        )
    )
    deadlines = with_deadline(hits, F.col("event_ms") + SESSION_GAP_MS)
    return WatermarkedAggregation(job, "live_sessions", sessions, deadlines)


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions in the retained messages, including those still open at end of input."""
    return replay(tables.weblog_messages(spark, data_dir), build_sessions).close()
