"""Running counts with a strict idle timeout: an expired key restarts from zero."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.clock import broker_ms, format_duration
from clicktide.functions.lines import parse_messages
from clicktide.functions.measures import action_counts
from clicktide.schemas import PRODUCT_HOUR_KEY
from clicktide.sources import tables
from clicktide.streaming.closing import WatermarkedAggregation
from clicktide.streaming.job import StreamJob
from clicktide.streaming.lagging import with_deadline
from clicktide.streaming.replay import replay
from clicktide.streaming.running_views import IDLE_MS


def track_lives(
    messages: DataFrame, job: StreamJob, idle_ms: int = IDLE_MS
) -> WatermarkedAggregation:
    """Start appending per-key sessions to `key_lives` as they close and are evicted from state.

    Sessions use broker time. Any log line extends the session, and a gap longer than `idle_ms`
    closes it.
    """
    lines = parse_messages(messages)
    sessions = (
        job.on_broker_clock(lines)
        .groupBy(
            F.session_window("broker_ts", format_duration(idle_ms)), *PRODUCT_HOUR_KEY
        )
        .agg(
            F.min(broker_ms()).alias("first_ms"),
            F.max(broker_ms()).alias("last_ms"),
            *action_counts(),
        )
    )
    return WatermarkedAggregation(
        job, "key_lives", sessions, with_deadline(lines, broker_ms() + idle_ms)
    )


def speed_idle_timeout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sessions, closed or open, per product and hour in the retained messages."""
    return replay(tables.weblog_messages(spark, data_dir), track_lives).close()
