"""Delays from event time to broker arrival, used to tune the state timeout and batch lookback."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.clock import (
    HOUR_MS,
    MINUTE_MS,
    broker_ms,
    saturating_subtract,
    floor_to_unit,
    slot,
)
from clicktide.functions.lines import parse_messages
from clicktide.operators.running import RunningAggregate, running_in_blocks
from clicktide.sources import tables


def profile_delays(messages_df: DataFrame) -> DataFrame:
    """Compute line counts and exact delay quantiles per topic and arrival hour.

    Quantiles come from a cumulative histogram to avoid sorting an hour's lines in a single task.
    """
    group_keys = ("topic", "arrival_hour")
    delay, line_count = F.col("delay"), F.col("lines")
    histogram_df = (
        parse_messages(messages_df)
        .groupBy(
            "topic",
            floor_to_unit(broker_ms(), HOUR_MS).alias("arrival_hour"),
            saturating_subtract(broker_ms(), "event_ms").alias("delay"),
        )
        .agg(F.count("*").alias("lines"))
    )
    cumulative_df = running_in_blocks(
        histogram_df,
        group_keys,
        ["delay"],
        slot(delay, MINUTE_MS),
        up_to=RunningAggregate(F.sum, line_count),
        from_here=RunningAggregate(F.sum, line_count, backward=True),
    )

    def count_lines_where(condition: Column) -> Column:
        return F.sum(F.when(condition, line_count).otherwise(0))

    def percentile(percent: int) -> Column:
        total = F.col("up_to") + F.col("from_here") - line_count
        return F.min(F.when(F.col("up_to") * 100 >= total * percent, delay))

    return cumulative_df.groupBy(*group_keys).agg(
        F.sum(line_count).alias("line_count"),
        count_lines_where(delay < 0).alias("early_lines"),
        count_lines_where(delay > 2 * HOUR_MS).alias("over_2h"),
        count_lines_where(delay > 6 * HOUR_MS).alias("over_6h"),
        percentile(50).alias("p50_ms"),
        percentile(99).alias("p99_ms"),
        F.max(delay).alias("max_ms"),
    )


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delay statistics for the retained messages, per topic and arrival hour."""
    return profile_delays(tables.weblog_messages(spark, data_dir))
