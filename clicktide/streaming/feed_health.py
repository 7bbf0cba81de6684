"""Health metrics for each partition of the live feed."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktide.functions.clock import HOUR_MS, broker_ms, floor_to_unit
from clicktide.functions.lines import inspect_messages
from clicktide.functions.measures import sums
from clicktide.schemas import PARTITION_KEY
from clicktide.sources import tables
from clicktide.storage.stream_table import StreamTable
from clicktide.streaming.job import StreamJob
from clicktide.streaming.replay import replay

FEED_HEALTH_TABLE = "feed_health"
VOLUME_COLUMNS = ("row_count", "valid_rows", "value_bytes")


def monitor_feed(messages: DataFrame, job: StreamJob) -> StreamTable:
    """Start publishing `feed_health`, with one row per Kafka partition and arrival hour.

    Distinct offsets are counted exactly using one bit each, in a bitmap per 32,768-offset block.
    Blocks also spread a skewed partition across tasks. Each batch writes its own blocks and the
    table merges them, so the query is stateless and messages may arrive out of order.
    """
    offset = F.col("msg_offset")
    message_stats = inspect_messages(messages).select(
        *PARTITION_KEY,
        floor_to_unit(broker_ms(), HOUR_MS).alias("arrival_hour"),
        F.bitmap_bucket_number(offset).alias("block"),
        F.bitmap_bit_position(offset).alias("bit"),
        F.lit(1).alias("row_count"),
        F.col("reason").isNull().cast("int").alias("valid_rows"),
        F.zeroifnull(F.octet_length("msg_value")).alias("value_bytes"),
        offset.alias("lowest"),
        offset.alias("highest"),
    )
    summarize = partial(_aggregate_offset_blocks, seen=F.bitmap_construct_agg("bit"))
    merge = partial(_aggregate_offset_blocks, seen=F.bitmap_or_agg("seen"))
    table = job.table(
        FEED_HEALTH_TABLE,
        summarize(message_stats).schema,
        merge,
        split_by="arrival_hour",
    )
    table.publish(FEED_HEALTH_TABLE, _compute_health_metrics)
    job.start(
        FEED_HEALTH_TABLE,
        message_stats,
        lambda batch_df, batch_id: table.write(summarize(batch_df), batch_id),
    )
    return table


def _aggregate_offset_blocks(rows: DataFrame, seen: Column) -> DataFrame:
    return rows.groupBy(*PARTITION_KEY, "arrival_hour", "block").agg(
        *sums(VOLUME_COLUMNS),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
        seen.alias("seen"),
    )


def _compute_health_metrics(blocks: DataFrame) -> DataFrame:
    distinct_offset_count = F.sum(F.bitmap_count("seen"))
    topic_row_count = F.sum("row_count").over(
        Window.partitionBy("topic", "arrival_hour")
    )
    return (
        blocks.groupBy(*PARTITION_KEY, "arrival_hour")
        .agg(
            *sums(VOLUME_COLUMNS),
            (F.sum("row_count") - distinct_offset_count).alias("redelivered"),
            (F.max("highest") - F.min("lowest") + 1 - distinct_offset_count).alias(
                "missing_offsets"
            ),
        )
        .withColumn("topic_share", F.col("row_count") / topic_row_count)
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, skew, malformed lines, redeliveries and offset gaps per partition and hour."""
    return replay(tables.weblog_messages(spark, data_dir), monitor_feed).view(
        FEED_HEALTH_TABLE
    )
