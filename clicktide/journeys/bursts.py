"""Detect likely bots from bursts in a visitor's hit rate."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktide.functions.clock import MINUTE_MS, slot
from clicktide.functions.measures import PURCHASE, is_action
from clicktide.functions.text import filled
from clicktide.operators.joins import join_lookup
from clicktide.sources import tables

MIN_BURST_HITS = 20


def find_bursts(
    records: DataFrame, min_hits: int = MIN_BURST_HITS, window_ms: int = MINUTE_MS
) -> DataFrame:
    """Find visitors reaching `min_hits` in a sliding window, with their first and peak burst times.

    Time is split into buckets as long as the window. The window ending at a hit covers the hits
    so far in its bucket, plus those at a later offset in the previous bucket. Each visitor and
    bucket can therefore be counted independently, from at most two rows per millisecond.
    """
    hits = records.filter(filled("visitor"))
    candidates = (
        hits.groupBy("visitor")
        .agg(
            F.count("*").alias("hits"),
            F.count_if(is_action(PURCHASE)).alias("purchase_count"),
        )
        .filter(F.col("hits") >= min_hits)
    )
    is_previous_bucket = F.col("shift") == 1
    count = F.col("count")
    bucket_window = Window.partitionBy(
        "visitor", slot("event_ms", window_ms) + F.col("shift")
    )
    running_window = bucket_window.orderBy(F.pmod("event_ms", F.lit(window_ms)))
    rate = F.sum(F.when(is_previous_bucket, count).otherwise(0)).over(
        bucket_window
    ) + F.sum(F.when(is_previous_bucket, -count).otherwise(count)).over(running_window)
    peak = F.min(F.struct(-F.col("rate"), "event_ms"))
    return (
        join_lookup(hits, candidates, ["visitor"], "left_semi")
        .groupBy("visitor", "event_ms")
        .count()
        .withColumn("shift", F.explode(F.lit([0, 1])))
        .withColumn("rate", rate)
        .filter(~is_previous_bucket & (F.col("rate") >= min_hits))
        .groupBy("visitor")
        .agg(
            F.max("rate").alias("peak_rate"),
            peak["event_ms"].alias("peak_ms"),
            F.min("event_ms").alias("first_flag_ms"),
        )
        .join(candidates, "visitor")
    )


def burst_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely scrapers: visitors with 20 or more hits within a minute."""
    return find_bursts(tables.weblog_records(spark, data_dir))
