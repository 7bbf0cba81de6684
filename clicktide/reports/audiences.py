"""Traffic source, audience overlap and cohort retention reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktide.functions.clock import DAY_MS, integer_divide, timestamp_day
from clicktide.functions.measures import INTERNAL, PURCHASE, is_action
from clicktide.functions.text import filled, null_if_empty
from clicktide.operators.joins import join_lookup, broadcast_if_small, collect_bounded
from clicktide.sources import tables

MAX_SOURCES = 1000
# 65,536 retained hashes: 0.4% standard error, and exact for smaller audiences.
AUDIENCE_SKETCH_BITS = 16


def list_external_sources(referrers: DataFrame) -> list[str]:
    """Return the manually maintained referrers, except the internal one, in code point order."""
    rows = collect_bounded(referrers, MAX_SOURCES, "listed referrers")
    return sorted({row.referrer for row in rows} - {INTERNAL})


def build_channel_report(activities: DataFrame, referrers: DataFrame) -> DataFrame:
    """Count daily hits, visitors and buyers for each external channel.

    A visitor with any purchase on a day counts as a buyer in every channel they used that day.
    `referrers` must have one row per known source.
    """
    lookup = broadcast_if_small(
        referrers.select("referrer", F.col("referrer").alias("listed"))
    )
    channel = F.when(~filled("referrer"), "(none)").when(
        F.col("referrer") != INTERNAL, F.coalesce("listed", F.lit("(unlisted)"))
    )
    visitor_day_window = Window.partitionBy("timestamp_day", "visitor")
    daily_hits = F.sum("hits").over(Window.partitionBy("timestamp_day"))
    return (
        join_lookup(activities, lookup, ["referrer"])
        .groupBy(
            timestamp_day(),
            null_if_empty("visitor").alias("visitor"),
            channel.alias("channel"),
        )
        .agg(
            F.count("*").alias("hits"),
            F.count_if(is_action(PURCHASE)).alias("purchases"),
        )
        .withColumn("bought", F.sum("purchases").over(visitor_day_window) > 0)
        .filter(F.col("channel").isNotNull())
        .groupBy("timestamp_day", "channel")
        .agg(
            F.sum("hits").alias("hits"),
            F.count("visitor").alias("visitors"),
            F.count(F.when(F.col("bought"), F.col("visitor"))).alias("buyers"),
        )
        .withColumn("hit_share", F.col("hits") / daily_hits)
        .select("timestamp_day", "channel", "hits", "hit_share", "visitors", "buyers")
    )


def estimate_audience_overlap(activities: DataFrame, referrers: DataFrame) -> DataFrame:
    """Estimate audience sizes and shared visitors for each pair of known external sources.

    Builds one theta sketch per source in a single pass. Unlike HyperLogLog, theta sketches support
    intersection. Only the sketches are joined, and their number is bounded by the referrer list.
    """
    sources = list_external_sources(referrers)
    sketches = (
        activities.filter(filled("visitor") & F.col("referrer").isin(sources))
        .groupBy("referrer")
        .agg(F.theta_sketch_agg("visitor", AUDIENCE_SKETCH_BITS))
    )
    pair_candidates = F.filter(
        F.lit(sources).cast("array<string>"), lambda name: name > F.col("referrer_a")
    )
    size_a = F.theta_sketch_estimate("a")
    size_b = F.theta_sketch_estimate("b")
    intersection_size = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return (
        sketches.toDF("referrer_a", "a")
        .withColumn("referrer_b", F.explode(pair_candidates))
        .join(sketches.toDF("referrer_b", "b"), "referrer_b")
        .select(
            "referrer_a",
            "referrer_b",
            size_a.alias("visitors_a"),
            size_b.alias("visitors_b"),
            F.least(intersection_size, size_a, size_b).alias("shared_visitors"),
        )
    )


def compute_cohort_retention(activities: DataFrame) -> DataFrame:
    """Compute daily active visitors, buyers and retention for cohorts defined by first-seen day."""
    day_number = integer_divide("timestamp_day", DAY_MS) - integer_divide(
        "cohort_day", DAY_MS
    )
    return (
        activities.filter(filled("visitor"))
        .groupBy("visitor", timestamp_day())
        .agg(F.count_if(is_action(PURCHASE)).alias("purchases"))
        .withColumn(
            "cohort_day", F.min("timestamp_day").over(Window.partitionBy("visitor"))
        )
        .groupBy("cohort_day", day_number.alias("day_number"))
        .agg(
            F.count("*").alias("active_visitors"),
            F.count_if(F.col("purchases") > 0).alias("buyers"),
        )
        # The whole cohort is active on day 0, so the maximum equals the cohort size.
        .withColumn(
            "cohort_size",
            F.max("active_visitors").over(Window.partitionBy("cohort_day")),
        )
        .withColumn("retention", F.col("active_visitors") / F.col("cohort_size"))
        .select(
            "cohort_day",
            "day_number",
            "cohort_size",
            "active_visitors",
            "buyers",
            "retention",
        )
    )


def referrer_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily hits, visitors and buyers for each external traffic source."""
    return build_channel_report(
        tables.master_activity(spark, data_dir), tables.referrer_list(spark, data_dir)
    )


def referrer_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the estimated number of shared visitors for each pair of traffic sources."""
    return estimate_audience_overlap(
        tables.master_activity(spark, data_dir), tables.referrer_list(spark, data_dir)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visitor retention in the master dataset by first-seen day."""
    return compute_cohort_retention(tables.master_activity(spark, data_dir))
