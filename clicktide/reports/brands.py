"""Activity and reach per brand."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktide.functions.clock import DAY_MS, integer_divide, timestamp_day
from clicktide.functions.measures import (
    action_counts,
    exact_visitors,
    sums,
    visitor_sketch,
)
from clicktide.functions.text import filled
from clicktide.operators.rollup import expand_rollup_levels
from clicktide.operators.spread import join_lookup_balanced, estimate_task_count
from clicktide.sources import tables

# Brand and day have low cardinality, so sketches can use higher precision than the speed layer's.
REACH_SKETCH_BITS = 14


def _with_brands(
    activities: DataFrame, products: DataFrame, num_partitions: int, how: str
) -> DataFrame:
    """Add `brand` with a skew-aware join, since a hot product has too many hits for one task."""
    return join_lookup_balanced(
        activities,
        products,
        "product",
        ["visitor", "timestamp_hour"],
        num_partitions,
        how,
    )


def compute_brand_totals(activities: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up counts and exact visitors by brand and day. Unlisted products have a null brand."""
    num_partitions = estimate_task_count(activities)
    visit_key = ("brand", "timestamp_day", "visitor")
    visits = (
        _with_brands(activities, products, num_partitions, "left")
        .select("brand", timestamp_day(), "visitor", "action")
        .repartition(num_partitions, *visit_key)
        .groupBy(*visit_key)
        .agg(*action_counts())
    )
    # Partition by visitor so that no rollup level needs a shuffle to deduplicate visitors.
    levels = expand_rollup_levels(
        visits.repartition(num_partitions, "visitor"), "brand"
    )
    return levels.groupBy("level", "brand", "timestamp_day").agg(
        *sums(), exact_visitors()
    )


def estimate_brand_reach(
    activities: DataFrame, products: DataFrame, window_days: int = 7
) -> DataFrame:
    """Estimate each brand's unique visitors per day and over the `window_days` ending that day."""
    branded = products.filter(F.col("brand").isNotNull())
    day = integer_divide("timestamp_day", DAY_MS)
    rolling_window = (
        Window.partitionBy("brand").orderBy(day).rangeBetween(1 - window_days, 0)
    )
    rolling_sketch = F.hll_union_agg("visitor_sketch").over(rolling_window)
    return (
        _with_brands(
            activities.filter(filled("visitor")),
            branded,
            estimate_task_count(activities),
            "inner",
        )
        .groupBy("brand", timestamp_day())
        .agg(visitor_sketch(REACH_SKETCH_BITS))
        .select(
            "brand",
            "timestamp_day",
            F.hll_sketch_estimate("visitor_sketch").alias("day_visitors"),
            F.hll_sketch_estimate(rolling_sketch).alias("week_visitors"),
        )
    )


def brand_day_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return action counts and exact unique visitors by brand and day, with all subtotals."""
    return compute_brand_totals(
        tables.master_activity(spark, data_dir), tables.product_list(spark, data_dir)
    )


def brand_weekly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's estimated unique visitors per day and over the trailing seven days."""
    return estimate_brand_reach(
        tables.master_activity(spark, data_dir), tables.product_list(spark, data_dir)
    )
