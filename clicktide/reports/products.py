"""Hourly and overall product performance reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktide.frames import record
from clicktide.functions.clock import HOUR_MS, integer_divide
from clicktide.functions.measures import (
    COUNT_COLUMNS,
    PAGE_VIEW,
    action_counts,
    is_action,
    sums,
    views_per_purchase,
)
from clicktide.operators.joins import join_lookup
from clicktide.operators.ranking import top_per_group
from clicktide.operators.running import RunningAggregate, with_running_range_partitioned
from clicktide.plans.batch_layer import LOOK_BACK_MS, count_hourly_actions, hourly_views
from clicktide.schemas import PRODUCT_HOUR_KEY
from clicktide.sources import tables

BASELINE_HOURS = 24
SPIKE_MIN_VIEWS = 5
SPIKE_SHARE_OF_BASELINE = 0.25
# Cumulative purchase percentage cutoffs for sales classes A and B.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def _drop_null_products(activities: DataFrame) -> DataFrame:
    return activities.filter(F.col("product").isNotNull())


def rank_by_views_per_purchase(activities: DataFrame) -> DataFrame:
    """Rank products within each hour by page views per purchase, lowest first.

    Ranks come from a histogram of the ratios, which stays small regardless of the product count.
    """
    purchases = F.col("purchase_count")
    page_views = F.col("page_view_count")
    hourly = (
        count_hourly_actions(_drop_null_products(activities))
        .drop("add_to_cart_count")
        .withColumn("under_exposed", views_per_purchase(page_views, purchases))
    )
    histogram_key = ("timestamp_hour", "under_exposed")
    cumulative_count = F.sum("count").over(
        Window.partitionBy(histogram_key[0]).orderBy(histogram_key[1])
    )
    ranks = (
        hourly.filter(purchases > 0)
        .groupBy(*histogram_key)
        .count()
        .select(
            *histogram_key,
            (cumulative_count - F.col("count") + 1).cast("int").alias("rank"),
        )
    )
    product_window = Window.partitionBy("product")
    overall_ratio = views_per_purchase(
        F.sum(page_views).over(product_window), F.sum(purchases).over(product_window)
    )
    return (
        join_lookup(
            hourly.withColumn("overall_under_exposed", overall_ratio),
            ranks,
            histogram_key,
        )
        .withColumn("exposure_rank", F.when(purchases > 0, F.col("rank")))
        .drop("rank")
    )


def rank_best_sellers(activities: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` products per hour by purchases, then add-to-carts, then page views."""
    sort_order = [*map(F.desc, COUNT_COLUMNS), "product"]
    hourly = hourly_views(_drop_null_products(activities))
    ranked = top_per_group(hourly, ["timestamp_hour"], sort_order, top_n)
    return ranked.select(
        "timestamp_hour", "place", "product", *COUNT_COLUMNS, "unique_visitors"
    )


def detect_view_spikes(activities: DataFrame) -> DataFrame:
    """Find hours in which a product's page views reach at least 25% of its previous 24-hour total.

    Hours without views count as zero. Deriving the baseline from sums and sums of squares avoids
    having to fill in the missing hours.
    """
    views = F.col("page_view_count")
    total = F.col("total")
    sum_squares = F.col("squares")
    hour = integer_divide("timestamp_hour", HOUR_MS)
    baseline_window = (
        Window.partitionBy("product").orderBy(hour).rangeBetween(-BASELINE_HOURS, -1)
    )
    decimal_views = views.cast("decimal(16,0)")
    mean = total.cast("double") / BASELINE_HOURS
    stddev = F.sqrt(sum_squares * BASELINE_HOURS - total * total) / BASELINE_HOURS
    return (
        _drop_null_products(activities)
        .filter(is_action(PAGE_VIEW))
        .groupBy(*PRODUCT_HOUR_KEY)
        .agg(F.count("*").alias("page_view_count"))
        .withColumn(
            "total", F.coalesce(F.sum(decimal_views).over(baseline_window), F.lit(0))
        )
        .withColumn(
            "squares",
            F.coalesce(
                F.sum(decimal_views * decimal_views).over(baseline_window), F.lit(0)
            ),
        )
        .filter((views >= SPIKE_MIN_VIEWS) & (views >= total * SPIKE_SHARE_OF_BASELINE))
        .select(
            *PRODUCT_HOUR_KEY,
            views,
            mean.alias("baseline_mean"),
            stddev.alias("baseline_stddev"),
            ((views - mean) / F.greatest(stddev, F.lit(1.0))).alias("score"),
        )
    )


def compute_rolling_metrics(
    activities: DataFrame, look_back_ms: int = LOOK_BACK_MS
) -> DataFrame:
    """Compute rolling action counts and exact unique visitors for each product and active hour.

    Each visit emits +1 at its hour and -1 when it leaves the window or the visitor's next visit
    supersedes it. The distinct visitor count is the running sum of these deltas, which avoids
    duplicating rows across overlapping windows or collecting sets of visitors.
    """
    look_back_hours = look_back_ms // HOUR_MS
    hour, is_visit = F.col("hour"), F.col("is_visit")
    next_visit = F.lead(hour).over(
        Window.partitionBy("product", "visitor").orderBy(hour)
    )
    visitor_delta = F.col("visitor").isNotNull().cast("int")
    deltas = F.array(
        record(hour=hour, is_visit=True, step=visitor_delta),
        record(hour=F.col("exit"), is_visit=False, step=-visitor_delta),
    )
    hourly = (
        _drop_null_products(activities)
        .groupBy(
            "product",
            "visitor",
            integer_divide("timestamp_hour", HOUR_MS).alias("hour"),
        )
        .agg(*action_counts())
        .withColumn("exit", F.least(next_visit, hour + look_back_hours + 1))
        .select("product", *COUNT_COLUMNS, F.inline(deltas))
        .withColumns({name: F.when(is_visit, F.col(name)) for name in COUNT_COLUMNS})
        .groupBy("product", "hour")
        .agg(*sums([*COUNT_COLUMNS, "step"]), F.bool_or(is_visit).alias("is_visit"))
    )
    cumulative_window = Window.partitionBy("product").orderBy(hour)
    rolling_window = cumulative_window.rangeBetween(-look_back_hours, 0)
    return (
        hourly.withColumns(
            {name: F.sum(name).over(rolling_window) for name in COUNT_COLUMNS}
        )
        .withColumn("unique_visitors", F.sum("step").over(cumulative_window))
        .filter(is_visit)
        .select(
            "product",
            (hour * HOUR_MS).alias("timestamp_hour"),
            *COUNT_COLUMNS,
            "unique_visitors",
        )
    )


def assign_abc_classes(activities: DataFrame, products: DataFrame) -> DataFrame:
    """Return every catalog product with its action totals and its ABC class by purchases."""
    purchases = F.col("purchase_count")
    purchases_before = F.col("purchases_before")
    totals = activities.groupBy("product").agg(
        *action_counts(), F.max("timestamp_hour").alias("last_hour")
    )
    catalog_totals = (
        products.select("product")
        .join(totals, "product", "left")
        .fillna(0, list(COUNT_COLUMNS))
    )
    cumulative = with_running_range_partitioned(
        catalog_totals.withColumn("best_first", -purchases),
        keys=[],
        order=["best_first", "product"],
        up_to=RunningAggregate(F.sum, purchases),
        from_here=RunningAggregate(F.sum, purchases, backward=True),
    )
    total_purchases = purchases_before + F.col("from_here")
    sales_class = (
        F.when(F.col("last_hour").isNull(), "unseen")
        .when(purchases == 0, "unsold")
        .when(purchases_before * 100 < total_purchases * CLASS_A_PERCENT, "A")
        .when(purchases_before * 100 < total_purchases * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return cumulative.withColumn("purchases_before", F.col("up_to") - purchases).select(
        "product",
        *COUNT_COLUMNS,
        "last_hour",
        purchases_before,
        sales_class.alias("sales_class"),
    )


def under_exposed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products ranked within each hour by fewest page views per purchase."""
    return rank_by_views_per_purchase(tables.master_activity(spark, data_dir))


def top_products_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products for each hour."""
    return rank_best_sellers(tables.master_activity(spark, data_dir))


def product_view_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which a product's page views spiked above its 24-hour baseline."""
    return detect_view_spikes(tables.master_activity(spark, data_dir))


def rolling_six_hour_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling metrics with a six-hour look-back for each product and active hour."""
    return compute_rolling_metrics(tables.master_activity(spark, data_dir))


def catalog_sales_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog products classified by their contribution to total purchases."""
    return assign_abc_classes(
        tables.master_activity(spark, data_dir), tables.product_list(spark, data_dir)
    )
