"""Product demand models: next-day page view forecasts and smoothed conversion rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.clock import DAY_MS, HOUR_MS, WEEK_MS, is_hour_in_range, utc_ms
from clicktide.functions.measures import COUNTED_ACTIONS, PAGE_VIEW, PURCHASE, is_action
from clicktide.operators.joins import collect_bounded
from clicktide.schemas import PRODUCT_HOUR_KEY
from clicktide.sources import tables
from clicktide.storage.scratch import materialize

# Minimum and maximum weight, in hits, of the site-wide prior in a product's smoothed rate.
PRIOR_HITS_BOUNDS = (1.0, 100_000.0)


def _forecast_site_views(history: DataFrame, start_ms: int, end_ms: int) -> list[float]:
    """Forecast site-wide page views for each of the 24 hours starting at `end_ms`.

    The hourly profile is estimated from all days. Daily volume is the mean over matching weekdays
    with traffic, falling back to all days if there are none.
    """
    hourly_totals = history.groupBy("timestamp_hour").agg(F.sum("page_view_count"))
    views_by_hour = dict(
        collect_bounded(
            hourly_totals, (end_ms - start_ms) // HOUR_MS, "hours of history"
        )
    )
    views_by_day = {
        day: [views_by_hour.get(hour, 0) for hour in range(day, day + DAY_MS, HOUR_MS)]
        for day in range(end_ms - DAY_MS, start_ms - 1, -DAY_MS)
    }
    baseline_days = [
        day
        for day in views_by_day
        if (end_ms - day) % WEEK_MS == 0 and any(views_by_day[day])
    ] or list(views_by_day)
    daily_volume = sum(sum(views_by_day[day]) for day in baseline_days) / len(
        baseline_days
    )
    hourly_profile = [sum(views) for views in zip(*views_by_day.values())]
    return [
        daily_volume * views / max(sum(hourly_profile), 1) for views in hourly_profile
    ]


def forecast_views(activities: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    """Return forecast and actual page views per product and hour for the day starting at `end_ms`.

    The site-wide forecast is allocated by each product's share of historical views. Each product's
    peak hour is capped so that a one-off traffic spike does not inflate its share.
    """
    views = F.col("page_view_count")
    hourly = (
        activities.filter(is_action(PAGE_VIEW) & F.col("product").isNotNull())
        .filter(is_hour_in_range(start_ms, end_ms + DAY_MS))
        .groupBy(*PRODUCT_HOUR_KEY)
        .agg(F.count("*").alias("page_view_count"))
    )
    hourly = materialize(hourly, "hourly")
    history = hourly.filter(F.col("timestamp_hour") < end_ms)

    off_peak_mean = F.coalesce(
        F.try_divide(F.sum(views) - F.max(views), F.count("*") - 1), F.lit(1)
    )
    peak_excess = F.greatest(F.max(views) - 4 * off_peak_mean, F.lit(0))
    levels = history.groupBy("product").agg((F.sum(views) - peak_excess).alias("level"))
    share = F.col("level") / (levels.agg(F.sum("level")).first()[0] or 1)

    site_forecast = F.lit(_forecast_site_views(history, start_ms, end_ms))
    return (
        levels.select("*", F.posexplode(site_forecast).alias("hour", "site_views"))
        .select(
            "product",
            (F.col("hour").cast("bigint") * HOUR_MS + end_ms).alias("timestamp_hour"),
            (F.col("site_views") * share).alias("forecast"),
        )
        .join(
            hourly.filter(F.col("timestamp_hour") >= end_ms),
            list(PRODUCT_HOUR_KEY),
            "left",
        )
        .select(
            *PRODUCT_HOUR_KEY,
            F.coalesce(views, F.lit(0)).alias("page_view_count"),
            "forecast",
        )
    )


def _estimate_beta_prior(products: DataFrame) -> tuple[float, float]:
    """Estimate the site-wide rate and its weight in hits by the method of moments (Kleinman, 1973).

    Greater overdispersion in the product rates gives a weaker prior.
    """
    totals = products.selectExpr(
        "count(*)",
        "sum(hits)",
        "sum(purchase_count)",
        "sum(pow(hits, 2))",
        "sum(pow(purchase_count, 2) / hits)",
    )
    product_count, hits, purchases, squared_hits, squared_rates = (
        total or 0 for total in totals.first()
    )
    mean = (purchases + 0.5) / (hits + 1)
    squared_deviations = squared_rates - 2 * mean * purchases + mean**2 * hits
    overdispersion = squared_deviations / (mean * (1 - mean)) - (product_count - 1)
    effective_hits = hits - squared_hits / max(hits, 1) - (product_count - 1)
    min_weight, max_weight = PRIOR_HITS_BOUNDS
    weight = effective_hits / overdispersion - 1 if overdispersion > 0 else max_weight
    return mean, min(max(weight, min_weight), max_weight)


def compute_smoothed_rates(activities: DataFrame, end_ms: int) -> DataFrame:
    """Compute each product's purchase rate before `end_ms`, shrunk towards the site-wide rate."""
    hits = F.col("hits")
    purchases = F.col("purchase_count")
    product_hits = activities.filter(
        F.col("product").isNotNull() & is_action(*COUNTED_ACTIONS)
    )
    history = product_hits.filter(F.col("timestamp_hour") < end_ms)
    product_totals = history.groupBy("product").agg(
        F.count("*").alias("hits"),
        F.count_if(is_action(PURCHASE)).alias("purchase_count"),
    )
    products = materialize(product_totals, "products")
    prior_mean, prior_weight = _estimate_beta_prior(products)
    return products.withColumn(
        "rate", (purchases + prior_mean * prior_weight) / (hits + prior_weight)
    )


def product_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-03-03",
    day: str = "2025-03-16",
) -> DataFrame:
    """Forecast each product's hourly page views on `day` from earlier days, alongside actuals."""
    return forecast_views(
        tables.master_activity(spark, data_dir), utc_ms(start), utc_ms(day)
    )


def smoothed_conversion_rates(
    spark: SparkSession, data_dir: str, end: str = "2025-03-14"
) -> DataFrame:
    """Return per-product purchase rates, smoothed to stay stable for low-traffic products."""
    return compute_smoothed_rates(tables.master_activity(spark, data_dir), utc_ms(end))
