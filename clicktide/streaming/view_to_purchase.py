"""Match each streamed purchase to the buyer's views of that product in the preceding hour."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktide.functions.clock import HOUR_MS, format_duration, floor_to_unit
from clicktide.functions.measures import PAGE_VIEW, PURCHASE, is_action
from clicktide.operators.joins import join_lookup, join_lookup_salted
from clicktide.schemas import OFFSET_KEY
from clicktide.sources import tables
from clicktide.streaming.closing import WatermarkedAggregation
from clicktide.streaming.job import StreamJob
from clicktide.streaming.lagging import with_deadline
from clicktide.streaming.replay import replay
from clicktide.streaming.sessions import with_event_time_watermark, filter_timely_hits

PURCHASE_VIEWS_TABLE = "purchase_views"
VIEW_WINDOW_MS = HOUR_MS
VISITOR_PRODUCT_KEY = ("visitor", "product")


def match_purchases(messages: DataFrame, job: StreamJob) -> WatermarkedAggregation:
    """Start a query that appends each purchase to `purchase_views` once its window closes.

    A stream-stream join would produce every purchase-view pair, all in one task for a hot visitor
    key. Instead, the state holds one row per hit, in sliding windows that contain one hour's
    purchases and the views from that hour and the previous one. When the watermark closes a window,
    its hits are evicted from the state and matched in a linear scan.
    """
    hits = filter_timely_hits(messages).filter(is_action(PAGE_VIEW, PURCHASE))
    sliding_window = F.window(
        "event_ts", format_duration(2 * VIEW_WINDOW_MS), format_duration(VIEW_WINDOW_MS)
    )
    hit_cols = (*OFFSET_KEY, *VISITOR_PRODUCT_KEY, "action", "event_ms")
    windowed_hits = (
        with_event_time_watermark(hits, job)
        .select(sliding_window, *hit_cols)
        .withColumn("window_ms", F.unix_millis("window.start"))
        .filter(is_action(PAGE_VIEW) | _in_last_hour())
        .groupBy("window", "window_ms", *hit_cols)
        .agg(F.count("*").alias("deliveries"))
    )
    deadlines = with_deadline(
        hits, floor_to_unit("event_ms", VIEW_WINDOW_MS) + VIEW_WINDOW_MS
    )
    return WatermarkedAggregation(
        job, PURCHASE_VIEWS_TABLE, windowed_hits, deadlines, _with_prior_views
    )


def _in_last_hour() -> Column:
    return F.col("event_ms") >= F.col("window_ms") + VIEW_WINDOW_MS


def _with_prior_views(hits: DataFrame) -> DataFrame:
    """Return each window's purchases with the view count and first view time in a 1-hour lookback.

    The lookback covers the purchase's hour up to its offset within that hour, and the previous hour
    from the same offset onward. Both are running totals over at most one row per millisecond. Hits
    are pre-aggregated to that grain before any join, because adaptive query execution is disabled
    in a stateful query's micro-batches.
    """
    keys = ("window_ms", *VISITOR_PRODUCT_KEY)
    purchases = hits.filter(is_action(PURCHASE))
    offset_in_hour = F.pmod("event_ms", F.lit(VIEW_WINDOW_MS))
    hour_specs = (
        (_in_last_hour(), Window.partitionBy(*keys).orderBy(offset_in_hour)),
        (~_in_last_hour(), Window.partitionBy(*keys).orderBy(offset_in_hour.desc())),
    )
    view_counts = [
        F.sum(F.when(in_hour, F.col("views")).otherwise(0)).over(spec)
        for in_hour, spec in hour_specs
    ]
    first_view_times = [
        F.min(F.when(in_hour, F.col("view_ms"))).over(spec)
        for in_hour, spec in hour_specs
    ]
    view_ms = F.when(is_action(PAGE_VIEW), F.col("event_ms"))
    views_per_ms = hits.groupBy(*keys, "event_ms").agg(
        F.count(view_ms).alias("views"), F.min(view_ms).alias("view_ms")
    )
    buyer_views = join_lookup(
        views_per_ms, purchases.select(*keys).distinct(), keys, "left_semi"
    )
    totals = buyer_views.withColumns(
        {"prior_views": sum(view_counts), "first_view_ms": F.least(*first_view_times)}
    )
    return join_lookup_salted(
        purchases, totals, [*keys, "event_ms"], spread_by=OFFSET_KEY
    ).select(
        *OFFSET_KEY,
        *VISITOR_PRODUCT_KEY,
        F.col("event_ms").alias("purchase_ms"),
        "prior_views",
        "first_view_ms"
    )


def stream_view_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the retained messages and return each purchase with a summary of its prior views."""
    return replay(tables.weblog_messages(spark, data_dir), match_purchases).close()
