"""Streaming top-k queries: the past hour's most viewed products and daily heavy hitters."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.clock import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    broker_ms,
    format_duration,
    floor_to_unit,
)
from clicktide.functions.lines import parse_messages
from clicktide.functions.measures import PAGE_VIEW, is_action
from clicktide.operators.ranking import top_per_group
from clicktide.sources import tables
from clicktide.storage.stream_table import StreamTable
from clicktide.streaming.job import StreamJob
from clicktide.streaming.lagging import with_deadline
from clicktide.streaming.replay import replay

LEADERBOARD_TABLE = "leaderboard"
HEAVY_HITTERS_TABLE = "heavy_hitters"

HEAVY_HITTER_FIELDS = ("product", "visitor")
# Tracking 2,000 values keeps the count error below 0.1% of the day's lines. A 0.75% threshold thus
# reports every value with at least 1% and none below 0.5%; the top 200 cover all that qualify.
MAX_TRACKED_VALUES = 2000
MIN_REPORTED_SHARE = 0.0075
MAX_HEAVY_HITTERS = 200


def keep_leaderboard(
    messages: DataFrame,
    job: StreamJob,
    places: int = 5,
    window_ms: int = HOUR_MS,
    slide_ms: int = 15 * MINUTE_MS,
) -> StreamTable:
    """Start publishing `leaderboard`: the most viewed products per sliding window of broker time.

    Counts only increase, so a product can enter a window's top `places` only if it also ranks that
    high among the products updated in the batch. Only those candidates are stored.
    """

    def get_top_products(counts: DataFrame) -> DataFrame:
        order_by = [F.desc("page_view_count"), "product"]
        ranked = top_per_group(counts, ["window_start_ms"], order_by, places)
        return ranked.select("window_start_ms", "place", "product", "page_view_count")

    def merge_rankings(candidates: DataFrame) -> DataFrame:
        latest_count = F.max("page_view_count").alias("page_view_count")
        return get_top_products(
            candidates.groupBy("window_start_ms", "product").agg(latest_count)
        )

    page_views = parse_messages(messages).filter(is_action(PAGE_VIEW))
    windowed_counts = (
        job.on_broker_clock(page_views)
        .groupBy(
            F.window(
                "broker_ts", format_duration(window_ms), format_duration(slide_ms)
            ),
            "product",
        )
        .agg(F.count("*").alias("page_view_count"))
        .withColumn("window_start_ms", F.unix_millis("window.start"))
    )
    schema = "window_start_ms bigint, place int, product string, page_view_count bigint"
    table = job.table(
        LEADERBOARD_TABLE, schema, merge_rankings, split_by="window_start_ms"
    ).publish(LEADERBOARD_TABLE)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.write(get_top_products(batch), batch_id)

    first_window_end_ms = (
        floor_to_unit(broker_ms() - window_ms, slide_ms) + slide_ms + window_ms
    )
    job.start(
        LEADERBOARD_TABLE,
        windowed_counts,
        upsert,
        "update",
        with_deadline(page_views, first_window_end_ms),
    )
    return table


def track_heavy_hitters(messages: DataFrame, job: StreamJob) -> StreamTable:
    """Start publishing `heavy_hitters`: products and visitors with at least 1% of a day's lines.

    Each day is stored as one frequent-items sketch per field, whose size is independent of the
    field's cardinality. Each batch writes its own sketches and the table merges them, so messages
    may arrive in any order.
    """

    def aggregate_by_day(df: DataFrame, sketch_fn: str) -> DataFrame:
        sketch_aggs = (
            F.expr(f"{sketch_fn}({name}, {MAX_TRACKED_VALUES}) AS {name}")
            for name in HEAVY_HITTER_FIELDS
        )
        return df.groupBy("arrival_day").agg(
            F.sum("day_lines").alias("day_lines"), *sketch_aggs
        )

    def extract_heavy_hitters(daily_sketches: DataFrame) -> DataFrame:
        estimates = (
            F.expr(f"approx_top_k_estimate({name}, {MAX_HEAVY_HITTERS})")
            for name in HEAVY_HITTER_FIELDS
        )
        top_k_by_field = F.map_from_arrays(
            F.lit(list(HEAVY_HITTER_FIELDS)), F.array(*estimates)
        )
        return (
            daily_sketches.select(
                "arrival_day",
                "day_lines",
                F.explode(top_k_by_field).alias("field", "values"),
            )
            .select("*", F.inline("values").alias("field_value", "estimated_lines"))
            .filter(F.col("estimated_lines") >= F.col("day_lines") * MIN_REPORTED_SHARE)
            .select(
                "arrival_day", "field", "field_value", "estimated_lines", "day_lines"
            )
        )

    build_sketches = partial(aggregate_by_day, sketch_fn="approx_top_k_accumulate")
    merge_sketches = partial(aggregate_by_day, sketch_fn="approx_top_k_combine")
    arrival_day = floor_to_unit(broker_ms(), DAY_MS).alias("arrival_day")
    lines = parse_messages(messages).select(
        arrival_day, F.lit(1).alias("day_lines"), *HEAVY_HITTER_FIELDS
    )
    table = job.table(
        HEAVY_HITTERS_TABLE,
        build_sketches(lines).schema,
        merge_sketches,
        split_by="arrival_day",
    )
    table.publish(HEAVY_HITTERS_TABLE, extract_heavy_hitters)
    job.start(
        HEAVY_HITTERS_TABLE,
        lines,
        lambda batch, batch_id: table.write(build_sketches(batch), batch_id),
    )
    return table


def stream_sliding_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most viewed products per one-hour window, sliding every 15 minutes."""
    return replay(tables.weblog_messages(spark, data_dir), keep_leaderboard).view(
        LEADERBOARD_TABLE
    )


def stream_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's heavy-hitter products and visitors in the retained messages."""
    return replay(tables.weblog_messages(spark, data_dir), track_heavy_hitters).view(
        HEAVY_HITTERS_TABLE
    )
