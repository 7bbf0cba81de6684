"""Alerts for products whose page views spike above their hour-of-day baseline."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktide.frames import union_by_name
from clicktide.functions.clock import (
    DAY_MS,
    broker_ms,
    hour_of_day,
    is_hour_in_range,
    integer_divide,
    utc_ms,
)
from clicktide.functions.lines import parse_messages
from clicktide.functions.measures import PAGE_VIEW, is_action
from clicktide.operators.joins import join_lookup
from clicktide.schemas import PRODUCT_HOUR_KEY
from clicktide.sources import tables
from clicktide.storage.stream_table import StreamTable
from clicktide.streaming.job import StreamJob
from clicktide.streaming.replay import replay

SPIKE_ALERTS_TABLE = "spike_alerts"
BASELINE_DAYS = 14
SPIKE_FACTOR = 4
MIN_VIEWS = 5

BASELINE_SCHEMA = (
    "product string, hour_of_day bigint, usual_views double, threshold bigint"
)
BASELINE_KEY = ("product", "hour_of_day")


def usual_levels(
    master: DataFrame, until_ms: int, days: int = BASELINE_DAYS
) -> DataFrame:
    """Compute the mean page views and alert threshold per product and hour of day."""
    view_count = F.count("*")
    threshold = F.greatest(
        integer_divide(view_count * SPIKE_FACTOR, days) + 1, F.lit(MIN_VIEWS)
    )
    return (
        master.filter(
            is_action(PAGE_VIEW) & is_hour_in_range(until_ms - days * DAY_MS, until_ms)
        )
        .groupBy("product", hour_of_day())
        .agg((view_count / days).alias("usual_views"), threshold.alias("threshold"))
    )


def raise_spike_alerts(
    messages: DataFrame, job: StreamJob, usual: DataFrame
) -> StreamTable:
    """Start appending each key to `spike_alerts` once, in the batch where it reaches its threshold.

    The state holds one count per key and is never evicted, because views count no matter how late
    they arrive. Each batch contains its page views along with the updated totals for their keys.

    `usual` is the baseline from `usual_levels`. It is stored with the checkpoint, because a
    threshold that changed on restart could be crossed twice.
    """
    baseline = StreamTable(
        job.checkpoint / "usual_levels", BASELINE_SCHEMA, bucket_by=BASELINE_KEY
    )
    if not baseline.holds():
        baseline.load(usual)
    page_views = (
        parse_messages(messages)
        .filter(is_action(PAGE_VIEW))
        .select(*PRODUCT_HOUR_KEY, broker_ms())
    )
    totals = page_views.groupBy(*PRODUCT_HOUR_KEY).agg(F.count("*").alias("total"))
    return job.append_to(
        SPIKE_ALERTS_TABLE,
        union_by_name(totals.filter(F.col("total") >= MIN_VIEWS), page_views),
        mode="update",
        per_batch=lambda batch: _find_threshold_crossings(batch, baseline),
    )


def _find_threshold_crossings(batch: DataFrame, baseline: StreamTable) -> DataFrame:
    """Return the keys that reach their threshold in this batch and the broker time when they do.

    Only those keys are sorted by time. Views are pre-aggregated per millisecond before the join to
    limit skew, so a hot key sends at most one row per millisecond to a task.
    """
    total = F.col("total")
    threshold = F.col("threshold")
    key_totals = batch.groupBy(*PRODUCT_HOUR_KEY).agg(
        F.max(total).alias("total"),
        (F.max(total) - F.count("broker_ms")).alias("before"),
    )
    candidates = key_totals.filter(total.isNotNull()).select("*", hour_of_day())
    crossings = (
        join_lookup(
            candidates,
            baseline.read(keys=candidates.select(*BASELINE_KEY)),
            BASELINE_KEY,
        )
        .fillna({"usual_views": 0.0, "threshold": MIN_VIEWS})
        .filter((F.col("before") < threshold) & (total >= threshold))
        .select(
            *PRODUCT_HOUR_KEY,
            "usual_views",
            (threshold - F.col("before")).alias("missing")
        )
    )
    running_count = F.sum("count").over(
        Window.partitionBy(*PRODUCT_HOUR_KEY).orderBy("broker_ms")
    )
    views_per_ms = (
        batch.filter(total.isNull()).groupBy(*PRODUCT_HOUR_KEY, "broker_ms").count()
    )
    return (
        join_lookup(views_per_ms, crossings, PRODUCT_HOUR_KEY, "inner")
        .withColumn("so_far", running_count)
        .filter(F.col("so_far") >= F.col("missing"))
        .groupBy(*PRODUCT_HOUR_KEY, "usual_views")
        .agg(F.min("broker_ms").alias("alert_ms"))
    )


def stream_spike_alerts(
    spark: SparkSession, data_dir: str, history_until: str = "2025-03-17"
) -> DataFrame:
    """Return alerts for the retained messages, using a two-week baseline up to `history_until`."""
    baseline = usual_levels(
        tables.master_activity(spark, data_dir), utc_ms(history_until)
    )
    return replay(
        tables.weblog_messages(spark, data_dir), raise_spike_alerts, usual=baseline
    ).read()
