"""Refresh stored batch views on a schedule, or incrementally for hours with new messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.frames import union_by_name
from clicktide.functions.clock import HOUR_MS, broker_ms, utc_ms
from clicktide.functions.lines import parse_messages
from clicktide.functions.measures import COUNT_COLUMNS, action_counts, exact_visitors
from clicktide.operators.joins import join_lookup, build_hours_filter
from clicktide.plans.batch_layer import (
    count_hourly_actions,
    hourly_views,
    filter_recent_hours,
)
from clicktide.schemas import ACTION_COUNTS_SCHEMA, PRODUCT_HOUR_KEY
from clicktide.sources import tables
from clicktide.sources.messages import filter_unread_messages
from clicktide.storage.batch_views import BatchViews
from clicktide.storage.folders import Folder
from clicktide.storage.master import saved_offsets
from clicktide.storage.partitioned import PartitionedTable
from clicktide.storage.scratch import materialize, create_scratch_folder

REFRESH_INTERVAL_MS = 4 * HOUR_MS


class ScheduledView:
    """Action counts per product and hour, with the timestamp of each row's last refresh."""

    def __init__(self, folder: Folder):
        schema = f"product string, timestamp_hour bigint, {ACTION_COUNTS_SCHEMA}, run_ms bigint"
        self.table = PartitionedTable(folder, schema, ["timestamp_hour"])

    def refresh(self, activities: DataFrame, run_ms: int) -> None:
        """Recompute the look-back window from the activities that arrived before `run_ms`.

        Older hours are left unchanged, so late data arriving after an hour's last refresh is missed.
        """
        available = filter_recent_hours(activities, run_ms).filter(
            F.col("broker_ms") < run_ms
        )
        run_timestamp = F.lit(run_ms).cast("bigint")
        self.table.replace(
            count_hourly_actions(available).withColumn("run_ms", run_timestamp)
        )

    def read(self) -> DataFrame:
        return self.table.read().select(*PRODUCT_HOUR_KEY, *COUNT_COLUMNS, "run_ms")


def recompute_touched_hours(
    views: BatchViews, master: DataFrame, messages: DataFrame
) -> DataFrame:
    """Incrementally update `views` with the `messages` not yet ingested into `master`.

    Exact visitor counts are not additive, so each affected hour, regardless of age, is recomputed
    from its master rows and the new records. Other hours are neither read nor written. Returns the
    keys with new records, each with a `change` of 'insert', 'update' or 'same'.
    """
    columns = (*PRODUCT_HOUR_KEY, "action", "visitor")
    new_activities = parse_messages(
        filter_unread_messages(messages, saved_offsets(master))
    )
    new_activities = materialize(
        new_activities.select(*columns, F.lit(True).alias("is_new")), "arrived"
    )
    filter_affected_hours = build_hours_filter(new_activities)

    recomputed = (
        union_by_name(filter_affected_hours(master).select(*columns), new_activities)
        .groupBy(*PRODUCT_HOUR_KEY)
        .agg(*action_counts(), exact_visitors(), F.bool_or("is_new").alias("is_new"))
    )
    metrics = F.struct(*COUNT_COLUMNS, "unique_visitors")
    stored_metrics = F.col("stored")
    existing = views.read(filter_affected_hours).select(
        *PRODUCT_HOUR_KEY, metrics.alias("stored")
    )
    change_type = (
        F.when(stored_metrics.isNull(), "insert")
        .when(stored_metrics == metrics, "same")
        .otherwise("update")
    )
    # Materialize first, because this plan reads the files that are about to be overwritten.
    compared = materialize(
        join_lookup(recomputed, existing, PRODUCT_HOUR_KEY)
        .withColumn("change", change_type)
        .drop("stored"),
        "recomputed",
    )
    views.replace_hours(compared)
    return compared.filter("is_new").drop("is_new")


def batch_view_scheduled_refresh(
    spark: SparkSession,
    data_dir: str,
    first_run: str = "2025-03-17",
    last_run: str = "2025-03-20",
) -> DataFrame:
    """Simulate a refresh every four hours on the messages received so far; return the final view."""
    parsed = parse_messages(tables.weblog_messages(spark, data_dir))
    projected = parsed.select(*PRODUCT_HOUR_KEY, "action", broker_ms())
    activities = materialize(
        projected.sortWithinPartitions("timestamp_hour"), "activities"
    )
    view = ScheduledView(create_scratch_folder(spark, "view"))
    for run_ms in range(utc_ms(first_run), utc_ms(last_run) + 1, REFRESH_INTERVAL_MS):
        view.refresh(activities, run_ms)
    return view.read()


def touched_hours_recompute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build batch views from the master dataset, apply the new messages and return the changes."""
    master = tables.master_activity(spark, data_dir)
    views = BatchViews(create_scratch_folder(spark, "views"))
    views.replace_hours(hourly_views(master))
    return recompute_touched_hours(
        views, master, tables.weblog_messages(spark, data_dir)
    )
