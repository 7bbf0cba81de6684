"""The serving layer: named SQL views that merge batch and speed layer results for analysts."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.frames import union_by_name
from clicktide.functions.clock import timestamp_day
from clicktide.functions.measures import COUNT_COLUMNS, estimated_visitors, sums
from clicktide.plans.batch_layer import count_hourly_actions, hourly_views
from clicktide.plans.sketches import store_hourly_sketches
from clicktide.schemas import PRODUCT_HOUR_KEY
from clicktide.sources import tables
from clicktide.sources.messages import MessageSource
from clicktide.storage.batch_views import (
    ACTIVITY_VIEW,
    VISITORS_VIEW,
    BatchViews,
    VersionedOutput,
)
from clicktide.storage.folders import Folder
from clicktide.storage.master import SAVED_OFFSETS_SCHEMA, saved_offsets
from clicktide.storage.scratch import materialize, create_scratch_folder
from clicktide.storage.stream_table import StreamTable
from clicktide.streaming.job import StreamJob
from clicktide.streaming.replay import Replay, replay
from clicktide.streaming.running_views import keep_running_views, stored_running_views

RAW_ACTIVITY_VIEW = "activity"
SERVED_ACTIVITY_VIEW = "served_activity"
SERVED_VISITORS_VIEW = "served_visitors"

# Number of hash buckets for hours. Bounds the broadcast size even if timestamps are unreliable.
HOUR_SLOTS = 2**18

SALES_PER_VISITOR_SQL = f"""
    WITH sold AS (
        SELECT product, timestamp_hour, purchase_count FROM {ACTIVITY_VIEW} WHERE purchase_count > 0
    ),
    hours AS (
        SELECT timestamp_hour, sum(purchase_count) AS purchases FROM sold GROUP BY timestamp_hour
    )
    SELECT s.product, s.timestamp_hour, s.purchase_count, v.unique_visitors,
           try_divide(s.purchase_count, v.unique_visitors) AS purchases_per_visitor,
           s.purchase_count / h.purchases AS hour_share
    FROM sold s
    JOIN {VISITORS_VIEW} v ON s.product <=> v.product AND s.timestamp_hour = v.timestamp_hour
    JOIN hours h ON s.timestamp_hour <=> h.timestamp_hour
"""


def publish_views(activities: DataFrame) -> None:
    """Register the activities and both exact hourly aggregates as temporary views.

    The aggregates are computed in one scan and materialized, so queries never recompute them.
    """
    activities.createOrReplaceTempView(RAW_ACTIVITY_VIEW)
    hourly = materialize(hourly_views(activities), "hourly_views")
    hourly.select(*PRODUCT_HOUR_KEY, *COUNT_COLUMNS).createOrReplaceTempView(
        ACTIVITY_VIEW
    )
    hourly.select(*PRODUCT_HOUR_KEY, "unique_visitors").createOrReplaceTempView(
        VISITORS_VIEW
    )


def store_counts_with_offsets(master: DataFrame, versions: VersionedOutput) -> None:
    """Write the activity view and the offsets it covers as a single version.

    Both come from the same file listing, so neither includes concurrently appended rows.
    """
    with versions.build() as version:
        _store_version(master, version)


def _store_version(master: DataFrame, version: Folder) -> None:
    BatchViews(version).activity.create(count_hourly_actions(master))
    saved_offsets(master).write.parquet((version / "offsets").path)


class ServedActivity:
    """Publish `served_activity`: the stored batch counts plus the counts of all later messages.

    Each speed view is tied to one batch version and starts at its offsets, so no message is counted
    in both layers. Every new version therefore starts a new, small speed view.
    """

    def __init__(
        self, source: MessageSource, job: StreamJob, versions: VersionedOutput
    ):
        self._source = source
        self._job = job
        self._versions = versions
        self._version = versions.current()
        self.speed_view = _publish_merged(self._version, self._follow(self._version))

    @contextmanager
    def handover(self, master: DataFrame) -> Iterator[None]:
        """Build a new version from `master`, start its speed view and cut over on context exit.

        The old views keep serving queries and consuming messages until the new speed view catches
        up. A single commit marker then activates both new views, so a failed cutover has no effect.
        """
        with self._versions.build() as version:
            _store_version(master, version)
            speed_view = self._follow(version)
            try:
                yield
                self._job.catch_up(_speed_view_name(version))
            except BaseException:
                self._stop_following(version)
                raise
        self._stop_following(self._version)
        self._version, self.speed_view = version, _publish_merged(version, speed_view)

    def _follow(self, version: Folder) -> StreamTable:
        spark = self._job.spark
        view_name = _speed_view_name(version)
        offsets = spark.read.schema(SAVED_OFFSETS_SCHEMA).parquet(
            (version / "offsets").path
        )
        messages = self._source.stream(spark, offsets)
        return keep_running_views(
            messages, self._job, view_name, visitors=False, publish=False
        )

    def _stop_following(self, version: Folder) -> None:
        self._job.queries.pop(_speed_view_name(version)).stop()


def open_served_activity(
    output_folder: Folder, versions: VersionedOutput
) -> StreamTable:
    """Publish `served_activity` in any session from a streaming job's `output_folder`."""
    version = versions.current()
    return _publish_merged(
        version, stored_running_views(output_folder, _speed_view_name(version))
    )


def _speed_view_name(version: Folder) -> str:
    return f"counts_after_{version.name}"


def _publish_merged(version: Folder, speed_view: StreamTable) -> StreamTable:
    batch_df = BatchViews(version).activity.read()

    def merge_layers(speed_df: DataFrame) -> DataFrame:
        # The speed view covers few hours of a long history, so skip re-aggregating the rest.
        hour_bucket = F.pmod(F.xxhash64("timestamp_hour"), F.lit(HOUR_SLOTS))
        active_buckets = F.broadcast(
            speed_df.select(hour_bucket.alias("slot")).distinct()
        )
        affected, unaffected = (
            batch_df.join(active_buckets, hour_bucket == F.col("slot"), how)
            for how in ("left_semi", "left_anti")
        )
        merged = (
            _union_layers(affected, speed_df)
            .groupBy(*PRODUCT_HOUR_KEY)
            .agg(*sums(), _source())
        )
        return union_by_name(merged, unaffected.withColumn("source", F.lit("batch")))

    return speed_view.publish(SERVED_ACTIVITY_VIEW, merge_layers)


def serve_visitors(
    messages: DataFrame, job: StreamJob, batch_sketches: DataFrame
) -> StreamTable:
    """Publish `served_visitors`: daily unique visitors estimated from both layers' HLL sketches.

    Sketch union is idempotent, so overlap between the layers does not double-count visitors.
    """

    def merge_layers(speed_df: DataFrame) -> DataFrame:
        sketches = _union_layers(batch_sketches, speed_df.select("*", timestamp_day()))
        return sketches.groupBy("product", "timestamp_day").agg(
            estimated_visitors(), _source()
        )

    speed_view = keep_running_views(messages, job, "visitor_sketches", counts=False)
    return speed_view.publish(SERVED_VISITORS_VIEW, merge_layers)


def _union_layers(batch_df: DataFrame, speed_df: DataFrame) -> DataFrame:
    return union_by_name(
        batch_df.withColumn("is_batch", F.lit(True)),
        speed_df.withColumn("is_batch", F.lit(False)),
    )


def _source() -> Column:
    """Return an aggregate that labels a group's source layer as 'batch', 'speed' or 'both'."""
    only_batch = F.bool_and("is_batch")
    any_batch = F.bool_or("is_batch")
    return (
        F.when(only_batch, "batch")
        .when(any_batch, "both")
        .otherwise("speed")
        .alias("source")
    )


def published_views_sql(
    spark: SparkSession, data_dir: str, query: str = SALES_PER_VISITOR_SQL
) -> DataFrame:
    """Run a SQL query against `activity`, `activity_by_product` and `visitors_by_product`."""
    publish_views(tables.master_activity(spark, data_dir))
    return spark.sql(query)


def serving_activity_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current action counts by merging the batch view with messages it does not cover."""
    versions = VersionedOutput(create_scratch_folder(spark, "views"))
    store_counts_with_offsets(tables.master_activity(spark, data_dir), versions)
    with Replay(
        tables.weblog_messages(spark, data_dir)
    ) as replayer, replayer.job() as job:
        served_activity = ServedActivity(replayer.source, job, versions)
        replayer.play(job)
    return served_activity.speed_view.view(SERVED_ACTIVITY_VIEW)


def serving_visitors_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily unique visitors per product, deduplicated across both layers."""
    master = tables.master_activity(spark, data_dir)
    sketches = store_hourly_sketches(master, create_scratch_folder(spark, "sketches"))
    messages = tables.weblog_messages(spark, data_dir)
    return replay(messages, serve_visitors, batch_sketches=sketches).view(
        SERVED_VISITORS_VIEW
    )
