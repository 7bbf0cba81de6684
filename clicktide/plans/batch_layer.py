"""The batch layer: exact views per product and hour, recomputed from the master dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.frames import union_by_name
from clicktide.functions.clock import HOUR_MS, now_ms, utc_ms
from clicktide.functions.measures import action_counts, exact_visitors
from clicktide.ingest.backfill import Backfill
from clicktide.ingest.stream import ingest_archive
from clicktide.schemas import PRODUCT_HOUR_KEY
from clicktide.sources import tables
from clicktide.storage.batch_views import BatchViews, VersionedOutput
from clicktide.storage.folders import Folder, glob_integers_from
from clicktide.storage.master import MasterDataset
from clicktide.storage.partitioned import ALL_HOURS_GLOB
from clicktide.storage.scratch import create_scratch_folder

LOOK_BACK_MS = 6 * HOUR_MS


def count_hourly_actions(activities: DataFrame) -> DataFrame:
    """Count purchases, cart additions and page views per product and hour."""
    return activities.groupBy(*PRODUCT_HOUR_KEY).agg(*action_counts())


def hourly_views(activities: DataFrame) -> DataFrame:
    """Compute action counts and exact unique visitors per product and hour.

    The distinct count shuffles by visitor, which distributes hot products across tasks.
    """
    return activities.groupBy(*PRODUCT_HOUR_KEY).agg(*action_counts(), exact_visitors())


def filter_recent_hours(
    activities: DataFrame, as_of_ms: int, look_back_ms: int = LOOK_BACK_MS
) -> DataFrame:
    """Keep hours in the look-back window or after `as_of_ms`, pruning older partitions."""
    return activities.filter(F.col("timestamp_hour") >= as_of_ms - look_back_ms)


def read_stored_activities(
    spark: SparkSession,
    master_path: str,
    backfill_path: str | None = None,
    hours_glob: str = ALL_HOURS_GLOB,
) -> DataFrame:
    """Read activities from the master dataset and, if given, the file backfill."""
    activities = MasterDataset.existing(Folder(spark, master_path)).read(hours_glob)
    if backfill_path is None:
        return activities
    return union_by_name(
        activities,
        Backfill.existing(Folder(spark, backfill_path)).activities(hours_glob),
    )


def run_batch_layer(
    spark: SparkSession,
    master_path: str,
    output_path: str,
    as_of_ms: int | None = None,
    look_back_ms: int = LOOK_BACK_MS,
    backfill_path: str | None = None,
) -> BatchViews:
    """Recompute both batch views for the look-back window as of `as_of_ms` (default: now).

    The affected hourly partitions in `output_path` are overwritten, so overlapping runs never
    duplicate a key. Input partitions are selected by glob, which avoids listing older files.
    """
    if as_of_ms is None:
        as_of_ms = now_ms()
    activities = read_stored_activities(
        spark, master_path, backfill_path, glob_integers_from(as_of_ms - look_back_ms)
    )
    views = BatchViews(Folder(spark, output_path))
    views.replace_hours(
        hourly_views(filter_recent_hours(activities, as_of_ms, look_back_ms))
    )
    return views


def rebuild_views(activities: DataFrame, versions: VersionedOutput) -> BatchViews:
    """Build both views from all `activities` as a new version, and switch readers over to it.

    The current version stays readable during the build and remains current if the build fails.
    """
    with versions.build() as folder:
        BatchViews(folder).replace_hours(hourly_views(activities))
    return BatchViews(versions.current())


def batch_layer_job(
    spark: SparkSession, data_dir: str, as_of: str = "2025-03-17"
) -> DataFrame:
    """Run the batch layer on the master dataset and read both views back."""
    master_path = tables.table_path(data_dir, "master_activity")
    output_folder = create_scratch_folder(spark, "views")
    return run_batch_layer(spark, master_path, output_folder.path, utc_ms(as_of)).read()


def ingest_to_batch_views(
    spark: SparkSession, data_dir: str, as_of: str = "2025-03-20 00:30"
) -> DataFrame:
    """Stream the messages into a new master dataset, then run the batch layer on its files."""
    scratch_folder = create_scratch_folder(spark, "loop")
    master_folder = scratch_folder / "master"
    output_folder = scratch_folder / "views"
    ingest_archive(
        tables.weblog_messages(spark, data_dir), MasterDataset(master_folder)
    )
    return run_batch_layer(
        spark, master_folder.path, output_folder.path, utc_ms(as_of)
    ).read()


def batch_view_full_rebuild(
    spark: SparkSession, data_dir: str, served_until: str = "2025-03-10"
) -> DataFrame:
    """Build views up to `served_until`, replace them with a full rebuild and return the result."""
    activities = tables.master_activity(spark, data_dir)
    versions = VersionedOutput(create_scratch_folder(spark, "views"))
    rebuild_views(
        activities.filter(F.col("timestamp_hour") < utc_ms(served_until)), versions
    )
    return rebuild_views(activities, versions).read()
