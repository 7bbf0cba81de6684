"""Expire old raw activities while keeping their daily counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.frames import union_by_name
from clicktide.functions.clock import DAY_MS, timestamp_day, utc_ms
from clicktide.functions.measures import COUNT_COLUMNS, action_counts, sums
from clicktide.schemas import ACTION_COUNTS_SCHEMA
from clicktide.sources import tables
from clicktide.storage.folders import Folder
from clicktide.storage.lock import sole_writer
from clicktide.storage.master import MasterDataset
from clicktide.storage.partitioned import PartitionedTable
from clicktide.storage.scratch import create_scratch_folder

RETENTION_DAYS = 7
DAILY_COUNTS_SCHEMA = (
    f"product string, timestamp_day bigint, row_count bigint, {ACTION_COUNTS_SCHEMA}"
)


def compute_daily_counts(activities: DataFrame) -> DataFrame:
    """Count rows and actions per product and day."""
    by_product_day = activities.groupBy("product", timestamp_day())
    return by_product_day.agg(F.count("*").alias("row_count"), *action_counts())


class TieredStorage:
    """A working copy of the master dataset, plus an archive of daily counts for expired days.

    The archive has one row per product, day and `cutoff_ms` of the run that expired the data, so a
    later run can add late-arriving rows for a day that is already archived.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self.archive = PartitionedTable(
            folder / "archive",
            f"{DAILY_COUNTS_SCHEMA}, cutoff_ms bigint",
            ["timestamp_day", "cutoff_ms"],
        )
        self._runs = folder / "expired"

    @property
    def master(self) -> MasterDataset:
        return MasterDataset(self.folder / "master")

    def expire(
        self,
        activities: DataFrame,
        as_of_ms: int,
        earlier_archive: DataFrame | None = None,
        retention_days: int = RETENTION_DAYS,
    ) -> None:
        """Archive full days older than `retention_days`, then remove them from the working copy.

        The first run creates the copy from `activities` and merges in `earlier_archive`. After that
        the copy is the source of truth: a run with a later cutoff moves only the newly expired
        partitions to `expired/<cutoff>`, where they are kept. Completed runs are skipped, and an
        interrupted run is resumed first.
        """
        cutoff_ms = (as_of_ms // DAY_MS - retention_days) * DAY_MS
        run_cutoffs = sorted(
            int(run_folder.name) for run_folder in self._runs.entries()
        )
        if not run_cutoffs or cutoff_ms > run_cutoffs[-1]:
            run_cutoffs.append(cutoff_ms)
        for cutoff in run_cutoffs:
            run_folder = self._runs / str(cutoff)
            if run_folder.is_complete():
                continue
            run_folder.make()
            if cutoff == run_cutoffs[0]:
                self._make_copy(activities, cutoff, earlier_archive)
            else:
                self._trim_copy(cutoff, run_folder)
            run_folder.mark_complete()

    def _make_copy(
        self, activities: DataFrame, cutoff_ms: int, earlier_archive: DataFrame | None
    ) -> None:
        is_expired = F.col("timestamp_hour") < cutoff_ms
        counts = compute_daily_counts(activities.filter(is_expired))
        self._archive(
            (
                counts
                if earlier_archive is None
                else _sum_by_day(union_by_name(counts, earlier_archive))
            ),
            cutoff_ms,
        )
        working_copy = MasterDataset(
            self.folder / "master", dict(activities.dtypes)["until_offset"]
        )
        working_copy.replace(working_copy.conform(activities.filter(~is_expired)))

    def _trim_copy(self, cutoff_ms: int, run_folder: Folder) -> None:
        working_copy = self.master
        archived_marker = run_folder / "_ARCHIVED"
        working_copy.recover()
        with sole_writer(working_copy.folder):
            if not archived_marker.exists():
                expired = working_copy.read().filter(
                    F.col("timestamp_hour") < cutoff_ms
                )
                self._archive(compute_daily_counts(expired), cutoff_ms)
                archived_marker.touch()
            for topic in working_copy.folder.children():
                for partition in topic.children():
                    for hour in partition.children():
                        if int(hour.name.partition("=")[2]) < cutoff_ms:
                            hour.move_to(
                                (run_folder / topic.name / partition.name).make()
                                / hour.name
                            )

    def _archive(self, counts: DataFrame, cutoff_ms: int) -> None:
        self.archive.replace(counts.withColumn("cutoff_ms", F.lit(cutoff_ms)))

    def history(self) -> DataFrame:
        """Return the daily counts from the archive and raw tiers."""
        daily_counts = union_by_name(
            _sum_by_day(self.archive.read()).withColumn("tier", F.lit("archive")),
            compute_daily_counts(self.master.read()).withColumn("tier", F.lit("raw")),
        )
        return daily_counts.select(
            "product", "timestamp_day", "tier", "row_count", *COUNT_COLUMNS
        )


def _sum_by_day(counts: DataFrame) -> DataFrame:
    return counts.groupBy("product", "timestamp_day").agg(
        *sums(["row_count", *COUNT_COLUMNS])
    )


def master_retention(
    spark: SparkSession, data_dir: str, as_of: str = "2025-03-17"
) -> DataFrame:
    """Expire activities older than seven days, and return daily counts per product."""
    storage = TieredStorage(create_scratch_folder(spark, "retention"))
    storage.expire(tables.master_activity(spark, data_dir), utc_ms(as_of))
    return storage.history()
