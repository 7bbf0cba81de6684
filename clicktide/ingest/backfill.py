"""Backfill from log files that never passed through the broker."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.clock import now_ms
from clicktide.functions.lines import inspect_lines, filter_valid_lines
from clicktide.operators.joins import join_lookup
from clicktide.schemas import ACTIVITY_SCHEMA, TEXT_FIELDS
from clicktide.sources import tables
from clicktide.sources.log_files import restore_uploads
from clicktide.storage.folders import Folder
from clicktide.storage.partitioned import ALL_HOURS_GLOB, PartitionedTable
from clicktide.storage.scratch import cached, materialize, create_scratch_folder

LOADED_COLUMNS = ("file_name", "timestamp_hour", *TEXT_FIELDS)
REJECT_COLUMNS = ("file_name", "line", "reason")
# An upload is identified by its file name and a checksum of its lines.
UPLOAD_KEY = ("file_name", "upload")
UPLOAD_SCHEMA = "file_name string, upload bigint"


class Backfill:
    """The part of the master data loaded from files, tracked by upload instead of by offset.

    Storage is append-only. A ledger records each file's latest upload, and `activities` and
    `quarantine` return only the rows from those uploads.
    """

    def __init__(self, folder: Folder):
        self._activities = PartitionedTable(
            folder / "activities",
            f"{UPLOAD_SCHEMA}, {ACTIVITY_SCHEMA}",
            ["timestamp_hour"],
        )
        self._quarantine = PartitionedTable(
            folder / "quarantine",
            f"{UPLOAD_SCHEMA}, line string, reason string",
            ["reason"],
        )
        self._ledger = PartitionedTable(
            folder / "uploads", f"{UPLOAD_SCHEMA}, loaded_ms bigint", []
        )

    @classmethod
    def existing(cls, folder: Folder) -> "Backfill":
        """Open a backfill for reading. Raise if missing, so a wrong path does not read as empty."""
        if not (folder / "uploads").exists():
            raise FileNotFoundError(f"no backfill at {folder.path}")
        return cls(folder)

    def load(self, lines_df: DataFrame) -> None:
        """Load the lines of whole log files, quarantining invalid lines and skipping empty ones.

        Reloading an unchanged file is a no-op. A changed file, such as a partial upload that has
        since completed, atomically replaces all its previous rows when the load finishes.
        """
        lines_df = lines_df.select("file_name", "line")
        with cached(lines_df):
            checksum = F.xxhash64(F.sum(F.xxhash64("line").cast("decimal(28)"))).alias(
                "upload"
            )
            uploads_df = lines_df.groupBy("file_name").agg(checksum)
            changed_df = join_lookup(
                uploads_df, self._current(), UPLOAD_KEY, "left_anti"
            )
            changed_df = materialize(changed_df, "uploads")
            if changed_df.isEmpty() and self._ledger.folder.exists():
                return
            new_lines_df = join_lookup(
                lines_df.filter(F.col("line") != ""), changed_df, ["file_name"], "inner"
            )
            inspected_df = inspect_lines(new_lines_df, F.col("line"))
            valid_df = filter_valid_lines(inspected_df)
            rejected_df = inspected_df.filter(F.col("reason").isNotNull())
            self._activities.append_missing(
                valid_df.select(*LOADED_COLUMNS, "upload"), UPLOAD_KEY
            )
            self._quarantine.append_missing(
                rejected_df.select(*REJECT_COLUMNS, "upload"), UPLOAD_KEY
            )
        self._ledger.append(changed_df.withColumn("loaded_ms", F.lit(now_ms())))

    def activities(self, hours_glob: str = ALL_HOURS_GLOB) -> DataFrame:
        """Return the valid lines from each file's latest upload.

        `hours_glob` selects the hour partitions, as in `PartitionedTable.read`.
        """
        return self._only_current(self._activities.read(hours_glob)).select(
            *LOADED_COLUMNS
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected lines from each file's latest upload."""
        return self._only_current(self._quarantine.read()).select(*REJECT_COLUMNS)

    def _current(self) -> DataFrame:
        latest_upload = F.max_by("upload", "loaded_ms").alias("upload")
        return self._ledger.read().groupBy("file_name").agg(latest_upload)

    def _only_current(self, df: DataFrame) -> DataFrame:
        return join_lookup(df, self._current(), UPLOAD_KEY, "left_semi")


def log_file_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the latest upload of every log file and return the loaded activities."""
    folder = create_scratch_folder(spark, "backfill")
    backfill = Backfill(folder)
    backfill.load(
        restore_uploads(tables.weblog_files(spark, data_dir), folder / "landing")
    )
    return backfill.activities()
