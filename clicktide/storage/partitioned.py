"""Datasets with Hive-style (`column=value`) partitioning, compatible with any Parquet reader."""

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.frames import empty_frame
from clicktide.operators.joins import join_lookup
from clicktide.session import default_settings, listing_settings
from clicktide.storage.folders import Folder, glob_any_of
from clicktide.storage.lock import ConcurrentWriteError, sole_writer
from clicktide.storage.scratch import materialize, create_scratch_folder

ROWS_PER_FILE = 10_000_000
APPLIED_MARKER = "_APPLIED"
ALL_HOURS_GLOB = "*"
MAX_NAMED_HOURS = 2000

# Opening files dominates the cost of writing to many partitions, so keep all cores busy.
MANY_FILES_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
# On local disk, Hadoop would write a checksum file per data file, doubling the file count.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def write_partitioned(
    df: DataFrame, target: Folder, partition_columns: Sequence[str], **options
) -> None:
    """Write `df` partitioned by `partition_columns`, passing `options` to the writer's `save`."""
    options.setdefault("format", "parquet")
    # Use a unique staging folder so this write never commits files left by a failed one.
    options["mapreduce.job.application.attempt.id"] = random.SystemRandom().randrange(
        1, 2**31
    )
    if target.is_on_local_disk():
        options |= NO_CHECKSUM_OPTIONS
    with default_settings(df.sparkSession, MANY_FILES_SETTINGS):
        df.write.save(target.path, partitionBy=list(partition_columns), **options)


class PartitionedTable:
    """A Parquet dataset that supports reads, appends and partition overwrites.

    Concurrent appends and rewrites from different jobs are serialized by a write lock.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        partition_columns: Sequence[str],
        rows_per_file: int = ROWS_PER_FILE,
    ):
        self.folder = folder
        self.schema = schema
        self.layout = list(partition_columns)
        self.rows_per_file = rows_per_file
        self.spark = folder.spark
        self._rewrites = folder / "_rewrites"

    def scan(self, hour_glob: str = ALL_HOURS_GLOB) -> DataFrame:
        """Scan the table's files with the declared schema and Spark's `_metadata` column.

        If the table is partitioned by hour, only partitions matching `hour_glob` are listed and
        read. Any other table is scanned in full, so the caller must still filter.
        """
        parent_glob = (
            None if hour_glob == ALL_HOURS_GLOB else _find_hour_parent_glob(self.folder)
        )
        partition_glob = (
            None if parent_glob is None else f"{parent_glob}timestamp_hour={hour_glob}"
        )
        if partition_glob and not self.folder.has_match(partition_glob):
            return self._load(create_scratch_folder(self.spark, "no_hours").make())
        with default_settings(self.spark, listing_settings(self.spark)):
            return self._load(self.folder, partition_glob)

    def hours_of(self, df: DataFrame) -> str:
        """Build a glob for `scan` or `read` that covers the hours in `df`."""
        if "timestamp_hour" not in self.layout:
            return ALL_HOURS_GLOB
        hour_rows = (
            df.select("timestamp_hour").distinct().limit(MAX_NAMED_HOURS + 1).collect()
        )
        hours = [hour for (hour,) in hour_rows]
        return (
            glob_any_of(hours)
            if len(hours) <= MAX_NAMED_HOURS and None not in hours
            else ALL_HOURS_GLOB
        )

    def read(self, hour_glob: str = ALL_HOURS_GLOB) -> DataFrame:
        """Read at least the hours matching `hour_glob`. A table not yet written reads as empty.

        Filters on partition columns prune partitions. An unpartitioned file or folder with the same
        columns also works. Partitions in an interrupted rewrite are read from its staged copy.
        """
        if not self.folder.exists():
            return empty_frame(self.spark, self.schema)
        df = self.scan(hour_glob)
        for staged_df in map(self._load, self._unfinished_rewrites()):
            partitions = staged_df.select(*self.layout).distinct()
            df = join_lookup(df, partitions, self.layout, "left_anti").unionByName(
                staged_df
            )
        return df

    def create(self, df: DataFrame) -> None:
        """Write the table to a location that does not exist yet."""
        self._write(self._balanced(df), "errorifexists")

    def append(self, df: DataFrame) -> None:
        """Append `df` as new files."""
        with sole_writer(self.folder):
            self._finish_rewrites()
            self._write(self._balanced(df), "append")

    def append_missing(self, df: DataFrame, origin: Sequence[str]) -> None:
        """Idempotently retry an append that may have fully or partially succeeded.

        The `origin` columns identify a row's source. Only existing rows from the same sources are
        compared. Duplicate rows are appended until their stored count matches their count in `df`.
        """
        with sole_writer(self.folder):
            self._finish_rewrites()
            if any(self.folder.entries()):
                existing_df = self.read(self.hours_of(df))
                existing_df = join_lookup(
                    existing_df, df.select(*origin).distinct(), origin, "left_semi"
                )
                df = df.exceptAll(existing_df.select(*df.columns))
            self._write(self._balanced(df), "append")

    def replace(self, df: DataFrame, arranged: bool = False) -> None:
        """Overwrite the partitions present in `df`, leaving the others untouched.

        Intended for derived data that can be recomputed after a failure. Set `arranged` to skip
        rebalancing when each output partition's rows are already colocated in a few tasks.
        """
        self._write(df if arranged else self._balanced(df), "overwrite")

    def rewrite(self, df: DataFrame, source_df: DataFrame) -> None:
        """Overwrite and compact partitions with `df`, derived from this table's scan `source_df`.

        Rows are first staged in a folder that Parquet readers skip, so a crash cannot lose them.
        The write lock is acquired only after staging. Rows appended to the same partitions since
        `source_df` was listed are preserved.
        """
        staging = self._rewrites.fresh("rewrite")
        df.write.parquet(staging.path)
        partitions = materialize(
            self._load(staging).select(*self.layout).distinct(), "folders"
        )
        file_key = [*self.layout, "_file"]

        def filter_to_partitions(scan_df: DataFrame) -> DataFrame:
            with_file_name = scan_df.withColumn("_file", F.col("_metadata.file_name"))
            return join_lookup(with_file_name, partitions, self.layout, "left_semi")

        source_files = materialize(
            filter_to_partitions(source_df).select(*file_key).distinct(), "files"
        )
        with sole_writer(self.folder):
            self._finish_rewrites()
            current_df = filter_to_partitions(self.scan(self.hours_of(partitions)))
            if not join_lookup(
                source_files,
                current_df.select(*file_key).distinct(),
                file_key,
                "left_anti",
            ).isEmpty():
                staging.discard()
                raise ConcurrentWriteError(
                    f"another job has rewritten {self.folder.path}"
                )
            appended_df = join_lookup(
                current_df, source_files, file_key, "left_anti"
            ).drop("_file")
            appended_df.write.mode("append").parquet(staging.path)
            staging.mark_complete()
            self._apply(staging)
        staging.discard()

    def recover(self) -> None:
        """Complete any rewrite interrupted by a crash."""
        if self._unfinished_rewrites():
            with sole_writer(self.folder):
                self._finish_rewrites()

    def files_needed(self, row_count: Column) -> Column:
        """Return the target file count for a partition with `row_count` rows."""
        return F.ceil(row_count / self.rows_per_file)

    def _finish_rewrites(self) -> None:
        for staging in self._unfinished_rewrites():
            self._apply(staging)

    def _unfinished_rewrites(self) -> list[Folder]:
        staged_rewrites = filter(Folder.is_complete, self._rewrites.children())
        return [
            staging
            for staging in staged_rewrites
            if not self._receipt(staging).exists()
        ]

    def _receipt(self, staging: Folder) -> Folder:
        return self._rewrites / f"{APPLIED_MARKER}_{staging.name}"

    def _apply(self, staging: Folder) -> None:
        df = self._load(staging)
        file_counts = df.groupBy(*self.layout).agg(
            self.files_needed(F.count("*")).alias("_files")
        )
        salted_df = df.withColumn(
            "_hash", F.xxhash64("_metadata.file_name", "_metadata.row_index")
        )
        repartitioned_df = (
            join_lookup(salted_df, file_counts, self.layout)
            .repartition(*self.layout, F.pmod("_hash", "_files"))
            .drop("_hash", "_files")
        )
        self._write(repartitioned_df, "overwrite")
        self._receipt(staging).touch()

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns, splitting skewed partitions across tasks."""
        return df.hint("rebalance", *self.layout)

    def _load(self, folder: Folder, partition_glob: str | None = None) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        if partition_glob is None:
            return reader.parquet(folder.path)
        return reader.option("basePath", folder.path).parquet(
            f"{folder.literal_path}/{partition_glob}"
        )

    def _write(self, df: DataFrame, mode: str) -> None:
        write_partitioned(
            df,
            self.folder,
            self.layout,
            mode=mode,
            partitionOverwriteMode="dynamic",
            maxRecordsPerFile=2 * self.rows_per_file,
        )


def _find_hour_parent_glob(folder: Folder) -> str | None:
    """Return the glob prefix from `folder` to its hour partitions, or None if it has none."""
    for entry in folder.entries():
        column, is_partition, _ = entry.name.partition("=")
        if not is_partition:
            return None
        if column == "timestamp_hour":
            return ""
        if (child_glob := _find_hour_parent_glob(entry)) is not None:
            return f"{column}=*/{child_glob}"
    return None
