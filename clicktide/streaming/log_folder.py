"""Running action counts from log files as they are uploaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.frames import union_by_name
from clicktide.functions.lines import inspect_lines, filter_valid_lines
from clicktide.functions.measures import COUNT_COLUMNS, action_counts, sums
from clicktide.operators.joins import join_lookup
from clicktide.schemas import ACTION_COUNTS_SCHEMA, PRODUCT_HOUR_KEY
from clicktide.sources import tables
from clicktide.sources.log_files import split_body_lines, get_latest_uploads
from clicktide.storage.scratch import cached
from clicktide.storage.stream_table import StreamTable
from clicktide.streaming.job import StreamJob
from clicktide.streaming.replay import replay

UPLOADED_ACTIVITY_TABLE = "uploaded_activity"
TALLIES = ("lines", *COUNT_COLUMNS)
COUNTS_SCHEMA = (
    f"product string, timestamp_hour bigint, lines bigint, {ACTION_COUNTS_SCHEMA}"
)
FILE_COUNTS_SCHEMA = f"file_name string, {COUNTS_SCHEMA}"
FILE_VERSION_SCHEMA = "file_name string, counted_ts timestamp"


def _sum_deltas(rows: DataFrame, *keys: str) -> DataFrame:
    """Sum additions and retractions per key, dropping keys whose counts all net to zero."""
    totals = rows.groupBy(*keys).agg(*sums(TALLIES))
    return totals.filter(F.greatest(*(F.abs(name) for name in TALLIES)) > 0)


def _sum_deltas_by_file(rows: DataFrame) -> DataFrame:
    return _sum_deltas(rows, "file_name", *PRODUCT_HOUR_KEY)


def _sum_deltas_by_key(rows: DataFrame) -> DataFrame:
    return _sum_deltas(rows, *PRODUCT_HOUR_KEY)


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return versions.groupBy("file_name").agg(F.max("counted_ts").alias("counted_ts"))


def count_uploads(uploads: DataFrame, job: StreamJob) -> StreamTable:
    """Start publishing `uploaded_activity`: action counts over the latest upload of each file.

    The job tracks the last processed version of each file and its counts. A newer upload retracts
    those counts and adds its own; duplicate or older uploads are ignored.
    """
    versions = job.table(
        "counted_uploads",
        FILE_VERSION_SCHEMA,
        _get_latest_versions,
        bucket_by=["file_name"],
    )
    file_counts = job.table(
        "file_contributions",
        FILE_COUNTS_SCHEMA,
        _sum_deltas_by_file,
        bucket_by=["file_name"],
    )
    counts = job.table(
        UPLOADED_ACTIVITY_TABLE,
        COUNTS_SCHEMA,
        _sum_deltas_by_key,
        split_by="timestamp_hour",
    )
    counts.publish(UPLOADED_ACTIVITY_TABLE, lambda rows: rows.drop("lines"))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        counted_ts = F.col("counted_ts")
        processed_versions = versions.read(
            before=batch_id, keys=batch.select("file_name").distinct()
        )
        latest_uploads = join_lookup(
            get_latest_uploads(batch), processed_versions, ["file_name"]
        )
        with cached(
            latest_uploads.filter(
                counted_ts.isNull() | (F.col("modified_ts") > counted_ts)
            )
        ) as new_uploads:
            lines = new_uploads.select(
                "file_name", F.explode(split_body_lines(F.col("body"))).alias("line")
            )
            additions = (
                filter_valid_lines(inspect_lines(lines, F.col("line")))
                .groupBy("file_name", *PRODUCT_HOUR_KEY)
                .agg(F.count("*").alias("lines"), *action_counts())
            )
            reuploaded_files = new_uploads.filter(counted_ts.isNotNull()).select(
                "file_name"
            )
            previous_counts = file_counts.read(before=batch_id, keys=reuploaded_files)
            retractions = previous_counts.withColumns(
                {name: -F.col(name) for name in TALLIES}
            )
            file_counts.write(union_by_name(additions, retractions), batch_id)
            counts.write(_sum_deltas_by_key(file_counts.written_by(batch_id)), batch_id)
            new_counted_ts = F.col("modified_ts").alias("counted_ts")
            versions.write(new_uploads.select("file_name", new_counted_ts), batch_id)

    job.start(UPLOADED_ACTIVITY_TABLE, uploads, process_batch)
    return counts


def stream_log_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the action counts per product and hour after streaming all log file uploads."""
    table = replay(
        tables.weblog_files(spark, data_dir), count_uploads, clock="modified_ts"
    )
    return table.view(UPLOADED_ACTIVITY_TABLE)
