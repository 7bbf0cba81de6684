"""CLI commands for batch jobs."""

from pyspark.sql import DataFrame, SparkSession

from clicktide.catalog import discover_queries
from clicktide.cli.stream_commands import BATCH_VIEW_DIR
from clicktide.frames import write_table
from clicktide.functions.clock import HOUR_MS, now_ms
from clicktide.ingest.backfill import Backfill
from clicktide.ingest.publish import publish_records
from clicktide.ingest.quarantine import Quarantine
from clicktide.maintenance import compaction, crawlers
from clicktide.maintenance.repair import repair_working_copy
from clicktide.maintenance.retention import RETENTION_DAYS, TieredStorage
from clicktide.maintenance.schema_upgrade import read_camel_case, upgrade_master
from clicktide.plans.batch_layer import (
    LOOK_BACK_MS,
    rebuild_views,
    run_batch_layer,
    read_stored_activities,
)
from clicktide.plans.serving import (
    RAW_ACTIVITY_VIEW,
    open_served_activity,
    publish_views,
)
from clicktide.schemas import MESSAGE_SCHEMA
from clicktide.sources.log_files import read_log_lines
from clicktide.storage.batch_views import BatchViews, VersionedOutput
from clicktide.storage.folders import Folder
from clicktide.storage.master import MasterDataset
from clicktide.streaming.live_totals import LiveTotals
from clicktide.streaming.running_views import open_running_views

DEFAULT_SHOW_ROWS = 20


def _master(spark: SparkSession, dataset: str) -> MasterDataset:
    return MasterDataset.existing(Folder(spark, dataset))


def _output_result(result_df: DataFrame, show: int, output: str | None = None) -> None:
    if output:
        result_df = write_table(result_df, output)
    if show:
        result_df.show(show, truncate=False)


def batch(
    spark: SparkSession,
    *,
    dataset: str,
    output: str,
    as_of: int | None = None,
    look_back: int = LOOK_BACK_MS // HOUR_MS,
    backfilled: str | None = None,
    show: int = 0,
) -> None:
    """Run the batch layer: recompute both exact views over the lookback window."""
    views = run_batch_layer(
        spark, dataset, output, as_of, look_back * HOUR_MS, backfilled
    )
    _output_result(views.read(), show)


def rebuild(
    spark: SparkSession, *, dataset: str, views: str, backfilled: str | None = None
) -> None:
    """Recompute both views from the full master dataset and switch to the new version."""
    activities_df = read_stored_activities(spark, dataset, backfilled)
    print(
        rebuild_views(activities_df, VersionedOutput(Folder(spark, views))).folder.path
    )


def sql(
    spark: SparkSession,
    statement: str,
    *,
    dataset: str | None = None,
    backfilled: str | None = None,
    batch_output: str | None = None,
    speed_output: str | None = None,
    recovered: str | None = None,
    serve_output: str | None = None,
    output: str | None = None,
    show: int = DEFAULT_SHOW_ROWS,
) -> None:
    """Run a SQL statement against the published views.

    --dataset registers activity, plus activity_by_product and visitors_by_product computed from
    it. --batch-output registers those two views as stored by batch or rebuild. --speed-output
    registers speed_activity, speed_visitors and speed_exposure. --serve-output registers
    served_activity. --recovered registers speed_activity and speed_visitors from the checkpoint
    of recover.
    """
    if dataset and batch_output:
        read_stored_activities(spark, dataset, backfilled).createOrReplaceTempView(
            RAW_ACTIVITY_VIEW
        )
    elif dataset:
        publish_views(read_stored_activities(spark, dataset, backfilled))
    if batch_output:
        BatchViews.in_service(Folder(spark, batch_output)).publish()
    if speed_output:
        open_running_views(spark, speed_output)
    if recovered and not LiveTotals(Folder(spark, recovered)).publish().table.holds():
        raise FileNotFoundError(f"no recovered speed layer at {recovered}")
    if serve_output:
        serving_folder = Folder(spark, serve_output)
        open_served_activity(
            serving_folder, VersionedOutput(serving_folder / BATCH_VIEW_DIR)
        )
    _output_result(spark.sql(statement), show, output)


def query(
    spark: SparkSession,
    query_name: str,
    *,
    data_dir: str,
    output: str | None = None,
    show: int = DEFAULT_SHOW_ROWS,
) -> None:
    """Run a built-in query on a directory of the shop's tables."""
    _output_result(discover_queries()[query_name](spark, data_dir), show, output)


def publish(
    spark: SparkSession, *, records: str, destination: str, refused: str
) -> None:
    """Serialize typed web log records as log lines and write them to a directory or Kafka topic."""
    publish_records(spark.read.parquet(records), destination, refused)


def backfill(spark: SparkSession, *, landing: str, output: str) -> None:
    """Load log files from a landing directory and quarantine malformed lines."""
    Backfill(Folder(spark, output)).load(read_log_lines(Folder(spark, landing)))


def mend(
    spark: SparkSession,
    *,
    quarantine: str,
    dataset: str,
    messages: str | None = None,
    show: int = 0,
) -> None:
    """Replay repairable quarantined lines into the master dataset.

    If --messages points to already ingested messages, the invalid ones are quarantined first.
    """
    quarantine_store = Quarantine(Folder(spark, quarantine))
    if messages:
        quarantine_store.admit(spark.read.schema(MESSAGE_SCHEMA).parquet(messages))
    _output_result(quarantine_store.replay(_master(spark, dataset)), show)


def compact(spark: SparkSession, *, dataset: str, show: int = 0) -> None:
    """Compact the master dataset's small files. Safe to run during ingestion."""
    _output_result(compaction.compact(_master(spark, dataset)), show)


def upgrade(
    spark: SparkSession, *, dataset: str, output: str, camel_case: bool = False
) -> None:
    """Migrate a master dataset with string offsets to the current schema and print the new path."""
    legacy_df = (
        read_camel_case(Folder(spark, dataset))
        if camel_case
        else _master(spark, dataset).read()
    )
    versions = VersionedOutput(Folder(spark, output))
    upgrade_master(legacy_df, versions)
    print(versions.current().path)


def expire(
    spark: SparkSession,
    *,
    dataset: str,
    output: str,
    earlier: str | None = None,
    as_of: int | None = None,
    days: int = RETENTION_DAYS,
) -> None:
    """Archive expired days as counts and write a master dataset with only the retained days.

    A rerun on the same output continues from the dataset there and expires additional days.
    """
    archive_df = (
        TieredStorage(Folder(spark, earlier)).archive.read() if earlier else None
    )
    as_of_ms = now_ms() if as_of is None else as_of
    TieredStorage(Folder(spark, output)).expire(
        _master(spark, dataset).read(), as_of_ms, archive_df, days
    )


def repair(
    spark: SparkSession, *, dataset: str, messages: str, output: str, show: int = 0
) -> None:
    """Write a master dataset with its recent batches reprocessed from the retained messages.

    A rerun on the same output repairs the dataset there and rewrites only the data that changes.
    """
    retained_df = spark.read.schema(MESSAGE_SCHEMA).parquet(messages)
    original_df = _master(spark, dataset).read()
    _output_result(
        repair_working_copy(original_df, retained_df, Folder(spark, output)), show
    )


def purge(
    spark: SparkSession, *, dataset: str, views: str, output: str, show: int = 0
) -> None:
    """Write a master dataset without crawler traffic and switch to the corrected views."""
    activities_df = _master(spark, dataset).read()
    versions = VersionedOutput(Folder(spark, views))
    _output_result(
        crawlers.purge_crawlers(activities_df, Folder(spark, output), versions), show
    )


COMMANDS = (
    *(batch, rebuild, sql, query),
    *(publish, backfill, mend),
    *(compact, upgrade, expire, repair, purge),
)
