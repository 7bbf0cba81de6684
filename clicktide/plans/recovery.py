"""Recover the speed layer and restore its recent totals after checkpoint loss."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.frames import union_by_name
from clicktide.functions.clock import now_ms, utc_ms
from clicktide.functions.measures import COUNT_COLUMNS, sums
from clicktide.ingest.stream import (
    STARTING_OFFSETS,
    append_to_master,
    read_uningested_messages,
)
from clicktide.plans.batch_layer import LOOK_BACK_MS, filter_recent_hours
from clicktide.plans.speed_layer import SpeedLayer
from clicktide.schemas import PRODUCT_HOUR_KEY
from clicktide.sources import tables
from clicktide.sources.messages import MessageSource
from clicktide.storage.master import MasterDataset, saved_offsets
from clicktide.storage.scratch import create_scratch_folder
from clicktide.streaming.job import StreamJob
from clicktide.streaming.live_totals import LiveTotals
from clicktide.streaming.replay import Replay
from clicktide.streaming.running_views import IDLE_MS


def recover_speed_layer(
    source: MessageSource,
    job: StreamJob,
    master: MasterDataset,
    as_of_ms: int | None = None,
    look_back_ms: int = LOOK_BACK_MS,
    idle_ms: int = IDLE_MS,
) -> SpeedLayer:
    """Start a speed layer with its views bootstrapped from the master dataset's recent hours.

    The first run restores the totals and then pins the starting offsets, both from the same file
    listing, so no message is counted twice. Later runs resume from the checkpoint. Each
    micro-batch is read and parsed once for the master dataset and both views.
    """
    totals = LiveTotals(job.checkpoint, idle_ms)

    def restore_state() -> DataFrame:
        activities = master.read()
        totals.restore(
            filter_recent_hours(
                activities, now_ms() if as_of_ms is None else as_of_ms, look_back_ms
            )
        )
        return saved_offsets(activities)

    job.pinned(STARTING_OFFSETS, restore_state)
    append_to_master(
        read_uningested_messages(source, master, job), master, job, totals.publish().add
    )
    return SpeedLayer(master, totals.table)


def speed_layer_recovery(
    spark: SparkSession, data_dir: str, as_of: str = "2025-03-17"
) -> DataFrame:
    """Recover from a copy of the master dataset and resume streaming.

    Returns both views and the number of appended rows per product and hour.
    """
    activities = tables.master_activity(spark, data_dir)
    master = MasterDataset.from_rows(create_scratch_folder(spark, "master"), activities)
    initial_files = master.file_names()
    with Replay(
        tables.weblog_messages(spark, data_dir)
    ) as replayer, replayer.job() as job:
        speed_layer = recover_speed_layer(replayer.source, job, master, utc_ms(as_of))
        replayer.play(job)

    appended = master.added_since(initial_files).select(
        *PRODUCT_HOUR_KEY, F.lit(1).alias("appended_rows")
    )
    return (
        union_by_name(speed_layer.activity(), speed_layer.visitors(), appended)
        .groupBy(*PRODUCT_HOUR_KEY)
        .agg(*sums([*COUNT_COLUMNS, "unique_visitors", "appended_rows"]))
        .filter(F.col("unique_visitors").isNotNull())
        .fillna({"appended_rows": 0})
    )
