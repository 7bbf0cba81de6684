"""Speed layer: a streaming application that writes the master dataset and both real-time views."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.frames import union_by_name
from clicktide.functions.clock import utc_ms
from clicktide.functions.measures import sums
from clicktide.ingest.stream import append_to_master, read_uningested_messages
from clicktide.schemas import PRODUCT_HOUR_KEY
from clicktide.sources import tables
from clicktide.sources.messages import MessageSource
from clicktide.storage.folders import Folder
from clicktide.storage.master import MasterDataset
from clicktide.storage.scratch import materialize
from clicktide.storage.stream_table import StreamTable
from clicktide.streaming.job import StreamJob
from clicktide.streaming.replay import Replay
from clicktide.streaming.running_views import (
    IDLE_MS,
    SPEED_ACTIVITY,
    SPEED_VISITORS,
    keep_running_views,
)


@dataclass(frozen=True)
class SpeedLayer:
    """Outputs of a started speed layer: the master dataset and the activity and visitor views."""

    master: MasterDataset
    views: StreamTable

    def activity(self) -> DataFrame:
        return self.views.view(SPEED_ACTIVITY)

    def visitors(self) -> DataFrame:
        return self.views.view(SPEED_VISITORS)

    def stored_rows(self) -> DataFrame:
        """Count master dataset rows per product and hour as `master_rows`."""
        return (
            self.master.read()
            .groupBy(*PRODUCT_HOUR_KEY)
            .agg(F.count("*").alias("master_rows"))
        )


def start_speed_layer(
    source: MessageSource,
    job: StreamJob,
    master_path: str | None = None,
    idle_ms: int = IDLE_MS,
) -> SpeedLayer:
    """Start the streaming application.

    `source` specifies the broker or directory and the topics. `job` specifies the output and
    checkpoint locations and the batch interval. The master dataset is written to `master_path`,
    which defaults to a subdirectory of the job's output.

    The application resumes from its checkpoint if one exists, falling back to the offsets in the
    master dataset and then to the earliest messages. The views are published as `speed_activity`
    and `speed_visitors`. Ingestion and views run as separate queries, so a slow write to the master
    dataset does not delay the views.
    """
    dataset = MasterDataset(
        Folder(job.spark, master_path) if master_path else job.output / "master"
    )
    messages = read_uningested_messages(source, dataset, job)
    append_to_master(messages, dataset, job)
    return SpeedLayer(dataset, keep_running_views(messages, job, idle_ms=idle_ms))


def _combine_outputs(*outputs: DataFrame) -> DataFrame:
    """Merge outputs by product and hour, leaving nulls where an output has no row for a key."""
    combined = union_by_name(*outputs)
    metric_columns = [name for name in combined.columns if name not in PRODUCT_HOUR_KEY]
    return combined.groupBy(*PRODUCT_HOUR_KEY).agg(*sums(metric_columns))


def speed_layer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the retained messages through the speed layer and return its combined outputs."""
    with Replay(tables.weblog_messages(spark, data_dir)) as replay, replay.job() as job:
        layer = start_speed_layer(replay.source, job)
        replay.play(job)
    return _combine_outputs(layer.stored_rows(), layer.activity(), layer.visitors())


def speed_checkpoint_restart(
    spark: SparkSession, data_dir: str, stop_at: str = "2025-03-18 20:30"
) -> DataFrame:
    """Restart the speed layer at `stop_at`; return page views at the stop and the final metrics."""
    messages = tables.weblog_messages(spark, data_dir)
    stop_ms = utc_ms(stop_at)
    page_views = F.col("page_view_count").alias("page_views_at_stop")
    with Replay(messages, pauses_ms=[stop_ms]) as replay:
        with replay.job() as job:
            layer = start_speed_layer(replay.source, job)
            replay.play(job, until_ms=stop_ms)
        snapshot = materialize(
            layer.activity().select(*PRODUCT_HOUR_KEY, page_views), "at_stop"
        )

        with replay.job() as job:
            layer = start_speed_layer(replay.source, job)
            replay.play(job)
    return _combine_outputs(snapshot, layer.activity(), layer.stored_rows())
