"""Append the message stream to the master dataset with exactly-once semantics."""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.frames import union_by_name
from clicktide.functions.lines import parse_messages
from clicktide.operators.joins import join_lookup, broadcast_if_small
from clicktide.schemas import (
    MASTER_COLUMNS,
    MASTER_PARTITION_COLUMNS,
    PARTITION_KEY,
    OFFSET_KEY,
)
from clicktide.sources import tables
from clicktide.sources.messages import MessageSource
from clicktide.storage.master import (
    OFFSET_COLUMNS,
    SAVED_OFFSETS_SCHEMA,
    MasterDataset,
    saved_offsets,
)
from clicktide.storage.scratch import cached, create_scratch_folder
from clicktide.streaming.job import StreamJob
from clicktide.streaming.lagging import Sink
from clicktide.streaming.replay import Replay

INGEST_QUERY_NAME = "ingest"
STARTING_OFFSETS = "starting_offsets"


def with_offset_ranges(batch: DataFrame) -> DataFrame:
    """Parse a batch into activities and add the batch's offset range for each partition.

    The range covers invalid messages too, so that a resumed job does not read them again.
    """
    ranges = batch.groupBy(*PARTITION_KEY).agg(
        F.min("msg_offset").alias("from_offset"),
        (F.max("msg_offset") + 1).alias("until_offset"),
    )
    return join_lookup(parse_messages(batch), broadcast_if_small(ranges), PARTITION_KEY)


def read_uningested_messages(
    source: MessageSource, master: MasterDataset, job: StreamJob
) -> DataFrame:
    """Stream the messages that had not been ingested when the job first started.

    The starting offsets are stored with the checkpoint. Recomputing them on restart would make
    any query that lags behind the ingest skip the messages in between.
    """
    starting_offsets = job.pinned(
        STARTING_OFFSETS, lambda: saved_offsets(master.read())
    )
    return source.stream(
        job.spark,
        job.spark.read.schema(SAVED_OFFSETS_SCHEMA).parquet(starting_offsets.path),
    )


def append_to_master(
    messages: DataFrame,
    master: MasterDataset,
    job: StreamJob,
    downstream_sink: Sink | None = None,
) -> None:
    """Start the ingest query, forwarding each batch's activities to `downstream_sink` if given.

    The offset ranges provide exactly-once semantics. When Spark retries a batch after a failure,
    the rows already stored with that batch's ranges are skipped.
    """
    retried_batch_id = job.interrupted_batch(INGEST_QUERY_NAME)

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            activities = master.conform(with_offset_ranges(batch))
            with cached(activities) if downstream_sink else nullcontext():
                if batch_id == retried_batch_id:
                    master.append_missing(activities, [*PARTITION_KEY, *OFFSET_COLUMNS])
                else:
                    master.append(activities)
                if downstream_sink:
                    downstream_sink(activities, batch_id)

    job.start(
        INGEST_QUERY_NAME, messages.select(*OFFSET_KEY, "msg_value"), append_batch
    )


def ingest_archive(messages: DataFrame, master: MasterDataset) -> None:
    """Ingest archived messages from the dataset's saved offsets, without needing a checkpoint."""
    with Replay(messages) as replay, replay.job() as job:
        append_to_master(
            read_uningested_messages(replay.source, master, job), master, job
        )
        replay.play(job)


def stream_ingest_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all retained messages into an empty master dataset and return its rows."""
    master = MasterDataset(create_scratch_folder(spark, "master"))
    ingest_archive(tables.weblog_messages(spark, data_dir), master)
    return master.read().select(*MASTER_COLUMNS)


def ingest_resume_from_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume ingest on a copy of the master dataset; count existing and new rows per partition."""
    existing = tables.master_activity(spark, data_dir)
    master = MasterDataset.from_rows(create_scratch_folder(spark, "master"), existing)
    ingest_archive(tables.weblog_messages(spark, data_dir), master)

    snapshots = union_by_name(
        existing.select(*MASTER_PARTITION_COLUMNS, F.lit(True).alias("old")),
        master.read().select(*MASTER_PARTITION_COLUMNS, F.lit(False).alias("old")),
    )
    existing_count = F.count_if("old")
    total_count = F.count_if(~F.col("old"))
    return snapshots.groupBy(*MASTER_PARTITION_COLUMNS).agg(
        existing_count.alias("old_rows"),
        (total_count - existing_count).alias("new_rows"),
    )
