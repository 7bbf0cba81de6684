"""Simulate a cutover to a new batch view version while the stream keeps running."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.frames import union_by_name
from clicktide.functions.clock import broker_ms, utc_ms
from clicktide.functions.measures import COUNT_COLUMNS, sums
from clicktide.ingest.stream import append_to_master, read_uningested_messages
from clicktide.operators.joins import join_lookup, broadcast_if_small
from clicktide.operators.spread import estimate_task_count
from clicktide.plans.serving import (
    SERVED_ACTIVITY_VIEW,
    ServedActivity,
    store_counts_with_offsets,
)
from clicktide.schemas import PARTITION_KEY, PRODUCT_HOUR_KEY
from clicktide.sources import tables
from clicktide.storage.batch_views import VersionedOutput
from clicktide.storage.master import MasterDataset
from clicktide.storage.scratch import materialize, create_scratch_folder
from clicktide.streaming.replay import Replay


def _with_stage(messages: DataFrame, *cutoffs_ms: int) -> DataFrame:
    """Add a synthetic `stage` timestamp that splits the replay at the given cutoffs.

    It starts at 0 ms and advances by 1 ms after each partition's last offset before a cutoff.
    Stages follow offsets because consumers read by offset and arrival times may be out of order.
    """
    max_offsets = (
        F.max(F.when(broker_ms() < cutoff_ms, F.col("msg_offset")))
        for cutoff_ms in cutoffs_ms
    )
    cutoff_offsets = messages.groupBy(*PARTITION_KEY).agg(
        F.array(*max_offsets).alias("marks")
    )
    passed_cutoffs = F.filter(
        "marks", lambda offset: offset.isNull() | (offset < F.col("msg_offset"))
    )
    joined = join_lookup(messages, broadcast_if_small(cutoff_offsets), PARTITION_KEY)
    return joined.withColumn("stage", F.timestamp_millis(F.size(passed_cutoffs))).drop(
        "marks"
    )


def _select_page_views(counts: DataFrame, output_col: str) -> DataFrame:
    return counts.select(*PRODUCT_HOUR_KEY, F.col("page_view_count").alias(output_col))


def serving_handover(
    spark: SparkSession,
    data_dir: str,
    build_at: str = "2025-03-18 12:30",
    switch_at: str = "2025-03-18 20:30",
) -> DataFrame:
    """Return the final served counts and the page views served just before and after a cutover."""
    activities = tables.master_activity(spark, data_dir)
    master = MasterDataset.from_rows(create_scratch_folder(spark, "master"), activities)
    versions = VersionedOutput(create_scratch_folder(spark, "views"))
    store_counts_with_offsets(activities, versions)

    def snapshot_page_views(name: str) -> DataFrame:
        return materialize(
            _select_page_views(spark.table(SERVED_ACTIVITY_VIEW), name), name
        )

    messages = tables.weblog_messages(spark, data_dir)
    staged_messages = _with_stage(messages, utc_ms(build_at), utc_ms(switch_at))
    with Replay(
        staged_messages, "stage", pauses_ms=[1, 2]
    ) as replayer, replayer.job() as job:
        append_to_master(
            read_uningested_messages(replayer.source, master, job), master, job
        )
        served_activity = ServedActivity(replayer.source, job, versions)
        replayer.play(job, until_ms=1)
        with served_activity.handover(master.read()):
            replayer.play(job, until_ms=2)
            before_cutover = snapshot_page_views("page_views_before")
        after_cutover = snapshot_page_views("page_views_after")
        replayer.play(job)

    speed_page_views = _select_page_views(
        served_activity.speed_view.read(), "speed_page_views"
    )
    # Keys are unique within each input, so map-side partial aggregation would only waste memory.
    return (
        union_by_name(
            spark.table(SERVED_ACTIVITY_VIEW),
            speed_page_views,
            before_cutover,
            after_cutover,
        )
        .repartition(estimate_task_count(after_cutover), *PRODUCT_HOUR_KEY)
        .groupBy(*PRODUCT_HOUR_KEY)
        .agg(
            *sums(
                [
                    *COUNT_COLUMNS,
                    "speed_page_views",
                    "page_views_before",
                    "page_views_after",
                ]
            )
        )
        .fillna({"speed_page_views": 0})
    )
