"""Reconcile the master dataset with the broker, and repair recent batches by replaying messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.frames import union_by_name
from clicktide.functions.clock import utc_ms
from clicktide.functions.lines import parse_messages
from clicktide.operators.joins import (
    join_lookup,
    broadcast_if_small,
    build_hours_filter,
)
from clicktide.operators.running import count_in_ranges
from clicktide.schemas import (
    MASTER_COLUMNS,
    MASTER_PARTITION_COLUMNS,
    PARTITION_KEY,
    OFFSET_KEY,
    TEXT_FIELDS,
)
from clicktide.sources import tables
from clicktide.storage.folders import Folder
from clicktide.storage.master import (
    MasterDataset,
    get_batch_end_offsets,
    parse_until_offset,
)
from clicktide.storage.scratch import materialize, create_scratch_folder


def reconcile_batches(
    offset_ranges: DataFrame, messages: DataFrame, master: DataFrame, through_ms: int
) -> DataFrame:
    """Compare the valid message count with the stored row count for each batch up to `through_ms`."""
    batch_key = (*PARTITION_KEY, "until_offset")
    batches = (
        offset_ranges.filter(F.col("batch_ts") <= F.timestamp_millis(F.lit(through_ms)))
        .filter(F.col("from_offset") < F.col("until_offset"))
        .groupBy(*batch_key)
        .agg(F.min("from_offset").alias("from_offset"))
    )
    valid_offsets = parse_messages(messages).select(*OFFSET_KEY).distinct()
    expected = count_in_ranges(
        batches,
        valid_offsets,
        PARTITION_KEY,
        "msg_offset",
        "from_offset",
        "until_offset",
    ).withColumnRenamed("points", "expected_rows")
    stored = (
        master.groupBy(*batch_key)
        .count()
        .groupBy(*PARTITION_KEY, parse_until_offset().alias("until_offset"))
        .agg(F.sum("count").alias("stored_rows"))
    )
    count_diff = F.col("stored_rows") - F.col("expected_rows")
    status = (
        F.when(count_diff == 0, "ok").when(count_diff < 0, "lost").otherwise("surplus")
    )
    return (
        join_lookup(expected, stored, batch_key)
        .fillna({"stored_rows": 0})
        .withColumn("status", status)
    )


class ReplayRepair:
    """Replaces stored batches by replaying the messages that the broker still retains.

    Each Kafka partition is replayed from `low`, its first batch end offset within retention, up to
    `high`, its last batch end offset. The new rows store that range, so the repair is idempotent.
    """

    def __init__(self, master: DataFrame, messages: DataFrame):
        self._master = master
        replay_ranges = broadcast_if_small(_find_replayable_ranges(master, messages))
        offset_type = dict(master.dtypes)["until_offset"]
        offset = F.col("msg_offset")
        replayed = join_lookup(messages, replay_ranges, PARTITION_KEY).filter(
            (offset >= F.col("low")) & (offset < F.col("high"))
        )
        inserted = (
            parse_messages(replayed)
            .select(
                *OFFSET_KEY,
                "timestamp_hour",
                *TEXT_FIELDS,
                F.col("low").cast(offset_type).alias("from_offset"),
                F.col("high").cast(offset_type).alias("until_offset"),
                F.lit("inserted").alias("fate"),
            )
            .distinct()
        )
        change_type = F.when(parse_until_offset() > F.col("low"), "removed").otherwise(
            "kept"
        )
        rows = union_by_name(
            join_lookup(master, replay_ranges, PARTITION_KEY).withColumn(
                "fate", change_type
            ),
            materialize(inserted, "inserted"),
        )
        self._repaired = rows.filter(F.col("fate") != "removed").select(*MASTER_COLUMNS)
        changes_by_partition = rows.filter(F.col("fate") != "kept").groupBy(
            *MASTER_PARTITION_COLUMNS
        )
        self._changes = materialize(
            changes_by_partition.agg(
                F.count_if(F.col("fate") == "removed").alias("removed_rows"),
                F.count_if(F.col("fate") == "inserted").alias("inserted_rows"),
            ),
            "changes",
        )
        self._in_changed_hours = build_hours_filter(self._changes)

    def apply_to_copy(self, destination: Folder) -> DataFrame:
        """Write the repaired dataset to a new location, and return stats for changed partitions."""
        return self._report(MasterDataset.from_rows(destination, self._repaired))

    def apply_in_place(self, dataset: MasterDataset) -> DataFrame:
        """Rewrite only the changed partitions of `dataset`, which must be the source of `master`."""
        partitions = self._changes.select(*MASTER_PARTITION_COLUMNS)
        rows = join_lookup(
            self._in_changed_hours(self._repaired),
            partitions,
            MASTER_PARTITION_COLUMNS,
            "left_semi",
        )
        if (
            rows.select(*MASTER_PARTITION_COLUMNS).distinct().count()
            < partitions.count()
        ):
            raise ValueError(
                "the repair would have to delete a folder; apply it to a copy instead"
            )
        dataset.rewrite(rows, self._in_changed_hours(self._master))
        return self._report(dataset)

    def _report(self, dataset: MasterDataset) -> DataFrame:
        by_partition = self._in_changed_hours(dataset.read()).groupBy(
            *MASTER_PARTITION_COLUMNS
        )
        counts_after = by_partition.agg(F.count("*").alias("rows_after"))
        return join_lookup(
            self._changes, counts_after, MASTER_PARTITION_COLUMNS
        ).fillna({"rows_after": 0})


def repair_working_copy(
    master: DataFrame, messages: DataFrame, copy_folder: Folder
) -> DataFrame:
    """Write a repaired copy of `master`, or rewrite only the changed partitions of an existing copy."""
    if not copy_folder.is_complete():
        report = ReplayRepair(master, messages).apply_to_copy(copy_folder)
        copy_folder.mark_complete()
        return report
    dataset = MasterDataset(copy_folder)
    dataset.recover()
    return ReplayRepair(dataset.scan(), messages).apply_in_place(dataset)


def _find_replayable_ranges(master: DataFrame, messages: DataFrame) -> DataFrame:
    earliest_offsets = messages.groupBy(*PARTITION_KEY).agg(
        F.min("msg_offset").alias("earliest")
    )
    return (
        join_lookup(get_batch_end_offsets(master), earliest_offsets, PARTITION_KEY)
        .filter(F.col("until_offset") >= F.col("earliest"))
        .groupBy(*PARTITION_KEY)
        .agg(F.min("until_offset").alias("low"), F.max("until_offset").alias("high"))
    )


def master_topic_reconcile(
    spark: SparkSession, data_dir: str, through: str = "2025-03-17"
) -> DataFrame:
    """Check each batch in the master dataset against the broker for missing or duplicate rows."""
    return reconcile_batches(
        tables.offset_ranges(spark, data_dir),
        tables.weblog_messages(spark, data_dir),
        tables.master_activity(spark, data_dir),
        utc_ms(through),
    )


def master_replay_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a copy of the master dataset; return removed, inserted and final counts per partition."""
    repair = ReplayRepair(
        tables.master_activity(spark, data_dir), tables.weblog_messages(spark, data_dir)
    )
    return repair.apply_to_copy(create_scratch_folder(spark, "master"))
