"""Compaction of the small files created by streaming appends."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.operators.joins import join_lookup
from clicktide.schemas import MASTER_PARTITION_COLUMNS
from clicktide.storage.master import MasterDataset
from clicktide.storage.scratch import materialize


def compact(master: MasterDataset) -> DataFrame:
    """Rewrite partitions with more files than their rows need, and return stats for all partitions.

    Rows, schema and partitioning are preserved, and already compact partitions are skipped. Rows are
    staged before any partition is replaced, so an interruption cannot lose or duplicate them.
    Ingestion may run concurrently: its rows are kept, and it blocks while partitions are replaced.
    """
    master.recover()
    file_count = F.count_distinct("_metadata.file_name").cast("int")
    file_stats = (
        master.scan()
        .groupBy(*MASTER_PARTITION_COLUMNS)
        .agg(
            file_count.alias("files_before"),
            master.files_needed(F.count("*")).alias("files_needed"),
        )
    )
    stats_before = materialize(file_stats, "inventory")
    partitions = stats_before.filter("files_before > files_needed").select(
        *MASTER_PARTITION_COLUMNS
    )
    if not partitions.isEmpty():
        source = master.scan(master.hours_of(partitions))
        master.rewrite(
            join_lookup(source, partitions, MASTER_PARTITION_COLUMNS, "left_semi"),
            source,
        )

    stats_after = (
        master.scan()
        .groupBy(*MASTER_PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("until_offset").alias("batches"),
            F.count_distinct("visitor").alias("visitors"),
            file_count.alias("files_after"),
        )
    )
    return stats_after.join(stats_before, list(MASTER_PARTITION_COLUMNS)).select(
        *MASTER_PARTITION_COLUMNS,
        "row_count",
        "batches",
        "visitors",
        "files_before",
        "files_after"
    )
