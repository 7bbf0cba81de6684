"""Migrate a master dataset from string offsets to complete, numeric offset ranges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.clock import slot
from clicktide.functions.text import strip_trailing_newline
from clicktide.operators.joins import join_lookup
from clicktide.operators.running import (
    POSITIONS_PER_BLOCK,
    RunningAggregate,
    running_in_blocks,
)
from clicktide.schemas import MASTER_COLUMNS, PARTITION_KEY, master_schema
from clicktide.sources import tables
from clicktide.storage.batch_views import VersionedOutput
from clicktide.storage.folders import Folder
from clicktide.storage.master import (
    MasterDataset,
    get_batch_end_offsets,
    parse_until_offset,
)
from clicktide.storage.scratch import create_scratch_folder

# Maps the legacy column names in the oldest datasets to their current names.
CAMEL_CASE_COLUMNS = {
    "prevPage": "prev_page",
    "kafkaPartition": "kafka_partition",
    "fromOffset": "from_offset",
    "untilOffset": "until_offset",
}


class RowCountMismatch(RuntimeError):
    """Raised when the migrated and source datasets have different row counts."""


def read_camel_case(folder: Folder) -> DataFrame:
    """Read a legacy dataset and rename its camelCase columns to the current names."""
    schema = master_schema("string")
    for old, new in CAMEL_CASE_COLUMNS.items():
        schema = schema.replace(new, old)
    activities = folder.spark.read.schema(schema).parquet(folder.path)
    return activities.withColumnsRenamed(CAMEL_CASE_COLUMNS)


def upgraded_rows(activities: DataFrame) -> DataFrame:
    """Convert offsets to numbers and strip the trailing newline from legacy `product` values.

    The legacy writer left `from_offset` empty, so it is backfilled with the end offset of the
    previous batch in the same Kafka partition.
    """
    offset_ranges = running_in_blocks(
        get_batch_end_offsets(activities).dropna().distinct(),
        PARTITION_KEY,
        ["until_offset"],
        slot("until_offset", POSITIONS_PER_BLOCK),
        from_offset=RunningAggregate(F.max, F.col("until_offset"), inclusive=False),
    )
    corrected = activities.drop("from_offset").withColumns(
        {
            "until_offset": parse_until_offset(),
            "product": strip_trailing_newline("product"),
        }
    )
    return join_lookup(corrected, offset_ranges, [*PARTITION_KEY, "until_offset"])


def upgrade_master(activities: DataFrame, versions: VersionedOutput) -> DataFrame:
    """Write the migrated dataset as a new version, and publish it only if the row counts match."""
    with versions.build() as folder:
        migrated = MasterDataset.from_rows(folder, upgraded_rows(activities)).read()
        expected = activities.count()
        written = migrated.count()
        if written != expected:
            raise RowCountMismatch(
                f"{folder.path} has {written} rows instead of {expected}"
            )
    return migrated.select(*MASTER_COLUMNS)


def master_schema_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the master dataset to the new schema, and read it back from its new location."""
    versions = VersionedOutput(create_scratch_folder(spark, "master"))
    return upgrade_master(tables.master_activity(spark, data_dir), versions)
