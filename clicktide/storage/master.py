"""The master dataset: all ingested activities, partitioned by topic, Kafka partition and hour."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.text import parse_integer
from clicktide.schemas import (
    MASTER_COLUMNS,
    MASTER_PARTITION_COLUMNS,
    PARTITION_KEY,
    master_schema,
)
from clicktide.storage.folders import Folder
from clicktide.storage.partitioned import PartitionedTable

OFFSET_COLUMNS = ("from_offset", "until_offset")
SAVED_OFFSETS_SCHEMA = "topic string, kafka_partition bigint, saved_offset bigint"


class MasterDataset(PartitionedTable):
    """A master dataset. If existing offsets are stored as strings, new rows use strings too."""

    def __init__(self, folder: Folder, offset_type: str | None = None):
        self.offset_type = offset_type or _detect_offset_type(folder) or "bigint"
        super().__init__(
            folder, master_schema(self.offset_type), MASTER_PARTITION_COLUMNS
        )

    @classmethod
    def existing(cls, folder: Folder) -> "MasterDataset":
        """Open a dataset for a read-only job. A missing path raises instead of reading as empty."""
        if not folder.exists():
            raise FileNotFoundError(f"no master dataset at {folder.path}")
        return cls(folder)

    @classmethod
    def from_rows(cls, folder: Folder, activities: DataFrame) -> "MasterDataset":
        """Write `activities` unchanged as a new dataset."""
        dataset = cls(folder, dict(activities.dtypes)["until_offset"])
        dataset.create(activities.select(*MASTER_COLUMNS))
        return dataset

    def conform(self, activities: DataFrame) -> DataFrame:
        """Cast offsets to this dataset's offset type and select the master columns."""
        offsets = {name: F.col(name).cast(self.offset_type) for name in OFFSET_COLUMNS}
        return activities.withColumns(offsets).select(*MASTER_COLUMNS)

    def file_names(self) -> set[str]:
        """Return the data file names. The set is small, as tasks reuse names across partitions."""
        return {path.rpartition("/")[2] for path in self.scan().inputFiles()}

    def added_since(self, file_names: set[str]) -> DataFrame:
        """Return rows written since the `file_names` snapshot, without opening those files."""
        return self.scan().filter(
            ~F.col("_metadata.file_name").isin(sorted(file_names))
        )

    def _load(self, folder: Folder, partition_glob: str | None = None) -> DataFrame:
        # Partition paths encode empty strings and nulls identically, and topic is never null.
        return (
            super()
            ._load(folder, partition_glob)
            .withColumn("topic", F.coalesce("topic", F.lit("")))
        )


def parse_until_offset() -> Column:
    """Parse `until_offset` as an integer, returning null for non-integer strings."""
    return parse_integer(F.col("until_offset").cast("string"))


def get_batch_end_offsets(activities: DataFrame) -> DataFrame:
    """Return the numeric `until_offset` of every stored batch, per Kafka partition."""
    return (
        activities.select(*PARTITION_KEY, "until_offset")
        .distinct()
        .withColumn("until_offset", parse_until_offset())
    )


def saved_offsets(activities: DataFrame) -> DataFrame:
    """Return the highest end offset of each Kafka partition as `saved_offset`.

    Offsets are compared numerically, so 10 sorts after 9. End offsets are exclusive, so this is
    exactly the offset to resume from.
    """
    end_offsets = get_batch_end_offsets(activities)
    return end_offsets.groupBy(*PARTITION_KEY).agg(
        F.max("until_offset").alias("saved_offset")
    )


def _detect_offset_type(folder: Folder) -> str | None:
    """Return the offset type of the first data file under `folder`, or None if there is no data."""
    if folder.is_file():
        return dict(folder.spark.read.parquet(folder.literal_path).dtypes).get(
            "until_offset"
        )
    return next(filter(None, map(_detect_offset_type, folder.entries())), None)
