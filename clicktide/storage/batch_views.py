"""Storage and versioning for the batch layer's activity and visitor views."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.frames import Transform, as_is, union_by_name
from clicktide.functions.measures import COUNT_COLUMNS
from clicktide.operators.joins import join_lookup
from clicktide.schemas import ACTION_COUNTS_SCHEMA, PRODUCT_HOUR_KEY
from clicktide.session import default_settings
from clicktide.storage.folders import Folder
from clicktide.storage.partitioned import MANY_FILES_SETTINGS, PartitionedTable
from clicktide.storage.scratch import cached

ACTIVITY_VIEW = "activity_by_product"
VISITORS_VIEW = "visitors_by_product"

# Both views are written from one cached shuffle, where AQE must be able to split skewed hours.
SHARED_SHUFFLE_SETTINGS = MANY_FILES_SETTINGS | {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


class BatchViews:
    """Action counts and exact unique visitors per product and hour, each partitioned by hour."""

    def __init__(self, folder: Folder):
        key_schema = "product string, timestamp_hour bigint"
        partition_columns = ["timestamp_hour"]
        self.folder = folder
        self.activity = PartitionedTable(
            folder / ACTIVITY_VIEW,
            f"{key_schema}, {ACTION_COUNTS_SCHEMA}",
            partition_columns,
        )
        self.visitors = PartitionedTable(
            folder / VISITORS_VIEW,
            f"{key_schema}, unique_visitors bigint",
            partition_columns,
        )

    @classmethod
    def in_service(cls, folder: Folder) -> "BatchViews":
        """Return the views stored directly in `folder`, falling back to its current version."""
        if (folder / ACTIVITY_VIEW).exists():
            return cls(folder)
        version = VersionedOutput(folder).current()
        if not (version / ACTIVITY_VIEW).exists():
            raise FileNotFoundError(f"no batch views in {folder.path}")
        return cls(version)

    def replace_hours(self, hourly: DataFrame) -> None:
        """Overwrite both views' partitions for the hours present in `hourly`."""
        rebalanced = hourly.hint("rebalance", "timestamp_hour")
        with default_settings(hourly.sparkSession, SHARED_SHUFFLE_SETTINGS), cached(
            rebalanced
        ):
            self.activity.replace(
                rebalanced.select(*PRODUCT_HOUR_KEY, *COUNT_COLUMNS), arranged=True
            )
            self.visitors.replace(
                rebalanced.select(*PRODUCT_HOUR_KEY, "unique_visitors"), arranged=True
            )

    def write_corrected(self, target: "BatchViews", corrections: DataFrame) -> None:
        """Copy both views to `target`, upserting `corrections` and omitting `dropped` keys."""
        for source_view, target_view in (
            (self.activity, target.activity),
            (self.visitors, target.visitors),
        ):
            existing = source_view.read()
            is_correction = F.col("dropped").isNotNull()
            metric_columns = (
                name for name in existing.columns if name not in PRODUCT_HOUR_KEY
            )
            latest_values = (
                F.max_by(name, is_correction).alias(name) for name in metric_columns
            )
            corrected = (
                union_by_name(
                    existing, corrections.select(*existing.columns, "dropped")
                )
                .repartitionByRange("timestamp_hour", "product")
                .groupBy(*PRODUCT_HOUR_KEY)
                .agg(*latest_values, F.count_if("dropped").alias("dropped"))
            )
            target_view.replace(
                corrected.filter(F.col("dropped") == 0).drop("dropped"), arranged=True
            )

    def publish(self) -> None:
        """Register the current contents of both views as temporary views in the session."""
        self.activity.read().createOrReplaceTempView(ACTIVITY_VIEW)
        self.visitors.read().createOrReplaceTempView(VISITORS_VIEW)

    def read(self, transform: Transform = as_is) -> DataFrame:
        """Apply `transform` to each view, then null-safe join them on product and hour."""
        joined = join_lookup(
            transform(self.activity.read()),
            transform(self.visitors.read()),
            PRODUCT_HOUR_KEY,
        )
        return joined.select(*PRODUCT_HOUR_KEY, *COUNT_COLUMNS, "unique_visitors")


class VersionedOutput:
    """A versioned output directory. Readers use the latest version that is marked complete."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def current(self) -> Folder:
        """Return the directory of the latest complete version."""
        for version in reversed(self.folder.children()):
            if version.is_complete():
                return version
        raise FileNotFoundError(f"no complete version in {self.folder.path}")

    @contextmanager
    def build(self) -> Iterator[Folder]:
        """Yield the next version's directory and mark it complete only if the block succeeds."""
        version_numbers = [
            int(version.name.split("_")[1]) for version in self.folder.children()
        ]
        version = self.folder.fresh(
            f"version_{max(version_numbers, default=0) + 1:08d}"
        )
        yield version
        version.mark_complete()
