"""Mergeable HyperLogLog (HLL) sketches to estimate visitors for any hour range without raw rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.clock import timestamp_day
from clicktide.functions.measures import (
    estimated_visitors,
    merge_visitor_sketches,
    visitor_sketch,
)
from clicktide.operators.rollup import expand_rollup_levels
from clicktide.schemas import PRODUCT_HOUR_KEY
from clicktide.sources import tables
from clicktide.storage.folders import Folder
from clicktide.storage.partitioned import PartitionedTable
from clicktide.storage.scratch import create_scratch_folder

PRECISIONS = (10, 12, 14)
HOURLY_SKETCH_SCHEMA = (
    "product string, timestamp_hour bigint, visitor_sketch binary, timestamp_day bigint"
)


def store_hourly_sketches(activities: DataFrame, folder: Folder) -> DataFrame:
    """Write one sketch per product and hour, overwriting affected days, and return the table."""
    table = PartitionedTable(folder, HOURLY_SKETCH_SCHEMA, ["timestamp_day"])
    visits = activities.dropna(subset=["product", "visitor"])
    table.replace(
        visits.groupBy(*PRODUCT_HOUR_KEY)
        .agg(visitor_sketch())
        .select("*", timestamp_day())
    )
    return table.read()


def roll_up_sketches(hourly_sketches: DataFrame) -> DataFrame:
    """Estimate unique visitors per product and day, per product, per day and in total."""
    daily_sketches = hourly_sketches.groupBy("product", "timestamp_day").agg(
        merge_visitor_sketches()
    )
    levels = expand_rollup_levels(daily_sketches, "product")
    return levels.groupBy("level", "product", "timestamp_day").agg(estimated_visitors())


def compare_precisions(
    activities: DataFrame, precisions: Sequence[int] = PRECISIONS
) -> DataFrame:
    """Return exact visitors, the HLL estimate and the sketch size per product and precision."""
    visits = activities.select("product", "visitor").dropna().distinct()
    sketch_map = F.map_from_arrays(
        F.lit(list(precisions)), F.array(*map(visitor_sketch, precisions))
    )
    product_sketches = visits.groupBy("product").agg(
        F.count("*").alias("exact_visitors"), sketch_map.alias("sketches")
    )
    return product_sketches.select(
        "*", F.explode("sketches").alias("precision_bits", "sketch")
    ).select(
        "product",
        "precision_bits",
        "exact_visitors",
        F.hll_sketch_estimate("sketch").alias("estimated_visitors"),
        F.octet_length("sketch").cast("bigint").alias("summary_bytes"),
    )


def visitor_sketch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store hourly visitor sketches and roll them up to daily, product and site-wide estimates."""
    activities = tables.master_activity(spark, data_dir)
    return roll_up_sketches(
        store_hourly_sketches(activities, create_scratch_folder(spark, "sketches"))
    )


def sketch_precision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sketch error and size at 10, 12 and 14 precision bits, for sizing streaming state."""
    return compare_precisions(tables.master_activity(spark, data_dir))
