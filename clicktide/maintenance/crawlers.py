"""Remove crawler traffic from the master dataset and correct the batch views it inflated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.measures import (
    ADD_TO_CART,
    PURCHASE,
    action_counts,
    exact_visitors,
    is_action,
)
from clicktide.functions.text import filled
from clicktide.operators.joins import MAX_NARROW_BROADCAST_ROWS, join_lookup
from clicktide.plans.batch_layer import rebuild_views
from clicktide.schemas import PRODUCT_HOUR_KEY
from clicktide.sources import tables
from clicktide.storage.batch_views import BatchViews, VersionedOutput
from clicktide.storage.folders import Folder
from clicktide.storage.master import MasterDataset
from clicktide.storage.scratch import materialize, create_scratch_folder

MIN_CRAWLER_HOURS = 24


def find_crawlers(
    activities: DataFrame, min_hours: int = MIN_CRAWLER_HOURS
) -> DataFrame:
    """Return visitors active in at least `min_hours` distinct hours who never add to cart or buy."""
    return (
        activities.filter(filled("visitor"))
        .groupBy("visitor")
        .agg(
            F.count_distinct("timestamp_hour").alias("hours"),
            F.count_if(is_action(ADD_TO_CART, PURCHASE)).alias("shopping"),
        )
        .filter((F.col("hours") >= min_hours) & (F.col("shopping") == 0))
        .select("visitor")
    )


def purge_crawlers(
    activities: DataFrame, destination: Folder, versions: VersionedOutput
) -> DataFrame:
    """Write the dataset without crawlers to `destination`, and publish corrected views.

    Only keys that had rows removed are updated; keys with no remaining rows are dropped from the
    views. Returns the affected keys with their new values.
    """
    crawlers = materialize(find_crawlers(activities), "crawlers").withColumn(
        "crawler", F.lit(True)
    )
    flagged = join_lookup(activities, crawlers, ["visitor"])
    is_retained = F.col("crawler").isNull()
    MasterDataset.from_rows(destination, flagged.filter(is_retained))

    corrections = materialize(
        prefilter_by_keys(flagged, flagged.filter(~is_retained))
        .withColumns(
            {name: F.when(is_retained, F.col(name)) for name in ("action", "visitor")}
        )
        .groupBy(*PRODUCT_HOUR_KEY)
        .agg(
            F.count("crawler").alias("removed_rows"),
            *action_counts(),
            exact_visitors(),
            (F.count_if(is_retained) == 0).alias("dropped"),
        )
        .filter(F.col("removed_rows") > 0),
        "corrections",
    )
    if not corrections.isEmpty():
        _correct_views(versions, corrections)
    return corrections.drop("purchase_count", "add_to_cart_count")


def prefilter_by_keys(df: DataFrame, removed: DataFrame) -> DataFrame:
    """Filter `df` to the keys in `removed` with a fixed-size Bloom filter, allowing false positives."""
    key_hash = F.xxhash64(*PRODUCT_HOUR_KEY)
    word_index = F.pmod(
        F.shiftright(key_hash, 6), F.lit(MAX_NARROW_BROADCAST_ROWS)
    ).alias("_word")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitset = removed.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_bits"))
    candidates = df.select("*", word_index).join(F.broadcast(bitset), "_word")
    return candidates.filter(F.col("_bits").bitwiseAND(bit_mask) != 0).drop(
        "_word", "_bits"
    )


def _correct_views(versions: VersionedOutput, corrections: DataFrame) -> None:
    current_views = BatchViews(versions.current())
    with versions.build() as folder:
        current_views.write_corrected(BatchViews(folder), corrections)


def crawler_purge_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge crawlers from the master dataset and its views, and return the affected keys."""
    activities = tables.master_activity(spark, data_dir)
    folder = create_scratch_folder(spark, "purge")
    versions = VersionedOutput(folder / "views")
    rebuild_views(activities, versions)
    return purge_crawlers(activities, folder / "master", versions)
