"""Market basket analysis: co-purchases, product families and frequent itemsets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.clock import timestamp_day
from clicktide.functions.measures import ADD_TO_CART, PURCHASE, is_action
from clicktide.functions.text import filled
from clicktide.operators.graphs import connected_components
from clicktide.operators.joins import join_lookup
from clicktide.operators.overlap import FrequentItemsets
from clicktide.sources import tables
from clicktide.storage.scratch import materialize

FAMILY_OVERLAP_PERCENT = 10


def _select_memberships(
    activities: DataFrame, group_key: Column, *actions: str
) -> DataFrame:
    filtered = activities.filter(is_action(*actions) & filled("visitor", "product"))
    return filtered.select(group_key.alias("group"), F.col("product").alias("item"))


def find_copurchased_pairs(activities: DataFrame, min_buyers: int = 2) -> DataFrame:
    """Find product pairs with at least `min_buyers` common buyers and compute their lift."""
    itemsets = FrequentItemsets(
        _select_memberships(activities, F.col("visitor"), PURCHASE), min_buyers
    )
    pairs = itemsets.pairs().toDF(
        "product_a", "product_b", "buyers_a", "buyers_b", "common_buyers"
    )
    observed = F.col("common_buyers").cast("double") * itemsets.group_count()
    expected = F.col("buyers_a").cast("double") * F.col("buyers_b")
    return pairs.withColumn("lift", observed / expected)


def find_product_families(activities: DataFrame, min_shoppers: int = 2) -> DataFrame:
    """Group carted or purchased products into families using connected components.

    Two products share an edge if they have at least `min_shoppers` shoppers in common and the
    Jaccard similarity of their shopper sets is at least 10%.
    """
    memberships = _select_memberships(
        activities, F.col("visitor"), ADD_TO_CART, PURCHASE
    )
    itemsets = FrequentItemsets(memberships, min_shoppers, FAMILY_OVERLAP_PERCENT)
    pairs = itemsets.pairs().select("item_a", "item_b")
    edges = materialize(pairs.toDF("source", "target"), "links")

    endpoints = edges.select(F.explode(F.array("source", "target")).alias("node"))
    degrees = endpoints.groupBy("node").agg(F.count("*").alias("links"))
    members = materialize(connected_components(edges).join(degrees, "node"), "members")
    families = members.groupBy("component").agg(
        F.min("node").alias("family"), F.count("*").alias("family_size")
    )
    return (
        itemsets.items.select(F.col("item").alias("node"))
        .join(join_lookup(members, families, ["component"]), "node", "left")
        .fillna({"family_size": 1, "links": 0})
        .select(
            F.col("node").alias("product"),
            F.coalesce("family", "node").alias("family"),
            "family_size",
            "links",
        )
    )


def find_frequent_itemsets(activities: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Find frequent itemsets, where a basket is the products a visitor carts or buys in one day."""
    basket_key = F.struct("visitor", timestamp_day())
    itemsets = FrequentItemsets(
        _select_memberships(activities, basket_key, ADD_TO_CART, PURCHASE), min_baskets
    )
    return itemsets.sets().select(
        F.col("items").alias("products"),
        F.size("items").alias("set_size"),
        F.col("shared").alias("baskets"),
        F.try_divide("shared", F.lit(itemsets.group_count())).alias("support"),
    )


def co_purchase_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs with at least two buyers in common."""
    return find_copurchased_pairs(tables.master_activity(spark, data_dir))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products grouped into families, connected transitively by shared shoppers."""
    return find_product_families(tables.master_activity(spark, data_dir))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return itemsets of any size that appear in at least three daily baskets."""
    return find_frequent_itemsets(tables.master_activity(spark, data_dir))
