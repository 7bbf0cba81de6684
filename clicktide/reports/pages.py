"""Click graph reports: page transitions, PageRank and click depth from observed clicks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.frames import union_by_name
from clicktide.functions.measures import INTERNAL
from clicktide.functions.text import filled, null_if_empty
from clicktide.operators.graphs import shortest_paths, weighted_page_rank
from clicktide.operators.rollup import with_share
from clicktide.sources import tables
from clicktide.storage.scratch import materialize

HOME_PAGE = "Page-0"


def is_internal_click() -> Column:
    """Return a predicate matching internal clicks from `prev_page` to `page`."""
    return (F.col("referrer") == INTERNAL) & filled("prev_page", "page")


def build_click_graph(activities: DataFrame) -> DataFrame:
    """Build directed edges between pages, weighted by internal click count."""
    endpoints = (F.col("prev_page").alias("source"), F.col("page").alias("target"))
    return (
        activities.filter(is_internal_click())
        .groupBy(*endpoints)
        .agg(F.count("*").alias("weight"))
    )


def transitions(activities: DataFrame) -> DataFrame:
    """Compute clicks, visitors, transition probability and reverse clicks for each page pair."""
    counts = (
        activities.filter(is_internal_click())
        .groupBy("prev_page", "page")
        .agg(
            F.count("*").alias("click_count"),
            F.count_distinct(null_if_empty("visitor")).alias("visitors"),
        )
    )
    counts = materialize(counts, "transitions")
    reverse_counts = counts.select("page", "prev_page", "click_count")
    return (
        with_share(counts, ["prev_page"], "click_count", "probability")
        .join(
            reverse_counts.toDF("prev_page", "page", "reverse_count"),
            ["prev_page", "page"],
            "left",
        )
        .fillna({"reverse_count": 0})
    )


def rank_pages(
    activities: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each page's click-weighted PageRank and inbound click count."""
    edges = materialize(build_click_graph(activities), "clicks")
    inbound = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("clicks_in")
    )
    scores = weighted_page_rank(edges, iterations, damping).join(
        inbound, "node", "left"
    )
    return scores.fillna({"clicks_in": 0}).withColumnRenamed("node", "page")


def compute_click_depths(
    activities: DataFrame, home_page: str = HOME_PAGE
) -> DataFrame:
    """Compute each page's click depth from `home_page` and its predecessor; null if unreachable."""
    edges = activities.filter(filled("page")).select(
        F.when(is_internal_click(), F.col("prev_page")).alias("source"),
        F.col("page").alias("target"),
    )
    edges = materialize(edges.distinct(), "sightings")
    pages = union_by_name(
        *(edges.select(F.col(name).alias("node")) for name in edges.columns)
    )
    paths = shortest_paths(edges.dropna(), home_page)
    return (
        pages.dropna()
        .distinct()
        .join(paths, "node", "full")
        .select(F.col("node").alias("page"), "depth", F.col("via").alias("via_page"))
    )


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return internal click counts and transition probabilities between pages."""
    return transitions(tables.master_activity(spark, data_dir))


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PageRank of each page in the internal click graph."""
    return rank_pages(tables.master_activity(spark, data_dir))


def page_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum number of clicks from the home page to each page."""
    return compute_click_depths(tables.master_activity(spark, data_dir))
