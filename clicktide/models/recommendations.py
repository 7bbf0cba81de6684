"""Item-to-item product recommendations based on co-occurrence in visitor histories.

A product's score for a visitor combines its popularity with its affinity to the products that the
visitor has interacted with. Affinities are sparse, so the top products can be found without scoring
the full catalogue: only products with an affinity and the most popular products are candidates.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.frames import both_ways, union_by_name, write_table
from clicktide.functions.clock import utc_ms
from clicktide.functions.measures import ADD_TO_CART, PURCHASE, is_action
from clicktide.functions.text import filled
from clicktide.operators.joins import join_lookup
from clicktide.operators.ranking import top_per_group
from clicktide.operators.running import RunningAggregate, with_row_number, with_running
from clicktide.operators.spread import estimate_task_count
from clicktide.sources import tables
from clicktide.storage.scratch import materialize, create_scratch_folder

# Products co-occur if a visitor's first interactions with them are at most this many steps apart.
CONTEXT_WINDOW_SIZE = 3
# An affinity is dropped unless the pair co-occurs at least twice and reaches this score.
# This regularises the model and limits each product to 66 affinities, regardless of popularity.
MIN_AFFINITY = 0.015
CONTEXT_PRIOR = 10
AFFINITY_WEIGHT = 0.7
# Number of most popular products to broadcast. Affects the query plan, not the results.
HEAD_PRODUCTS = 10_000
# Estimated number of candidates per seen product; used only to choose the task count.
CANDIDATES_PER_PRODUCT = 4


def _aggregate_interactions(activities: DataFrame) -> DataFrame:
    """Compute the first interaction hour and an interest score per visitor and product."""
    action_weight = (
        F.when(is_action(PURCHASE), 3).when(is_action(ADD_TO_CART), 2).otherwise(1)
    )
    return activities.groupBy("visitor", "product").agg(
        F.min("timestamp_hour").alias("first_hour"),
        F.log1p(F.sum(action_weight)).alias("interest"),
    )


def _rank_products_by_popularity(interactions: DataFrame) -> DataFrame:
    """Rank products by distinct visitor count (`fans`). The `rank` also serves as a product ID."""
    visitor_counts = interactions.groupBy("product").agg(
        (-F.count("*")).alias("most_first")
    )
    ranked = with_row_number(visitor_counts, ["most_first", "product"], "rank")
    return ranked.select("product", "rank", (-F.col("most_first")).alias("fans"))


def count_cooccurrences(seen_products: DataFrame) -> DataFrame:
    """Count how often each product pair (`rank`, `other`) co-occurs within the context window.

    The master dataset has only hourly timestamps, so ties are broken pseudo-randomly. Each first
    interaction is numbered and joined to the next few, so its cost is independent of history length.
    """
    interactions = seen_products.select(
        "visitor", "first_hour", F.xxhash64("visitor", "rank").alias("tie"), "rank"
    )
    order_cols = ["first_hour", "tie", "rank"]
    steps = with_running(
        interactions, ["visitor"], order_cols, step=RunningAggregate(F.sum, F.lit(1))
    )
    steps = materialize(steps.select("visitor", "step", "rank"), "steps")
    next_steps = F.explode(
        F.sequence(F.col("step") + 1, F.col("step") + CONTEXT_WINDOW_SIZE)
    )
    return (
        steps.withColumn("step", next_steps)
        .join(steps.withColumnRenamed("rank", "other"), ["visitor", "step"])
        .select("rank", "other")
        .transform(both_ways, "rank", "other")
        .groupBy("rank", "other")
        .count()
    )


def _compute_affinities(seen_products: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the related products and total co-occurrences (`context`) of each product `rank`.

    The parallel arrays `others`, `counts` and `fans` hold the related products' IDs, co-occurrence
    counts and visitor counts.
    """
    cooccurrences = count_cooccurrences(seen_products)
    context_totals = cooccurrences.groupBy("rank").agg(F.sum("count").alias("context"))
    repeated_pairs = join_lookup(
        cooccurrences.filter(F.col("count") > 1), context_totals, ["rank"]
    )
    visitor_counts = catalogue.select(F.col("rank").alias("other"), "fans")
    array_aliases = {"other": "others", "count": "counts", "fans": "fans"}
    return (
        join_lookup(
            repeated_pairs.filter(_affinity_score() >= MIN_AFFINITY),
            visitor_counts,
            ["other"],
        )
        .groupBy("rank", "context")
        .agg(F.sort_array(F.collect_list(F.struct(*array_aliases))).alias("all"))
        .select(
            "rank",
            "context",
            *(
                F.col("all")[field].alias(alias)
                for field, alias in array_aliases.items()
            ),
        )
    )


def _affinity_score() -> Column:
    """Return a related product's smoothed share of a product's total co-occurrences."""
    return F.col("count") / (F.col("context") + CONTEXT_PRIOR)


def _generate_candidates(seeds: DataFrame, top_k: int) -> DataFrame:
    """Expand seeds into unseen candidates with a weighted affinity (`pull`) and, if known, `fans`.

    A seed is a product that the visitor has seen, with its affinities. A seed with a null `rank`
    expands to enough of the most popular products to fill all `top_k` recommendations.
    """
    popular_ranks = F.sequence(F.lit(1), F.col("products") + top_k)
    related_ranks = F.concat(F.coalesce("others", F.array()), F.array("rank"))
    ranks = F.when(F.col("rank").isNull(), popular_ranks).otherwise(related_ranks)
    candidates = F.arrays_zip(
        ranks, *(F.coalesce(name, F.array()) for name in ("counts", "fans"))
    )
    seed_cols = ("visitor", "share", "context", F.col("rank").alias("met"))
    return (
        seeds.select(*seed_cols, F.inline(candidates).alias("rank", "count", "fans"))
        .groupBy("visitor", "rank")
        .agg(
            F.coalesce(F.sum(F.col("share") * _affinity_score()), F.lit(0.0)).alias(
                "pull"
            ),
            F.max("fans").alias("fans"),
            F.count_if(F.col("rank") == F.col("met")).alias("is_met"),
        )
        .filter(F.col("is_met") == 0)
    )


def recommend(
    activities: DataFrame, top_k: int = 10, head_products: int = HEAD_PRODUCTS
) -> DataFrame:
    """Return each visitor's `top_k` unseen products, chosen from the products in `activities`."""
    interactions = materialize(
        _aggregate_interactions(activities.filter(filled("visitor", "product"))),
        "interests",
    )
    catalogue = materialize(_rank_products_by_popularity(interactions), "catalogue")
    visitor_totals = interactions.groupBy("visitor").agg(
        F.count("*").alias("products"), F.sum("interest").alias("all_interest")
    )
    seen_products = join_lookup(
        join_lookup(interactions, catalogue, ["product"]), visitor_totals, ["visitor"]
    )
    share = (F.col("interest") / F.col("all_interest")).alias("share")
    seen_products = materialize(
        seen_products.select("visitor", "rank", "first_hour", "products", share), "met"
    )

    affinities = materialize(
        _compute_affinities(seen_products, catalogue), "affinities"
    )
    seeds = union_by_name(
        join_lookup(seen_products, affinities, ["rank"]),
        visitor_totals.select("visitor", "products"),
    )
    popularity_lookup = catalogue.select("rank", F.col("fans").alias("listed_fans"))
    head_lookup = F.broadcast(popularity_lookup.filter(F.col("rank") <= head_products))

    # Repartition short histories by visitor before exploding seeds, so aggregation, scoring and
    # top-k need no further shuffle. Very long histories stay spread across tasks to avoid skew.
    has_short_history = F.col("products") + top_k <= head_products
    num_partitions = estimate_task_count(seen_products, CANDIDATES_PER_PRODUCT)
    partitioned_seeds = seeds.filter(has_short_history).repartition(
        num_partitions, "visitor"
    )
    short_history_candidates = _generate_candidates(partitioned_seeds, top_k).join(
        head_lookup, "rank", "left"
    )
    long_history_candidates = join_lookup(
        _generate_candidates(seeds.filter(~has_short_history), top_k),
        popularity_lookup,
        ["rank"],
    )

    popularity = F.coalesce("fans", "listed_fans") / max(interactions.count(), 1)
    score = AFFINITY_WEIGHT * F.col("pull") + (1 - AFFINITY_WEIGHT) * popularity

    def select_top_k(candidates: DataFrame) -> DataFrame:
        scored = candidates.select("visitor", "rank", score.alias("score")).dropna()
        return top_per_group(scored, ["visitor"], [F.desc("score"), "rank"], top_k)

    recommendations = join_lookup(
        union_by_name(
            select_top_k(short_history_candidates),
            select_top_k(long_history_candidates),
        ),
        catalogue.drop("fans"),
        ["rank"],
    )
    return recommendations.select("visitor", "place", "product", "score")


def product_recommendations(
    spark: SparkSession, data_dir: str, end: str = "2025-03-14"
) -> DataFrame:
    """Write the top ten unseen products per visitor active before `end`, and return the table."""
    history = tables.master_activity(spark, data_dir).filter(
        F.col("timestamp_hour") < utc_ms(end)
    )
    return write_table(
        recommend(history), create_scratch_folder(spark, "recommendations").path
    )
