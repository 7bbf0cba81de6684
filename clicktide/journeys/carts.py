"""Conversion funnel and cart abandonment analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.frames import union_by_name
from clicktide.functions.clock import DAY_MS, saturating_subtract, utc_ms
from clicktide.functions.measures import (
    ADD_TO_CART,
    COUNTED_ACTIONS,
    PAGE_VIEW,
    PURCHASE,
    is_action,
)
from clicktide.functions.text import filled
from clicktide.journeys.sessions import (
    RECORD_ORDER,
    SESSION,
    along_records,
    in_sessions,
    position,
)
from clicktide.operators.joins import join_lookup
from clicktide.operators.running import RunningAggregate
from clicktide.sources import tables
from clicktide.storage.scratch import materialize

REMOVE_FROM_CART = "remove_from_cart"
CART_TTL_MS = DAY_MS


def build_funnel(records: DataFrame) -> DataFrame:
    """Count the sessions per product that reach each funnel stage: view, add to cart, purchase.

    Each stage is the earliest matching record after the previous stage. This takes one aggregation
    and one join, and avoids sorting or collecting a session's records.
    """
    funnel_key = (*SESSION, "product")
    hits = in_sessions(records).filter(filled("product") & is_action(*COUNTED_ACTIONS))
    hits = materialize(
        hits.select(*funnel_key, "action", position().alias("at")), "hits"
    )

    def build_next_stage(previous_stage: DataFrame, action: str) -> DataFrame:
        lower_bounds = previous_stage.withColumnRenamed("at", "since")
        return (
            join_lookup(
                hits.filter(is_action(action)), lower_bounds, funnel_key, "inner"
            )
            .filter(F.col("at") > F.col("since"))
            .groupBy(*funnel_key, "view_ms")
            .agg(F.min("at").alias("at"))
        )

    views = (
        hits.filter(is_action(PAGE_VIEW))
        .groupBy(*funnel_key)
        .agg(F.min("at").alias("at"))
    )
    stages = {"viewed": views.withColumn("view_ms", F.col("at.event_ms"))}
    stages["carted"] = build_next_stage(stages["viewed"], ADD_TO_CART)
    stages["purchased"] = build_next_stage(stages["carted"], PURCHASE)

    stage = F.col("stage")
    ms_to_purchase = F.when(
        stage == "purchased", F.col("at.event_ms") - F.col("view_ms")
    )
    return (
        union_by_name(
            *(df.withColumn("stage", F.lit(name)) for name, df in stages.items())
        )
        .groupBy("product")
        .agg(
            *(F.count_if(stage == name).alias(name) for name in stages),
            F.avg(ms_to_purchase).alias("mean_ms_to_purchase"),
        )
    )


def match_cart_closing_events(
    records: DataFrame, closing_actions: Sequence[str]
) -> DataFrame:
    """Return add-to-cart records with their `closing` event, null if none occurs within a day.

    `closing` has the timestamp, ID and action of the next record with one of the
    `closing_actions` for the same visitor and product.
    """
    is_closing = is_action(*closing_actions)
    cart_events = records.filter(
        filled("visitor", "product") & (is_action(ADD_TO_CART) | is_closing)
    )
    next_closing_event = RunningAggregate(
        F.min, F.when(is_closing, F.struct(*RECORD_ORDER, "action")), backward=True
    )
    is_within_ttl = saturating_subtract("closing.event_ms", "event_ms") <= CART_TTL_MS
    return (
        along_records(cart_events, ["visitor", "product"], closing=next_closing_event)
        .filter(is_action(ADD_TO_CART))
        .withColumn("closing", F.when(is_within_ttl, F.col("closing")))
    )


def classify_cart_outcomes(records: DataFrame, as_of_ms: int) -> DataFrame:
    """Classify each add-to-cart event as 'purchased', 'removed', 'abandoned' or still 'open'."""
    closing_action = F.col("closing.action")
    outcome = (
        F.when(closing_action == PURCHASE, "purchased")
        .when(closing_action == REMOVE_FROM_CART, "removed")
        .when(F.col("event_ms") > as_of_ms - CART_TTL_MS, "open")
        .otherwise("abandoned")
    )
    return match_cart_closing_events(records, [PURCHASE, REMOVE_FROM_CART]).select(
        "record_id",
        "visitor",
        "product",
        outcome.alias("outcome"),
        F.col("closing.record_id").alias("closing_record_id"),
        (F.col("closing.event_ms") - F.col("event_ms")).alias("wait_ms"),
    )


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's session funnel from view to cart to purchase."""
    return build_funnel(tables.weblog_records(spark, data_dir))


def cart_abandonment(
    spark: SparkSession, data_dir: str, as_of: str = "2025-03-01"
) -> DataFrame:
    """Report the outcome of every add-to-cart event within a one-day window."""
    return classify_cart_outcomes(tables.weblog_records(spark, data_dir), utc_ms(as_of))
