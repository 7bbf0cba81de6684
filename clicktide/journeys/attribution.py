"""Attribute purchases to traffic sources."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.frames import union_by_name
from clicktide.functions.clock import DAY_MS
from clicktide.functions.measures import INTERNAL, PURCHASE, is_action
from clicktide.functions.text import filled
from clicktide.journeys.sessions import RECORD_ORDER, position
from clicktide.operators.joins import join_lookup, collect_bounded
from clicktide.operators.running import RunningAggregate, look_back, with_running
from clicktide.reports.audiences import list_external_sources
from clicktide.sources import tables
from clicktide.storage.scratch import materialize

ATTRIBUTION_WINDOW_MS = 7 * DAY_MS

# Markov chain states. The listed sources are numbered consecutively from `FIRST_SOURCE`.
BOUGHT, LOST, START, FIRST_SOURCE = range(4)


def attribute_first_and_last_touch(
    records: DataFrame, window_ms: int = ATTRIBUTION_WINDOW_MS
) -> DataFrame:
    """Return each purchase's external touch count and first and last referrer in the window."""
    purchases = records.filter(is_action(PURCHASE)).select("visitor", *RECORD_ORDER)
    touches = records.filter(
        filled("visitor", "referrer") & (F.col("referrer") != INTERNAL)
    )
    attributed = look_back(
        purchases.filter(filled("visitor")),
        touches.select("visitor", *RECORD_ORDER, "referrer"),
        ["visitor"],
        window_ms,
        tie_break="record_id",
    )
    return union_by_name(attributed, purchases.filter(~filled("visitor"))).select(
        "record_id",
        F.coalesce("events", F.lit(0)).alias("touches"),
        F.col("first_event.referrer").alias("first_referrer"),
        F.col("last_event.referrer").alias("last_referrer"),
        (F.col("event_ms") - F.col("last_event.event_ms")).alias("ms_since_last"),
    )


def build_journey_transitions(records: DataFrame, sources: list[str]) -> DataFrame:
    """Return each visitor's transitions, `from_state` to `state`, up to their first purchase."""
    hits = records.filter(filled("visitor"))
    first_purchase = F.min(F.when(is_action(PURCHASE), position()))
    visitors = hits.groupBy("visitor").agg(first_purchase.alias("purchase"))

    purchase = F.col("purchase")
    source_position = F.array_position(
        F.lit(sources).cast("array<string>"), F.col("referrer")
    )
    touches = (
        join_lookup(hits.filter(F.col("referrer").isin(sources)), visitors, ["visitor"])
        .filter(purchase.isNull() | (position() <= purchase))
        .select(
            "visitor",
            *RECORD_ORDER,
            (source_position - 1 + FIRST_SOURCE).alias("state")
        )
    )
    terminal_state = F.when(purchase.isNull(), LOST).otherwise(BOUGHT)
    terminal_rows = visitors.select("visitor", terminal_state.alias("state"))
    order_by = ("is_end", *RECORD_ORDER)
    states = union_by_name(touches, terminal_rows).withColumn(
        "is_end", F.col("event_ms").isNull()
    )
    previous_state = RunningAggregate(
        F.max, F.struct(*order_by, "state"), inclusive=False
    )
    with_previous = with_running(
        materialize(states, "states"), ["visitor"], order_by, previous=previous_state
    )
    from_state = F.coalesce("previous.state", F.lit(START)).alias("from_state")
    return with_previous.select("visitor", from_state, "state").filter(
        "from_state != state"
    )


def compute_conversion_probability(
    transition_counts: np.ndarray, removed_state: int | None = None
) -> float:
    """Return the probability of reaching `BOUGHT` from `START`, treating `removed_state` as lost."""
    transition_matrix = transition_counts / np.maximum(
        transition_counts.sum(axis=1, keepdims=True), 1
    )
    if removed_state is not None:
        transition_matrix[removed_state] = 0
    identity = np.eye(len(transition_matrix))
    return float(np.linalg.solve(identity - transition_matrix, identity[BOUGHT])[START])


def compute_removal_effects(records: DataFrame, referrers: DataFrame) -> DataFrame:
    """Compute each source's Markov removal effect: the relative drop in conversion probability.

    Spark counts the transitions. With one state per listed source, the chain is small enough to
    solve on the driver.
    """
    sources = list_external_sources(referrers)
    transitions = materialize(build_journey_transitions(records, sources), "steps")
    num_states = FIRST_SOURCE + len(sources)
    transition_counts = np.zeros((num_states, num_states))
    pair_counts = transitions.groupBy("from_state", "state").count()
    for from_state, state, count in collect_bounded(
        pair_counts, num_states**2, "kinds of step"
    ):
        transition_counts[from_state, state] = count

    base_probability = F.lit(compute_conversion_probability(transition_counts))
    removal_probabilities = [
        compute_conversion_probability(transition_counts, state)
        for state in range(FIRST_SOURCE, num_states)
    ]
    source_index = (F.col("state") - FIRST_SOURCE).cast("int")
    removal_probability = F.get(
        F.lit(removal_probabilities).cast("array<double>"), source_index
    )
    return (
        transitions.filter(F.col("state") >= FIRST_SOURCE)
        .groupBy("state")
        .agg(F.count_distinct("visitor").alias("journeys"))
        .select(
            F.get(F.lit(sources).cast("array<string>"), source_index).alias("referrer"),
            "journeys",
            base_probability.alias("base_chance"),
            removal_probability.alias("chance_without"),
            (1 - F.try_divide(removal_probability, base_probability)).alias(
                "removal_effect"
            ),
        )
    )


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase with its first and last external referrer in the preceding week."""
    return attribute_first_and_last_touch(tables.weblog_records(spark, data_dir))


def referrer_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the relative drop in conversion probability when each traffic source is removed."""
    return compute_removal_effects(
        tables.weblog_records(spark, data_dir), tables.referrer_list(spark, data_dir)
    )
