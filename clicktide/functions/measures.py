"""Metric definitions shared by the batch and speed layers."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicktide.functions.clock import integer_divide

# Actions counted by the views, exactly as producers write them. Other actions contribute zero.
PURCHASE = "purchase"
ADD_TO_CART = "add_to_cart"
PAGE_VIEW = "page_view"
COUNTED_ACTIONS = (PURCHASE, ADD_TO_CART, PAGE_VIEW)
COUNT_COLUMNS = tuple(f"{action}_count" for action in COUNTED_ACTIONS)

# Referrer value for navigation between the shop's own pages.
INTERNAL = "Internal"

# 4,096 registers: about 1.6% standard error in at most 4 kB.
SKETCH_BITS = 12


def is_action(*actions: str) -> Column:
    """Check whether the row's action exactly matches one of `actions`."""
    return F.col("action").isin(*actions)


def action_counts() -> list[Column]:
    """Return one count aggregate for each action in `COUNTED_ACTIONS`."""
    action_columns = zip(COUNTED_ACTIONS, COUNT_COLUMNS, strict=True)
    return [
        F.expr(f"count_if(action = '{action}') AS {name}")
        for action, name in action_columns
    ]


def sums(columns: Iterable[str] = COUNT_COLUMNS) -> list[Column]:
    """Return aggregates that sum partial counts, preserving the column names."""
    return [F.expr(f"sum({name}) AS {name}") for name in columns]


def exact_visitors() -> Column:
    """Count distinct visitors exactly. The empty string counts as a visitor; null does not."""
    return F.expr("count(DISTINCT visitor) AS unique_visitors")


def visitor_sketch(bits: int = SKETCH_BITS) -> Column:
    """Build a mergeable HyperLogLog sketch of a group's visitors.

    Visitor IDs are hashed first because the sketch would otherwise ignore the empty string.
    """
    hash_expr = "CASE WHEN visitor IS NOT NULL THEN xxhash64(visitor) END"
    return F.expr(f"hll_sketch_agg({hash_expr}, {bits}) AS visitor_sketch")


def merge_visitor_sketches() -> Column:
    """Merge a group's visitor sketches into one."""
    return F.expr("hll_union_agg(visitor_sketch) AS visitor_sketch")


def estimated_visitors() -> Column:
    """Estimate the distinct visitor count from the union of a group's sketches."""
    return F.expr(
        "hll_sketch_estimate(hll_union_agg(visitor_sketch)) AS unique_visitors"
    )


def views_per_purchase(page_views: Column, purchases: Column) -> Column:
    """Return the under-exposed ratio: page views per purchase, truncated, or 0 if no purchases."""
    return F.when(purchases > 0, integer_divide(page_views, purchases)).otherwise(0)


def under_exposed() -> Column:
    """Compute `views_per_purchase` from a row's action counts."""
    ratio = views_per_purchase(F.col("page_view_count"), F.col("purchase_count"))
    return ratio.alias("under_exposed")
