"""Test journey and report queries on small synthetic inputs against hand-computed results."""

import pytest

from clicktide.catalog import discover_queries
from clicktide.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS
from clicktide.sources.tables import OFFSET_RANGE_SCHEMA, RECORD_SCHEMA, table_path
from tests.feed import make_hit
from tests.support import (
    NOON,
    activities,
    row_multiset,
    multiset_of,
    make_df,
    minutes_after_noon,
)

MIDNIGHT = NOON - 12 * HOUR_MS

# Ann's session times out after the 31-minute gap, but not after the 30-minute gap.
# Bob's purchase precedes his add-to-cart event.
RECORDS = [
    (1, minutes_after_noon(0), "Search", "page_view", "", "Ann", "Home", "tea"),
    (2, minutes_after_noon(10), "Internal", "add_to_cart", "", "Ann", "Shelf", "tea"),
    (3, minutes_after_noon(40), "Internal", "purchase", "", "Ann", "Till", "tea"),
    (4, minutes_after_noon(71), "Mail", "add_to_cart", "", "Ann", "Shelf", "soap"),
    (
        5,
        minutes_after_noon(71),
        "Internal",
        "remove_from_cart",
        "",
        "Ann",
        "Shelf",
        "soap",
    ),
    (6, minutes_after_noon(5), "Internal", "purchase", "", "Bob", "Till", "tea"),
    (7, minutes_after_noon(5), "Search", "add_to_cart", "", "Bob", "Shelf", "tea"),
    (8, minutes_after_noon(70), None, "page_view", "", "Cy", None, "tea"),
    (9, minutes_after_noon(20), "Search", "purchase", "", "", "Till", "tea"),
]


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a catalog query by name on the given tables."""

    def run_query(query_name, **tables):
        for table_name, df in tables.items():
            df.coalesce(1).write.parquet(table_path(str(tmp_path), table_name))
        return row_multiset(discover_queries()[query_name](spark, str(tmp_path)))

    return run_query


def make_activity(visitor, action="page_view", product="tea", hours=0, **overrides):
    hour = NOON + hours * HOUR_MS
    return {
        "visitor": visitor,
        "action": action,
        "product": product,
        "timestamp_hour": hour,
    } | overrides


def test_burst_requires_twenty_hits_in_under_one_minute(spark, answer):
    timestamps = {
        "Fast": range(0, 60_001, 3000),
        "Slow": [*range(0, 57_000, 3000), 60_000],
    }
    hits = [
        (ms, "", "page_view", "", visitor, "", "")
        for visitor in timestamps
        for ms in timestamps[visitor]
    ]
    records_df = make_df(
        spark, RECORD_SCHEMA, [(record_id, *hit) for record_id, hit in enumerate(hits)]
    )
    actual = answer("burst_visitors", weblog_records=records_df)
    assert actual == multiset_of(("Fast", 20, 57_000, 57_000, 21, 0))


def test_top_products_rank_purchases_above_views_and_break_ties_by_name(spark, answer):
    views = [
        make_activity(visitor, product=product)
        for visitor in ("", None)
        for product in ("b", "B", None)
    ]
    activity_df = activities(spark, make_activity("Ann", "purchase"), *views)
    assert answer("top_products_hourly", master_activity=activity_df) == multiset_of(
        (NOON, 1, "tea", 1, 0, 0, 1),
        (NOON, 2, "B", 0, 0, 2, 1),
        (NOON, 3, "b", 0, 0, 2, 1),
    )


def test_rolling_window_looks_back_exactly_six_hours(spark, answer):
    activity_df = activities(
        spark,
        make_activity("Ann", "purchase"),
        make_activity("Bob", hours=6),
        make_activity("Bob", hours=7),
    )
    assert answer("rolling_six_hour_views", master_activity=activity_df) == multiset_of(
        ("tea", NOON, 1, 0, 0, 1),
        ("tea", NOON + 6 * HOUR_MS, 1, 0, 1, 2),
        ("tea", NOON + 7 * HOUR_MS, 0, 0, 2, 1),
    )


def test_attributes_visitor_purchases_to_channels_with_large_referrer_list(
    spark, answer
):
    activity_df = activities(
        spark,
        *(
            make_activity("Ann", referrer=referrer)
            for referrer in ("7", "7", "Elsewhere")
        ),
        make_activity("Ann", "purchase", referrer="Internal"),
        make_activity("Bob", referrer=None),
        make_activity("", referrer=""),
    )
    referrers_df = spark.range(3000).selectExpr("string(id div 2) AS referrer")
    assert answer(
        "referrer_daily_report", master_activity=activity_df, referrer_list=referrers_df
    ) == multiset_of(
        (MIDNIGHT, "7", 2, 0.4, 1, 1),
        (MIDNIGHT, "(unlisted)", 1, 0.2, 1, 1),
        (MIDNIGHT, "(none)", 2, 0.4, 1, 0),
    )


def test_cohorts_group_visitors_by_first_seen_day(spark, answer):
    later_activities = [
        make_activity("Ann", "purchase", hours=48),
        make_activity("Cy", hours=48),
        make_activity("", hours=48),
    ]
    activity_df = activities(
        spark, make_activity("Ann"), make_activity("Bob"), *later_activities
    )
    assert answer("cohort_retention", master_activity=activity_df) == multiset_of(
        (MIDNIGHT, 0, 2, 2, 0, 1.0),
        (MIDNIGHT, 2, 2, 1, 1, 0.5),
        (MIDNIGHT + 2 * DAY_MS, 0, 1, 1, 0, 1.0),
    )


@pytest.fixture
def baskets(spark):
    items_by_visitor = {"Ann": "aab", "Bob": "abc", "Cy": "bcd", "Di": "d"}
    purchases = (
        make_activity(visitor, "purchase", item)
        for visitor in items_by_visitor
        for item in items_by_visitor[visitor]
    )
    return activities(spark, *purchases)


def test_lift_is_ratio_of_observed_to_expected_shared_buyers(answer, baskets):
    assert answer("co_purchase_pairs", master_activity=baskets) == multiset_of(
        ("a", "b", 2, 3, 2, 8 / 6), ("b", "c", 3, 2, 2, 8 / 6)
    )


def test_product_families_are_connected_components(answer, baskets):
    assert answer("product_families", master_activity=baskets) == multiset_of(
        ("a", "a", 3, 1), ("b", "a", 3, 2), ("c", "a", 3, 1), ("d", "d", 1, 0)
    )


def test_transitions_count_internal_clicks_in_both_directions(spark, answer):
    transitions = [
        ("Ann", "ab"),
        ("Ann", "ab"),
        ("", "ab"),
        ("Bob", "aa"),
        ("Bob", "ba"),
    ]
    clicks = (
        make_activity(visitor, referrer="Internal", prev_page=src, page=dst)
        for visitor, (src, dst) in transitions
    )
    activity_df = activities(
        spark, *clicks, make_activity("Cy", prev_page="a", page="b")
    )
    assert answer("page_transitions", master_activity=activity_df) == multiset_of(
        ("a", "b", 3, 1, 0.75, 1), ("a", "a", 1, 1, 0.25, 1), ("b", "a", 1, 1, 1.0, 3)
    )


def test_exposure_is_views_per_purchase_rounded_down(spark, answer):
    purchases = [
        make_activity("Ann", "purchase", product) for product in ("tea", "tea", "soap")
    ]
    activity_df = activities(
        spark, *purchases, *[make_activity("Bob")] * 3, make_activity("Bob", hours=1)
    )
    assert answer("under_exposed_products", master_activity=activity_df) == multiset_of(
        ("tea", NOON, 2, 3, 1, 2, 2),
        ("soap", NOON, 1, 0, 0, 0, 1),
        ("tea", NOON + HOUR_MS, 0, 1, 0, 2, None),
    )


def test_backlog_carries_over_unless_consumed_at_hour_boundary(spark, feed, answer):
    feed.send(
        *(make_hit(minutes_after_noon(minutes)) for minutes in (10, 20, 70, 130, 140))
    )
    batches = [
        (minutes_after_noon(60) * 1000, "site", 0, 0, 2),
        (minutes_after_noon(125) * 1000, "site", 0, 2, 4),
    ]
    actual = answer(
        "consumer_backlog_history",
        weblog_messages=spark.read.parquet(str(feed.inbox)),
        offset_ranges=make_df(spark, OFFSET_RANGE_SCHEMA, batches),
    )
    assert actual == multiset_of(
        ("site", 0, minutes_after_noon(0), 2, 0, 2, 2, None),
        ("site", 0, minutes_after_noon(60), 1, 2, 1, 1, 50 * MINUTE_MS),
        ("site", 0, minutes_after_noon(120), 2, 2, 1, 1, 55 * MINUTE_MS),
    )
