"""Test operators against brute-force implementations on random data with a skewed key."""

import random
from collections import Counter
from functools import partial
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from clicktide.functions.clock import DAY_MS, HOUR_MS, LONG_MAX, slot
from clicktide.operators import graphs, overlap, running
from clicktide.operators.joins import (
    join_lookup,
    broadcast_if_small,
    collect_bounded,
    build_hours_filter,
    join_ranges,
)
from clicktide.operators.running import (
    RunningAggregate,
    count_in_ranges,
    look_back,
    with_row_number,
    with_running,
)
from tests.support import row_multiset, multiset_of, make_df

KEYS = ["hot"] * 6 + ["a", "b", ""]


@pytest.fixture
def draw():
    return random.Random(7)


@pytest.mark.parametrize("split", ["hot keys", "all keys", "given blocks"])
def test_running_aggregates_accumulate_across_blocks(spark, draw, monkeypatch, split):
    running_fn = with_running
    if split == "all keys":
        monkeypatch.setattr(running, "MAX_LISTED_KEYS", 0)
    elif split == "given blocks":
        running_fn = partial(running.running_in_blocks, block=slot("at", 16))
    rows = [
        (draw.choice([*KEYS, None]), ts, draw.choice([None, -3, 1, 8]))
        for ts in draw.sample(range(-200, 200), 150)
    ]
    result_df = running_fn(
        make_df(spark, "key string, at bigint, value bigint", rows),
        ["key"],
        ["at"],
        total=RunningAggregate(F.sum, F.col("value")),
        least_after=RunningAggregate(
            F.min, F.col("value"), backward=True, inclusive=False
        ),
    )

    def expected_row(key, ts, value):
        non_null = [
            (row_ts, v)
            for row_key, row_ts, v in rows
            if row_key == key and v is not None
        ]
        prefix_values = [v for row_ts, v in non_null if row_ts <= ts]
        suffix_values = [v for row_ts, v in non_null if row_ts > ts]
        return (
            key,
            ts,
            value,
            sum(prefix_values) if prefix_values else None,
            min(suffix_values, default=None),
        )

    assert row_multiset(result_df) == Counter(expected_row(*row) for row in rows)


def test_row_numbers_are_consecutive_across_partitions(spark):
    numbered_df = with_row_number(
        spark.range(500).select((-F.col("id")).alias("value")), ["value"], "number"
    )
    assert row_multiset(numbered_df) == Counter(
        (number - 500, number) for number in range(1, 501)
    )


def test_range_join_and_count_match_brute_force_for_any_width(spark, draw):
    points = [(draw.choice(KEYS), draw.randrange(-50, 5000)) for _ in range(200)] + [
        ("a", 2**40)
    ]
    ranges = {("a", -LONG_MAX, LONG_MAX)} | {
        (
            draw.choice(KEYS),
            start,
            start + draw.choice([-5, 0, 1, 16, 300, 4097, 2**41]),
        )
        for start in draw.sample(range(-60, 5000), 40)
    }
    points_df = make_df(spark, "key string, at bigint", points)
    ranges_df = make_df(spark, "key string, start bigint, end bigint", ranges)
    points_by_range = {
        (key, start, end): [
            point
            for point_key, point in points
            if point_key == key and start <= point < end
        ]
        for key, start, end in ranges
    }
    joined_df = join_ranges(points_df, ranges_df, ["key"], "at", "start", "end")
    assert row_multiset(joined_df, "key", "start", "end", "at") == Counter(
        (*range_row, point)
        for range_row, matches in points_by_range.items()
        for point in matches
    )
    counts_df = count_in_ranges(ranges_df, points_df, ["key"], "at", "start", "end")
    assert row_multiset(counts_df) == Counter(
        (*range_row, len(matches)) for range_row, matches in points_by_range.items()
    )


def test_look_back_window_bounds_are_inclusive(spark, draw):
    rows = [
        (draw.choice(KEYS), draw.randrange(-20, 20) * 3 * HOUR_MS, n)
        for n in range(120)
    ]
    probes, events = rows[:50], rows[30:]
    schema = "key string, event_ms bigint, id bigint"
    result_df = look_back(
        make_df(spark, schema, probes),
        make_df(spark, schema, events),
        ["key"],
        DAY_MS,
        "id",
    )

    def expected_row(probe):
        key, event_ms, probe_id = probe
        event_ids = [
            event[2]
            for event in sorted(events)
            if (key, event_ms - DAY_MS) <= event <= probe
        ]
        return (
            (probe_id, len(event_ids), event_ids[0], event_ids[-1])
            if event_ids
            else (probe_id, 0, None, None)
        )

    columns = ("id", "events", "first_event.id", "last_event.id")
    assert row_multiset(result_df, *columns) == Counter(map(expected_row, probes))


def test_join_lookup_matches_null_keys(spark):
    df = make_df(spark, "key string", [(None,), ("a",), ("b",)])
    lookup_df = make_df(spark, "key string, value int", [(None, 1), ("a", 2)])
    assert row_multiset(join_lookup(df, lookup_df, ["key"])) == multiset_of(
        (None, 1), ("a", 2), ("b", None)
    )


def test_broadcast_and_collect_respect_row_limits(spark):
    df = spark.range(11)
    assert broadcast_if_small(df, max_rows=10) is df
    assert row_multiset(broadcast_if_small(df, max_rows=11)) == row_multiset(df)
    with pytest.raises(ValueError, match="more than 10 numbers"):
        collect_bounded(df, 10, "numbers")


@pytest.mark.parametrize("max_listed", [1, 10])
def test_hours_filter_returns_same_rows_with_in_list_or_join(spark, max_listed):
    hours_df = spark.range(6).toDF("timestamp_hour")
    filter_hours = build_hours_filter(
        hours_df.filter("timestamp_hour IN (1, 4)"), max_listed
    )
    assert row_multiset(filter_hours(hours_df)) == multiset_of((1,), (4,))


@pytest.mark.parametrize("min_shared", [2, 3])
def test_frequent_itemsets_are_exact_with_skewed_group_sizes(
    spark, draw, monkeypatch, min_shared
):
    monkeypatch.setattr(overlap, "ITEMS_PER_TASK", 2)
    groups = [draw.sample(range(12), draw.randint(1, 3)) for _ in range(40)]
    groups += [range(14), range(3, 7), range(10, 14)]
    rows = [(group_id, item) for group_id, group in enumerate(groups) for item in group]
    itemsets = overlap.FrequentItemsets(
        make_df(spark, "group int, item int", rows + rows[:9]), min_shared
    )

    support_counts = Counter(
        items
        for group in groups
        for n in range(2, 6)
        for items in combinations(sorted(group), n)
    )
    expected = {
        items: count for items, count in support_counts.items() if count >= min_shared
    }
    assert {
        tuple(items): support for items, support in itemsets.sets().collect()
    } == expected
    assert row_multiset(itemsets.pairs(), "item_a", "item_b", "shared") == Counter(
        (*items, count) for items, count in expected.items() if len(items) == 2
    )


def test_pairs_with_jaccard_threshold_match_brute_force(spark, draw):
    groups = [
        set(draw.choices(range(12), range(1, 13), k=draw.randint(1, 6)))
        for _ in range(120)
    ]
    rows = [(group_id, item) for group_id, group in enumerate(groups) for item in group]
    itemsets = overlap.FrequentItemsets(
        make_df(spark, "group int, item int", rows), min_percent=20
    )

    expected = Counter()
    for pair in combinations(range(12), 2):
        overlap_counts = Counter(len(group.intersection(pair)) for group in groups)
        if (
            overlap_counts[2] >= 2
            and overlap_counts[2] * 5 >= overlap_counts[1] + overlap_counts[2]
        ):
            expected[*pair, overlap_counts[2]] = 1
    assert 0 < len(expected) < 40
    assert row_multiset(itemsets.pairs(), "item_a", "item_b", "shared") == expected


def test_no_candidate_pairs_when_products_share_only_a_few_bulk_shoppers(spark):
    item = F.expr("id div 22").alias("item")
    shopper_index = F.col("id") % 22
    shopper = (
        F.when(shopper_index < 2, -1 - shopper_index)
        .otherwise(F.col("id"))
        .alias("group")
    )
    itemsets = overlap.FrequentItemsets(
        spark.range(22 * 1000).select(shopper, item), min_percent=10
    )
    assert itemsets.candidates().isEmpty()


def test_connected_components_separates_chain_and_star_graphs(spark):
    chain = [(node, node + 1) for node in range(25)]
    star = [(leaf, 100) for leaf in range(101, 130)]
    edges_df = make_df(
        spark, "source int, target int", chain + star + [(7, 7), (200, 200)]
    )
    components_df = (
        graphs.connected_components(edges_df)
        .groupBy("component")
        .agg(F.collect_list("node"))
    )
    components = sorted(sorted(nodes) for _, nodes in components_df.collect())
    assert components == [list(range(26)), list(range(100, 130))]


def test_shortest_paths_respects_edge_direction_and_terminates_on_cycles(
    spark, monkeypatch
):
    monkeypatch.setattr(graphs, "MAX_LOOSE_LEVELS", 2)
    edges_df = make_df(
        spark,
        "source string, target string",
        ["ac", "ab", "bd", "cd", "de", "ea", "xa"],
    )
    assert row_multiset(
        graphs.shortest_paths(edges_df, "a"), "node", "depth", "via"
    ) == multiset_of(
        ("a", 0, None), ("b", 1, "a"), ("c", 1, "a"), ("d", 2, "b"), ("e", 3, "d")
    )
