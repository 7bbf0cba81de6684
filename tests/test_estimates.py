"""Compare approximate query results with exact counts."""

from itertools import combinations

import pytest
from clicktide.functions.clock import utc_ms

DAY_SQL = "timestamp_hour - timestamp_hour % 86400000"


def parametrize_datasets(*query_names, sample="sf0.01"):
    """Parametrize a test to run each query on both the edge-case and sample datasets."""
    cases = [
        pytest.param(
            name, id=f"{name}-{dataset}", marks=pytest.mark.query(name, dataset)
        )
        for name in query_names
        for dataset in ("odd", sample)
    ]
    return pytest.mark.parametrize("name", cases)


def assert_estimates(
    database,
    column,
    exact_sql,
    p99_tolerance=(1, 0.05),
    max_tolerance=(5, 0.1),
    of="result",
):
    """Assert that `column` approximates the query's `exact` column and its other columns match.

    Tolerances are (absolute, relative): `p99_tolerance` for 99% of rows, `max_tolerance` for all.
    """
    join_keys = [name for name in database.columns(exact_sql) if name != "exact"]
    join_condition = " AND ".join(
        f"r.{key} IS NOT DISTINCT FROM e.{key}" for key in join_keys
    )
    join_sql = f"{of} r FULL JOIN ({exact_sql}) e ON {join_condition}"
    pairs = database.rows(f"SELECT {column}, exact FROM {join_sql}")
    assert pairs and all(None not in pair for pair in pairs)

    def fraction_within_tolerance(abs_tol, rel_tol):
        is_close = [
            abs(estimate - exact) <= max(abs_tol, rel_tol * exact)
            for estimate, exact in pairs
        ]
        return sum(is_close) / len(is_close)

    assert fraction_within_tolerance(*p99_tolerance) >= 0.99
    assert fraction_within_tolerance(*max_tolerance) == 1


@parametrize_datasets("speed_layer_job")
def test_speed_layer_master_row_counts_match_input(name, database):
    database.assert_result_is(
        "SELECT product, timestamp_hour, count(*) AS master_rows FROM used_lines GROUP BY ALL"
    )


@parametrize_datasets("speed_layer_recovery", sample="sf0.001")
def test_recovered_views_include_restored_and_new_rows(name, database):
    union_sql = f"""(
        SELECT product, timestamp_hour, action, visitor, 0 AS appended FROM master_activity
        WHERE timestamp_hour >= {utc_ms("2025-03-16 18:00")}
        UNION ALL SELECT product, timestamp_hour, action, visitor, 1 FROM new_lines
    )"""
    database.assert_result_is(f"""
        SELECT product, timestamp_hour, sum(appended) AS appended_rows,
               count(*) FILTER (action = 'purchase') AS purchase_count,
               count(*) FILTER (action = 'add_to_cart') AS add_to_cart_count,
               count(*) FILTER (action = 'page_view') AS page_view_count
        FROM {union_sql} GROUP BY ALL
    """)
    exact_sql = f"SELECT product, timestamp_hour, count(DISTINCT visitor) AS exact FROM {union_sql}"
    assert_estimates(database, "unique_visitors", f"{exact_sql} GROUP BY ALL")


@parametrize_datasets("visitor_sketch_rollup")
def test_sketch_rollup_counts_distinct_visitors_per_group(name, database):
    exact_sql = f"""
        SELECT ['product_day', 'product', 'day', 'total'][grouping(product, day) + 1] AS level,
               product, day AS timestamp_day, count(DISTINCT visitor) AS exact
        FROM (SELECT *, {DAY_SQL} AS day FROM master_activity)
        WHERE product IS NOT NULL AND visitor IS NOT NULL
        GROUP BY CUBE (product, day)
    """
    assert_estimates(database, "unique_visitors", exact_sql)


@parametrize_datasets("serving_visitors_merge")
def test_serving_merge_deduplicates_visitors_across_layers(name, database):
    exact_sql = f"""
        SELECT product, {DAY_SQL} AS timestamp_day, count(DISTINCT visitor) AS exact,
               if(min(layer) = max(layer), min(layer), 'both') AS source
        FROM (
            SELECT product, timestamp_hour, visitor, 'batch' AS layer FROM master_activity
            UNION ALL SELECT product, timestamp_hour, visitor, 'speed' FROM used_lines
        )
        WHERE product IS NOT NULL AND visitor IS NOT NULL
        GROUP BY ALL
    """
    assert_estimates(database, "unique_visitors", exact_sql)


@parametrize_datasets("sketch_precision_audit")
@pytest.mark.parametrize(("bits", "error"), [(10, 0.1), (12, 0.05), (14, 0.025)])
def test_sketch_error_is_within_bounds_for_each_precision(name, database, bits, error):
    exact_sql = """
        SELECT product, count(DISTINCT visitor) AS exact, exact AS exact_visitors
        FROM master_activity WHERE product IS NOT NULL AND visitor IS NOT NULL GROUP BY product
    """
    subquery = f"(FROM result WHERE precision_bits = {bits})"
    assert not database.rows(
        f"FROM {subquery} WHERE summary_bytes NOT BETWEEN 1 AND {2**bits} + 64"
    )
    assert_estimates(
        database,
        "estimated_visitors",
        exact_sql,
        (2, error),
        (8, 2 * error),
        of=subquery,
    )


@parametrize_datasets("brand_weekly_reach")
@pytest.mark.parametrize(
    ("column", "days"), [("day_visitors", 1), ("week_visitors", 7)]
)
def test_brand_reach_uses_calendar_day_windows(name, database, column, days):
    exact_sql = f"""
        WITH visits AS (
            SELECT DISTINCT brand, ({DAY_SQL})::HUGEINT AS day, visitor
            FROM master_activity JOIN product_list USING (product)
            WHERE visitor <> '' AND brand IS NOT NULL
        )
        SELECT d.brand, d.day AS timestamp_day, count(DISTINCT visitor) AS exact
        FROM (SELECT DISTINCT brand, day FROM visits) d
        JOIN visits v ON v.brand = d.brand AND d.day - v.day BETWEEN 0 AND {days - 1} * 86400000
        GROUP BY ALL
    """
    assert_estimates(database, column, exact_sql)


@parametrize_datasets("referrer_audience_overlap")
def test_audience_overlap_approximates_set_intersection(name, database):
    referrer_visitors = database.rows("""
        SELECT referrer, list(visitor) FROM master_activity JOIN referrer_list USING (referrer)
        WHERE visitor <> '' AND referrer <> 'Internal' GROUP BY referrer
    """)
    audiences = {referrer: set(visitors) for referrer, visitors in referrer_visitors}
    rows = sorted(database.rows("FROM result"))
    assert [row[:2] for row in rows] == list(combinations(sorted(audiences), 2))
    for referrer_a, referrer_b, size_a, size_b, overlap in rows:
        audience_a = audiences[referrer_a]
        audience_b = audiences[referrer_b]
        assert (size_a, size_b) == pytest.approx(
            (len(audience_a), len(audience_b)), rel=0.06
        )
        assert overlap == pytest.approx(
            len(audience_a & audience_b), abs=0.02 * len(audience_a | audience_b)
        )


@parametrize_datasets("stream_heavy_hitters")
def test_heavy_hitters_include_all_frequent_values_and_exclude_rare_values(
    name, database
):
    rows = database.rows("""
        WITH lines AS (
            SELECT broker_ms - broker_ms % 86400000 AS arrival_day, product, visitor FROM used_lines
        ),
        counted AS (
            SELECT arrival_day, field, field_value, count(*) AS exact
            FROM (UNPIVOT lines ON product, visitor INTO NAME field VALUE field_value) GROUP BY ALL
        )
        SELECT exact, sum(exact) OVER (PARTITION BY arrival_day, field), estimated_lines, day_lines
        FROM counted FULL JOIN result USING (arrival_day, field, field_value)
    """)
    for exact, total, estimate, day_lines in rows:
        if estimate is None:
            assert exact < 0.01 * total
        else:
            assert day_lines == total
            assert exact >= 0.005 * total >= abs(estimate - exact)


@parametrize_datasets("dwell_time_quantiles")
def test_dwell_quantiles_are_observed_values_within_rank_tolerance(name, database):
    rows = database.rows("""
        WITH dwells AS (
            SELECT page, action, lead(event_ms) OVER w - event_ms AS ms
            FROM session_records WINDOW w AS (PARTITION BY visitor, session ORDER BY step)
        ),
        pages AS (
            SELECT page, list(ms) AS times FROM dwells
            WHERE action = 'page_view' AND page <> '' AND ms IS NOT NULL GROUP BY page
        )
        SELECT times, samples, p50_ms, p90_ms, p99_ms FROM pages FULL JOIN result USING (page)
    """)
    assert rows
    for dwell_times, sample_count, *quantiles in rows:
        assert sample_count == len(dwell_times)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in dwell_times
            assert (
                sum(ms <= value for ms in dwell_times)
                >= (probability - 0.01) * sample_count
            )
            assert (
                sum(ms < value for ms in dwell_times)
                <= (probability + 0.01) * sample_count
            )
