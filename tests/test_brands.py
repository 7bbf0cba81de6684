"""Test brand reports on skewed data, where one product accounts for half of all hits."""

import pytest
from pyspark.sql import functions as F

from clicktide.operators.spread import (
    ROWS_PER_TASK_SETTING,
    join_lookup_balanced,
    estimate_task_count,
)
from clicktide.reports import brands
from tests.support import row_multiset, multiset_of, make_df


@pytest.fixture
def shop(spark):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, 1000)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    hits_df = session.range(20_000).selectExpr(
        "if(id % 2 = 0, 'hot', nullif(string(id), '1')) AS product",
        "string(id % 5000) AS visitor",
        "0L AS timestamp_hour",
        "'page_view' AS action",
    )
    return hits_df, make_df(
        session, "product string, brand string", [("hot", "Acme"), (None, "Odd")]
    )


def test_lookup_join_bounds_partition_size_for_skewed_key(shop):
    hits_df, products_df = shop
    joined_df = join_lookup_balanced(
        hits_df, products_df, "product", ["visitor"], estimate_task_count(hits_df)
    )
    assert row_multiset(joined_df, "brand") == {
        ("Acme",): 10_000,
        ("Odd",): 1,
        (None,): 9999,
    }
    assert max(row_multiset(joined_df.select(F.spark_partition_id())).values()) < 2000


def test_totals_are_exact_and_partition_count_scales_with_input(shop, capsys):
    totals_df = brands.compute_brand_totals(*shop)
    totals_df.explain()
    assert ", 20), REPARTITION_BY_NUM" in capsys.readouterr().out
    grand_total_df = totals_df.filter("level = 'total'")
    assert row_multiset(
        grand_total_df, "page_view_count", "unique_visitors"
    ) == multiset_of((20_000, 5000))


def test_reach_is_within_tolerance_and_partition_count_scales_with_input(shop, capsys):
    reach_df = brands.estimate_brand_reach(*shop)
    reach_df.explain()
    assert ", 20), REPARTITION_BY_NUM" in capsys.readouterr().out
    estimates = dict(reach_df.select("brand", "week_visitors").collect())
    assert estimates == pytest.approx({"Acme": 2500, "Odd": 1}, rel=0.05)
