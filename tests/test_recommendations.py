"""Recommendations must not depend on the strategy used to aggregate candidate scores."""

import random

from pyspark.sql import functions as F

from clicktide.models.recommendations import recommend
from tests.support import activities, row_multiset


def test_recommendations_match_across_aggregation_strategies(spark):
    rng = random.Random(1)
    hits = (
        {"visitor": f"V{visitor}", "product": f"P{product}", "timestamp_hour": hour}
        for visitor in range(40)
        for hour, product in enumerate(rng.sample(range(30), 1 + visitor % 9))
    )
    history_df = activities(spark, *hits)
    head_only_result, mixed_result = (
        row_multiset(
            recommend(history_df, 5, head_products).withColumn(
                "score", F.round("score", 12)
            )
        )
        for head_products in (100, 9)
    )
    assert head_only_result.total() == 40 * 5
    assert head_only_result == mixed_result
