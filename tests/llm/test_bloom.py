"""Test that the Bloom filter has no false negatives, even when saturated."""

import pytest

from clicktide.llm.bloom import possibly_in
from tests.support import row_multiset, multiset_of, make_df


@pytest.mark.parametrize(
    ("blocks", "most_others"), [(100_000, 0.001), (250, 0.05), (1, 1)]
)
def test_no_false_negatives_and_bounded_false_positive_rate(spark, blocks, most_others):
    df = spark.range(50_000)
    matched_ids = {
        row.id
        for row in possibly_in(df, df.filter("id < 2000"), "id", blocks).collect()
    }
    assert matched_ids >= set(range(2000))
    assert len(matched_ids) - 2000 <= most_others * 48_000


def test_preserves_null_keys_duplicate_rows_and_conflicting_columns(spark):
    expected = [(None, 1, 2), (7, 3, 4), (7, 3, 4)]
    df = make_df(spark, "id bigint, block int, bits int", [*expected, (8, 5, 6)])
    assert row_multiset(possibly_in(df, df.filter("block < 5"), "id")) == multiset_of(
        *expected
    )
    assert possibly_in(df, df.limit(0), "id").isEmpty()
