"""Rollup and share-of-total helpers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.operators.joins import join_lookup


def expand_rollup_levels(df: DataFrame, dimension: str) -> DataFrame:
    """Replicate each row for the four grouping sets of `dimension` and `timestamp_day`.

    `level` is '<dimension>_day', '<dimension>', 'day' or 'total', and the columns rolled up at
    each level are null. Unlike `cube`, this can be followed by more than one aggregation.
    """
    dimension_col = F.col(dimension)
    day_col = F.col("timestamp_day")
    null = F.lit(None)

    def build_level(name: str, dimension_col: Column, day_col: Column) -> Column:
        return F.struct(
            F.lit(name).alias("level"),
            dimension_col.alias(dimension),
            day_col.alias("timestamp_day"),
        )

    levels = F.array(
        build_level(f"{dimension}_day", dimension_col, day_col),
        build_level(dimension, dimension_col, null),
        build_level("day", null, day_col),
        build_level("total", null, null),
    )
    measures = (name for name in df.columns if name not in (dimension, "timestamp_day"))
    return df.select(F.inline(levels), *measures)


def with_share(
    df: DataFrame, keys: Sequence[str], value_col: str, share_col: str
) -> DataFrame:
    """Add `share_col`, `value_col` divided by its per-key total, avoiding a skew-prone window."""
    totals = df.groupBy(*keys).agg(F.sum(value_col).alias("_total"))
    shares = join_lookup(df, totals, keys).withColumn(
        share_col, F.col(value_col) / F.col("_total")
    )
    return shares.drop("_total")
