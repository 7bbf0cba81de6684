"""Data quality checks for the master dataset's text fields."""

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.frames import union_by_name
from clicktide.functions.clock import timestamp_day
from clicktide.functions.text import filled
from clicktide.operators.joins import join_lookup
from clicktide.schemas import TEXT_FIELDS
from clicktide.sources import tables

WHITESPACE_CHARS = " \t\r\n"


def profile_fields(activities: DataFrame) -> DataFrame:
    """Profile each text field per day: missing, padded and distinct counts, max length and mode.

    All metrics are derived from pre-aggregated value counts, so a skewed value takes only one row.
    """
    value, row_count = F.col("value"), F.col("count")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, row_count).otherwise(0))

    most_frequent = F.min(F.when(value.isNotNull(), F.struct(-row_count, value)))
    return (
        activities.unpivot([timestamp_day()], list(TEXT_FIELDS), "field", "value")
        .groupBy("timestamp_day", "field", "value")
        .count()
        .groupBy("timestamp_day", "field")
        .agg(
            F.sum(row_count).alias("row_count"),
            count_rows_where(value.isNull()).alias("null_rows"),
            count_rows_where(value == "").alias("empty_rows"),
            count_rows_where(F.btrim(value, F.lit(WHITESPACE_CHARS)) != value).alias(
                "padded_rows"
            ),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
        )
    )


def normalize_text(column: str) -> Column:
    """Trim, NFC-normalize and lowercase a column. Uses a UDF because Spark has no built-in NFC."""

    @F.pandas_udf("string")
    def to_nfc_lowercase(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFC").str.lower()

    return to_nfc_lowercase(F.btrim(column, F.lit(WHITESPACE_CHARS))).alias("loose")


def find_unmatched_values(
    activities: DataFrame, products: DataFrame, referrers: DataFrame
) -> DataFrame:
    """Find products and referrers missing from the reference lists, and suggest normalized matches."""
    reference_values = union_by_name(
        products.select(
            F.lit("product").alias("field"), F.col("product").alias("logged_value")
        ),
        referrers.select(
            F.lit("referrer").alias("field"), F.col("referrer").alias("logged_value")
        ),
    )
    unmatched = (
        activities.unpivot(
            "timestamp_hour", ["product", "referrer"], "field", "logged_value"
        )
        .where(filled("logged_value"))
        .groupBy("field", "logged_value")
        .agg(
            F.count("*").alias("row_count"),
            F.min("timestamp_hour").alias("first_hour"),
            F.max("timestamp_hour").alias("last_hour"),
        )
        .join(reference_values, ["field", "logged_value"], "left_anti")
    )
    normalized = normalize_text("logged_value")
    suggestions = (
        reference_values.select("*", normalized)
        .groupBy("field", "loose")
        .agg(F.min("logged_value").alias("suggestion"))
    )
    return join_lookup(
        unmatched.select("*", normalized), suggestions, ["field", "loose"]
    ).drop("loose")


def master_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily profile of each text field in the master dataset."""
    return profile_fields(tables.master_activity(spark, data_dir))


def unlisted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the master dataset's products and referrers missing from the shop's reference lists."""
    return find_unmatched_values(
        tables.master_activity(spark, data_dir),
        tables.product_list(spark, data_dir),
        tables.referrer_list(spark, data_dir),
    )
