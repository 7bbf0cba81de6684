"""Running action counts per brand and hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.lines import parse_messages
from clicktide.functions.measures import COUNT_COLUMNS, action_counts, sums
from clicktide.operators.joins import join_lookup
from clicktide.schemas import ACTION_COUNTS_SCHEMA, PRODUCT_HOUR_KEY
from clicktide.sources import tables
from clicktide.storage.stream_table import StreamTable
from clicktide.streaming.job import StreamJob
from clicktide.streaming.replay import replay

BRAND_ACTIVITY_TABLE = "brand_activity"


def count_by_brand(
    messages: DataFrame, job: StreamJob, products: DataFrame
) -> StreamTable:
    """Start publishing `brand_activity`. `products` has one row per product, with its brand.

    Each batch is pre-aggregated by product before the join, so a hot product contributes one row
    per hour and `products` never has to fit in memory. The table sums the counts across batches.
    """
    brands = products.select(
        "product", F.coalesce("brand", F.lit("(no brand)")).alias("brand")
    )

    def sum_by_brand_hour(df: DataFrame) -> DataFrame:
        return df.groupBy("brand", "timestamp_hour").agg(
            *sums(["hits", *COUNT_COLUMNS])
        )

    schema = f"brand string, timestamp_hour bigint, hits bigint, {ACTION_COUNTS_SCHEMA}"
    table = job.table(
        BRAND_ACTIVITY_TABLE, schema, sum_by_brand_hour, split_by="timestamp_hour"
    )
    table.publish(BRAND_ACTIVITY_TABLE)

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        product_counts = batch_df.groupBy(*PRODUCT_HOUR_KEY).agg(
            F.count("*").alias("hits"), *action_counts()
        )
        enriched_df = join_lookup(product_counts, brands, ["product"]).fillna(
            {"brand": "(unlisted)"}
        )
        table.write(sum_by_brand_hour(enriched_df), batch_id)

    job.start(
        BRAND_ACTIVITY_TABLE,
        parse_messages(messages).select(*PRODUCT_HOUR_KEY, "action"),
        upsert,
    )
    return table


def stream_brand_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all retained messages and return hits and action counts per brand and hour."""
    messages = tables.weblog_messages(spark, data_dir)
    table = replay(
        messages, count_by_brand, products=tables.product_list(spark, data_dir)
    )
    return table.view(BRAND_ACTIVITY_TABLE)
