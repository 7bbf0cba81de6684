"""Predict the page that a visitor opens next, for prefetching."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.frames import union_by_name
from clicktide.functions.clock import HOUR_MS, broker_ms, floor_to_unit
from clicktide.functions.lines import parse_messages
from clicktide.operators.joins import join_lookup_salted, broadcast_if_small
from clicktide.reports.pages import HOME_PAGE, build_click_graph, is_internal_click
from clicktide.schemas import OFFSET_KEY
from clicktide.sources import tables
from clicktide.sources.messages import filter_unread_messages
from clicktide.storage.master import saved_offsets
from clicktide.storage.scratch import cached, create_scratch_folder
from clicktide.storage.stream_table import StreamTable
from clicktide.streaming.job import StreamJob
from clicktide.streaming.replay import replay

NEXT_PAGES = "next_pages"
MODEL_SCHEMA = "prev_page string, predicted_page string"


def train_next_page(activities: DataFrame) -> DataFrame:
    """Return the most frequent next page for each page.

    A fallback row with a null `prev_page` holds the most clicked page overall.
    """

    def most_clicked_page() -> Column:
        return F.min(F.struct(-F.col("weight"), "target"))["target"].alias(
            "predicted_page"
        )

    clicks = build_click_graph(activities)
    by_page = clicks.groupBy(F.col("source").alias("prev_page")).agg(
        most_clicked_page()
    )
    overall = (
        clicks.groupBy("target")
        .agg(F.sum("weight").alias("weight"))
        .agg(most_clicked_page())
    )
    return union_by_name(by_page, overall)


def score_clicks(messages: DataFrame, job: StreamJob, model_path: str) -> StreamTable:
    """Start a stream that publishes one next-page prediction per click to `next_pages`.

    A redelivered click produces an identical row, which the table deduplicates. Scoring is
    stateless, so messages may arrive out of order.
    """
    model = job.spark.read.schema(MODEL_SCHEMA).parquet(model_path)
    fallback_page = (
        model.filter(F.col("prev_page").isNull()).first().predicted_page or HOME_PAGE
    )
    next_page_lookup = broadcast_if_small(model.dropna())

    arrival_hour = floor_to_unit(broker_ms(), HOUR_MS).alias("arrival_hour")
    clicks = (
        parse_messages(messages)
        .filter(is_internal_click())
        .select(arrival_hour, *OFFSET_KEY, "prev_page", "page")
    )
    schema = clicks.withColumn("predicted_page", F.col("page")).schema
    table = job.table(
        NEXT_PAGES, schema, lambda df: df.distinct(), split_by="arrival_hour"
    )
    table.publish(NEXT_PAGES, lambda df: df.drop("arrival_hour"))

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            predictions = join_lookup_salted(
                batch, next_page_lookup, ["prev_page"], spread_by=OFFSET_KEY
            )
            table.write(predictions.fillna({"predicted_page": fallback_page}), batch_id)

    job.start(NEXT_PAGES, clicks, score_batch)
    return table


def stream_next_page_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the master dataset's clicks, then score the messages after its saved offsets."""
    master = tables.master_activity(spark, data_dir)
    model_path = create_scratch_folder(spark, "model").path
    train_next_page(master).write.parquet(model_path)
    new_messages = filter_unread_messages(
        tables.weblog_messages(spark, data_dir), saved_offsets(master)
    )
    return replay(new_messages, score_clicks, model_path=model_path).view(NEXT_PAGES)
