"""One profile row per visitor, bootstrapped from the master dataset and updated from the stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.lines import parse_messages
from clicktide.functions.measures import action_counts, sums
from clicktide.functions.text import filled
from clicktide.sources import tables
from clicktide.storage.stream_table import StreamTable
from clicktide.streaming.bootstrap import bootstrap_from_master
from clicktide.streaming.job import StreamJob
from clicktide.streaming.replay import replay

VISITOR_PROFILES_TABLE = "visitor_profiles"


def profiles_of(activities: DataFrame) -> DataFrame:
    """Return each visitor's first and last active hour and action counts."""
    return (
        activities.filter(filled("visitor"))
        .groupBy("visitor")
        .agg(
            F.min("timestamp_hour").alias("first_hour"),
            F.max("timestamp_hour").alias("last_hour"),
            *action_counts(),
        )
    )


def merge_profiles(profiles: DataFrame) -> DataFrame:
    """Merge partial profiles into one row per visitor."""
    return profiles.groupBy("visitor").agg(
        F.min("first_hour").alias("first_hour"),
        F.max("last_hour").alias("last_hour"),
        *sums(),
    )


def keep_profiles(
    messages: DataFrame, job: StreamJob, master: DataFrame
) -> StreamTable:
    """Start publishing `visitor_profiles`: bootstrap from `master`, then upsert newer activity."""
    schema = profiles_of(master).schema
    table = job.table(
        VISITOR_PROFILES_TABLE, schema, merge_profiles, bucket_by=["visitor"]
    )
    table.publish(VISITOR_PROFILES_TABLE)
    new_messages = bootstrap_from_master(messages, job, master, table, profiles_of)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.write(profiles_of(batch), batch_id)

    activities = parse_messages(new_messages).select(
        "visitor", "timestamp_hour", "action"
    )
    job.start(VISITOR_PROFILES_TABLE, activities, upsert)
    return table


def visitor_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile table after merging new messages into the master dataset's profiles."""
    master = tables.master_activity(spark, data_dir)
    table = replay(
        tables.weblog_messages(spark, data_dir), keep_profiles, master=master
    )
    return table.view(VISITOR_PROFILES_TABLE)
