"""Streaming message source backed by Kafka topics or a directory of Parquet files."""

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.operators.joins import join_lookup, broadcast_if_small, collect_bounded
from clicktide.schemas import MESSAGE_SCHEMA, PARTITION_KEY

log = logging.getLogger(__name__)

KAFKA_SCHEME = "kafka://"
# Sentinel for the earliest retained offset in the Kafka source's `startingOffsets` JSON.
KAFKA_EARLIEST = -2
MAX_PARTITIONS = 1_000_000


@dataclass(frozen=True)
class MessageSource:
    """A Kafka or file-based streaming source of messages.

    `location` is `kafka://host:port[,host:port]` or a directory. A directory source without
    `topics` reads all topics. `options` are passed to Spark's reader, e.g. credentials or rate
    limits. A resumed Kafka stream seeks to its saved offsets, querying the broker for any missing
    `partition_counts`. If that fails, it logs a warning, reads from the earliest offsets and
    filters out messages that are already stored.
    """

    location: str
    topics: Sequence[str] = ()
    options: Mapping[str, str] = field(default_factory=dict)
    partition_counts: Mapping[str, int] = field(default_factory=dict)

    def stream(
        self, spark: SparkSession, offsets: DataFrame | None = None
    ) -> DataFrame:
        """Return a streaming DataFrame of messages, starting from the saved `offsets` if given."""
        if self.location.startswith(KAFKA_SCHEME):
            kafka_reader = spark.readStream.format("kafka").options(
                **self.kafka_options(offsets)
            )
            messages = from_kafka(kafka_reader.load())
        else:
            file_reader = spark.readStream.schema(MESSAGE_SCHEMA).option(
                "recursiveFileLookup", True
            )
            messages = file_reader.options(**self.options).parquet(self.location)
            if self.topics:
                messages = messages.filter(F.col("topic").isin(*self.topics))
        return (
            messages if offsets is None else filter_unread_messages(messages, offsets)
        )

    def kafka_options(self, offsets: DataFrame | None = None) -> dict[str, str]:
        """Build the reader options for Spark's Kafka source."""
        if not self.topics:
            raise ValueError("a Kafka source needs at least one topic")
        return {
            "kafka.bootstrap.servers": self.location.removeprefix(KAFKA_SCHEME),
            "subscribe": ",".join(self.topics),
            "startingOffsets": (
                "earliest" if offsets is None else self._starting_offsets(offsets)
            ),
            **self.options,
        }

    def count_partitions(self, spark: SparkSession, topic: str) -> int:
        """Count topic partitions by planning, but not running, a batch read with a task for each."""
        options = self.kafka_options()
        client_options = {
            key: options[key] for key in options if key.startswith("kafka.")
        }
        records = (
            spark.read.format("kafka").options(**client_options, subscribe=topic).load()
        )
        return records.rdd.getNumPartitions()

    def _starting_offsets(self, offsets: DataFrame) -> str:
        # The Kafka source requires `startingOffsets` to include every partition.
        starting_offsets = {}
        for topic in self.topics:
            try:
                configured_count = self.partition_counts.get(topic)
                num_partitions = configured_count or self.count_partitions(
                    offsets.sparkSession, topic
                )
            except (PySparkException, Py4JJavaError) as error:
                log.warning(
                    "cannot count the partitions of %s, so a start without a checkpoint reads all "
                    "retained messages again; give the counts to seek instead (%s)",
                    topic,
                    error,
                )
                return "earliest"
            starting_offsets[topic] = dict.fromkeys(
                range(num_partitions), KAFKA_EARLIEST
            )
        saved_offsets = offsets.filter(F.col("topic").isin(*self.topics)).dropna()
        for row in collect_bounded(saved_offsets, MAX_PARTITIONS, "partitions"):
            starting_offsets[row.topic][row.kafka_partition] = row.saved_offset
        return json.dumps(starting_offsets)


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the message schema."""
    return records.select(
        "topic",
        F.col("partition").cast("bigint").alias("kafka_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )


def filter_unread_messages(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Keep messages at or after their partition's `saved_offset`, or all if it has none."""
    joined = join_lookup(messages, broadcast_if_small(offsets), PARTITION_KEY)
    saved_offset = F.col("saved_offset")
    return joined.filter(
        saved_offset.isNull() | (F.col("msg_offset") >= saved_offset)
    ).drop("saved_offset")
