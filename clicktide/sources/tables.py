"""Source table readers. Each table is a `<table>.parquet` file or directory under `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from clicktide.schemas import MESSAGE_SCHEMA
from clicktide.storage.folders import Folder
from clicktide.storage.master import MasterDataset

TABLES = (
    "master_activity",
    "weblog_messages",
    "offset_ranges",
    "weblog_records",
    "weblog_files",
    "product_list",
    "referrer_list",
)

OFFSET_RANGE_SCHEMA = (
    "batch_ts timestamp, topic string, kafka_partition bigint, from_offset bigint, "
    "until_offset bigint"
)
RECORD_SCHEMA = (
    "record_id bigint, event_ms bigint, referrer string, action string, prev_page string, "
    "visitor string, page string, product string"
)
UPLOAD_SCHEMA = "file_name string, modified_ts timestamp, body string"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def _read(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def master_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the master dataset, partitioned or not. It has no key: equal rows are separate hits."""
    return MasterDataset.existing(
        Folder(spark, table_path(data_dir, "master_activity"))
    ).read()


def weblog_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the messages retained by the broker. Redelivered messages appear as duplicate rows."""
    return _read(spark, data_dir, "weblog_messages", MESSAGE_SCHEMA)


def offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the offset ranges the consumer recorded for each batch; `until_offset` is exclusive."""
    return _read(spark, data_dir, "offset_ranges", OFFSET_RANGE_SCHEMA)


def weblog_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed web server log records, with exact event times and a unique `record_id`."""
    return _read(spark, data_dir, "weblog_records", RECORD_SCHEMA)


def weblog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read log file uploads that bypassed the broker, each with its full contents."""
    return _read(spark, data_dir, "weblog_files", UPLOAD_SCHEMA)


def product_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deduplicated catalog of products and their brands."""
    return _read(
        spark, data_dir, "product_list", "product string, brand string"
    ).distinct()


def referrer_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deduplicated list of known traffic sources."""
    return _read(spark, data_dir, "referrer_list", "referrer string").distinct()
