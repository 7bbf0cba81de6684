"""Quarantine malformed messages so that producers can be fixed and the messages replayed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.frames import empty_frame, union_by_name, write_table
from clicktide.functions.clock import HOUR_MS, truncate_to_unit
from clicktide.functions.lines import inspect_messages, filter_valid_lines
from clicktide.functions.text import filled, parse_integer
from clicktide.schemas import PARTITION_KEY, OFFSET_KEY, TEXT_FIELDS
from clicktide.sources import tables
from clicktide.storage.batch_views import VersionedOutput
from clicktide.storage.folders import Folder
from clicktide.storage.master import OFFSET_COLUMNS, MasterDataset
from clicktide.storage.scratch import create_scratch_folder

REJECT_SCHEMA = (
    "topic string, kafka_partition bigint, msg_offset bigint, reason string, field_count int, "
    "msg_value string"
)
ISO_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z\z"


class BadTimestampError(ValueError):
    """A line has seven fields, but the first is not a 64-bit integer."""


def validate_messages(
    messages: DataFrame, accepted_path: str, quarantine_path: str, strict: bool = False
) -> DataFrame:
    """Split messages into new tables at `accepted_path` and `quarantine_path`; return the rejects.

    Rejected messages are deduplicated and keep their raw value.
    With `strict`, a bad timestamp raises `BadTimestampError` before anything is written.
    """
    inspected = inspect_messages(messages)
    rejects = _select_rejected(inspected)
    if strict and (
        bad_row := rejects.filter(F.col("reason") == "bad_timestamp").first()
    ):
        raise BadTimestampError(
            f"bad timestamp in {bad_row.topic}, partition {bad_row.kafka_partition}, "
            f"offset {bad_row.msg_offset}"
        )
    filter_valid_lines(inspected).select(
        *OFFSET_KEY, "timestamp_hour", *TEXT_FIELDS
    ).write.parquet(accepted_path)
    return write_table(rejects.distinct(), quarantine_path)


def _select_rejected(inspected: DataFrame) -> DataFrame:
    rejected = inspected.filter(F.col("reason").isNotNull())
    return rejected.select(*OFFSET_KEY, "reason", "field_count", "msg_value")


def mend(rejects: DataFrame) -> DataFrame:
    """Apply unambiguous repairs to rejects, adding a `recovered` flag and the activity columns.

    An eighth field is dropped. The timestamp may be padded with spaces, end in `.0`, or be ISO 8601
    UTC, such as 2025-03-17T08:15:00.250Z. Activity columns are null for unrecovered rows.
    """
    timestamp_text = F.regexp_replace(
        F.trim(F.substring_index("msg_value", "\t", 1)), r"\.0\z", ""
    )
    iso_ms = F.when(
        timestamp_text.rlike(ISO_TIMESTAMP_PATTERN),
        F.unix_millis(timestamp_text.try_cast("timestamp_ltz")),
    )
    has_required_fields = F.col("field_count").isin(7, 8) & filled("product")
    activity_columns = {name: F.col(name) for name in TEXT_FIELDS}
    activity_columns["timestamp_hour"] = truncate_to_unit("event_ms", HOUR_MS)
    return (
        inspect_messages(rejects.select(*OFFSET_KEY, "msg_value"))
        .withColumn("event_ms", F.coalesce(parse_integer(timestamp_text), iso_ms))
        .withColumn("recovered", has_required_fields & F.col("event_ms").isNotNull())
        .withColumns(
            {
                name: F.when(F.col("recovered"), activity_columns[name])
                for name in activity_columns
            }
        )
    )


class Quarantine:
    """A dead-letter table of unresolved rejected messages. Every write creates a new version."""

    def __init__(self, folder: Folder):
        self._spark = folder.spark
        self._versions = VersionedOutput(folder)

    def read(self) -> DataFrame:
        """Return the distinct quarantined messages with their raw value and rejection reason."""
        try:
            return self._spark.read.schema(REJECT_SCHEMA).parquet(
                self._versions.current().path
            )
        except FileNotFoundError:
            return empty_frame(self._spark, REJECT_SCHEMA)

    def admit(self, messages: DataFrame) -> None:
        """Quarantine the `messages` that fail validation."""
        self._store(
            union_by_name(
                self.read(), _select_rejected(inspect_messages(messages))
            ).distinct()
        )

    def replay(self, master: MasterDataset) -> DataFrame:
        """Move messages recovered by `mend` to the master dataset; return every message's outcome.

        Each recovered row gets a single-offset range, which makes retries idempotent. Messages are
        removed from quarantine only after they have been written to the dataset.
        """
        repaired = mend(self.read())
        offset = F.col("msg_offset")
        with_ranges = repaired.withColumns(
            {"from_offset": offset, "until_offset": offset + 1}
        )
        recovered = master.conform(with_ranges.filter("recovered"))
        master.append_missing(recovered, [*PARTITION_KEY, *OFFSET_COLUMNS])
        self._store(_select_rejected(repaired.filter(~F.col("recovered"))))
        return repaired.select(*OFFSET_KEY, "recovered", "timestamp_hour", *TEXT_FIELDS)

    def _store(self, rejects: DataFrame) -> None:
        with self._versions.build() as version:
            rejects.write.parquet(version.path)


def reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained messages that fail validation, with their rejection reason."""
    output = create_scratch_folder(spark, "validated")
    messages = tables.weblog_messages(spark, data_dir)
    return validate_messages(
        messages, (output / "accepted").path, (output / "quarantine").path
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay rejected messages into a new master dataset and return each message's outcome."""
    output = create_scratch_folder(spark, "replayed")
    quarantine = Quarantine(output / "quarantine")
    quarantine.admit(tables.weblog_messages(spark, data_dir))
    return quarantine.replay(MasterDataset(output / "master"))
