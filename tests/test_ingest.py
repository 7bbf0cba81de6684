"""Tests for sources, ingestion, publishing and backfill. The malformed lines are synthetic."""

import json
import shutil
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException

from clicktide.functions.clock import HOUR_MS
from clicktide.functions.lines import parse_messages
from clicktide.ingest.backfill import Backfill
from clicktide.ingest.publish import audit_delivery, kafka_sink_options, publish_records
from clicktide.ingest.quarantine import BadTimestampError, Quarantine, validate_messages
from clicktide.ingest.stream import append_to_master, read_uningested_messages
from clicktide.sources.log_files import read_log_lines
from clicktide.sources.messages import MessageSource, from_kafka
from clicktide.sources.tables import RECORD_SCHEMA
from clicktide.storage.folders import Folder
from clicktide.storage.master import SAVED_OFFSETS_SCHEMA, MasterDataset
from tests.feed import make_hit
from tests.support import (
    NOON,
    SOAP,
    TEA,
    activities,
    row_multiset,
    multiset_of,
    crashing_at,
    list_data_files,
    make_df,
)

OFFSET_RANGE_COLUMNS = ("kafka_partition", "from_offset", "until_offset")


def ingest(feed, master, checkpoint="checkpoint"):
    with feed.job(checkpoint) as job:
        append_to_master(
            read_uningested_messages(feed.source, master, job), master, job
        )
        job.drain()


def test_partially_written_batch_is_ingested_exactly_once_with_offset_ranges(
    feed, folder
):
    master = MasterDataset(folder / "master")
    feed.send(
        make_hit(),
        make_hit(),
        make_hit(NOON + HOUR_MS),
        make_hit(msg_value="cut"),
        make_hit(kafka_partition=1),
    )
    ingest(feed, master)
    feed.lose_last_commits()
    shutil.rmtree(
        Path(master.folder.path, f"topic=site/kafka_partition=0/timestamp_hour={NOON}")
    )

    feed.send(make_hit())
    ingest(feed, master)
    assert row_multiset(master.read(), *OFFSET_RANGE_COLUMNS) == {
        (0, 0, 4): 3,
        (1, 4, 5): 1,
        (0, 5, 6): 1,
    }


def test_ingest_without_checkpoint_resumes_from_saved_offsets(spark, feed, folder):
    existing_df = activities(spark, {"until_offset": "9"}, {"until_offset": "10"})
    master = MasterDataset.from_rows(folder / "master", existing_df)
    original_files = list_data_files(master.folder.path)
    feed.send(
        make_hit(msg_offset=9),
        make_hit(msg_offset=10),
        make_hit(kafka_partition=1, msg_offset=3),
    )
    for checkpoint in ("first", "second"):
        ingest(feed, master, checkpoint)
        assert row_multiset(master.read(), *OFFSET_RANGE_COLUMNS) == multiset_of(
            (0, None, "9"), (0, None, "10"), (0, "10", "11"), (1, "3", "4")
        )
    assert original_files < list_data_files(master.folder.path)


def test_kafka_source_seeks_only_when_all_partitions_are_known(spark):
    offsets_df = make_df(
        spark,
        SAVED_OFFSETS_SCHEMA,
        [("site", 0, 10), ("site", 2, None), ("other", 0, 5)],
    )
    source_without_counts = MessageSource(
        "kafka://a:9092,b:9092", ["site"], {"maxOffsetsPerTrigger": "9"}
    )
    assert source_without_counts.kafka_options(offsets_df) == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "site",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "9",
    }
    source_with_counts = MessageSource(
        "kafka://a:9092", ["site"], partition_counts={"site": 3}
    )
    starting_offsets = json.loads(
        source_with_counts.kafka_options(offsets_df)["startingOffsets"]
    )
    assert starting_offsets == {"site": {"0": 10, "1": -2, "2": -2}}


def test_resumed_kafka_stream_discovers_partitions_or_logs_fallback(spark, caplog):
    offsets_df = make_df(spark, SAVED_OFFSETS_SCHEMA, [("site", 1, 10)])
    source = MessageSource("kafka://a:9092", ["site"])
    with patch.object(MessageSource, "count_partitions", return_value=2):
        starting_offsets = json.loads(
            source.kafka_options(offsets_df)["startingOffsets"]
        )
    assert starting_offsets == {"site": {"0": -2, "1": 10}} and not caplog.text

    with patch.object(
        MessageSource, "count_partitions", side_effect=PySparkException("no broker")
    ):
        assert source.kafka_options(offsets_df)["startingOffsets"] == "earliest"
    assert "reads all retained messages again" in caplog.text


def test_kafka_source_and_sink_require_topic():
    assert kafka_sink_options("kafka://a:9092/site")["topic"] == "site"
    with pytest.raises(ValueError):
        kafka_sink_options("kafka://a:9092")
    with pytest.raises(ValueError):
        MessageSource("kafka://a:9092").kafka_options()


def test_kafka_records_are_parsed_as_messages(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    payload = make_hit(product="Café,Crème")["msg_value"].encode()
    rows = [
        (None, payload, "site", 2, 2**33, NOON),
        (b"k", b"\xff\xfe", "site", 2, 0, NOON),
    ]
    parsed_df = parse_messages(from_kafka(make_df(spark, schema, rows)))
    actual = row_multiset(parsed_df, "kafka_partition", "msg_offset", "product")
    assert actual == multiset_of((2, 2**33, "Café,Crème"))


def test_validation_quarantines_invalid_messages_or_raises_in_strict_mode(
    spark, feed, tmp_path
):
    invalid_message = make_hit("noon", broker_ts=NOON, msg_offset=7)
    feed.send(make_hit(), invalid_message, invalid_message)
    messages_df = spark.read.parquet(str(feed.inbox))
    accepted_path = str(tmp_path / "accepted")
    quarantine_path = str(tmp_path / "quarantine")
    with pytest.raises(BadTimestampError, match="offset 7"):
        validate_messages(messages_df, accepted_path, quarantine_path, strict=True)

    rejected_df = validate_messages(messages_df, accepted_path, quarantine_path)
    assert row_multiset(rejected_df, "reason", "msg_value") == multiset_of(
        ("bad_timestamp", invalid_message["msg_value"])
    )
    assert row_multiset(
        spark.read.parquet(accepted_path), "msg_offset", "product"
    ) == multiset_of((0, TEA))


def test_quarantine_replay_ingests_repaired_lines_once_and_retains_unrepairable_lines(
    spark, feed, folder
):
    repairable_timestamps = [
        f" {NOON} ",
        f"{NOON}.0",
        "2025-03-17T12:59:59.999Z",
        " 2025-03-17T12:00:00.000Z.0",
    ]
    unrepairable_timestamps = [
        f"{NOON}.0.0",
        f"{NOON} .0",
        "2025-02-30T12:00:00.000Z",
        "2025-03-17T12:00:00Z",
    ]
    repairable = [
        *(make_hit(ts, broker_ts=NOON) for ts in repairable_timestamps),
        make_hit(product=f"{TEA}\tmore"),
    ]
    unrepairable = [
        *(make_hit(ts, broker_ts=NOON) for ts in unrepairable_timestamps),
        make_hit(msg_value=None),
    ]
    unrepairable += [
        make_hit(product="\tmore"),
        make_hit(product=f"{TEA}\tmore\tstill"),
    ]
    feed.send(make_hit(), *repairable, *unrepairable)

    quarantine = Quarantine(folder / "quarantine")
    master = MasterDataset(folder / "master")
    quarantine.admit(spark.read.parquet(str(feed.inbox)))
    with crashing_at(Folder, "mark_complete"):
        quarantine.replay(master)
    for expected_count in (len(repairable), 0):
        assert quarantine.replay(master).filter("recovered").count() == expected_count
    stored_rows = row_multiset(
        master.read(), "timestamp_hour", "product", "from_offset", "until_offset"
    )
    assert stored_rows == multiset_of(
        *((NOON, TEA, offset, offset + 1) for offset in range(1, 6))
    )
    assert row_multiset(quarantine.read(), "msg_value") == multiset_of(
        *((msg["msg_value"],) for msg in unrepairable)
    )


def test_publish_writes_one_raw_line_per_accepted_record(spark, tmp_path):
    rows = [
        (1, -5, None, "é", "", " v", "p", SOAP),
        (2, 0, "a\rb", "", "", "", "", None),
    ]
    rejected_path = str(tmp_path / "refused")
    publish_records(
        make_df(spark, RECORD_SCHEMA, rows), str(tmp_path / "lines"), rejected_path
    )
    written_bytes = b"".join(file.read_bytes() for file in tmp_path.glob("lines/*.txt"))
    assert written_bytes.decode() == f"-5\t\té\t\t v\tp\t{SOAP}\n"
    assert row_multiset(
        spark.read.parquet(rejected_path), "record_id", "refusal"
    ) == multiset_of((2, "separator"))


def test_delivery_audit_detects_missing_and_modified_lines(spark):
    hours = [0, HOUR_MS, 2 * HOUR_MS]
    records_df = make_df(
        spark, RECORD_SCHEMA, [(ms, ms, "", "", "", "", "", TEA) for ms in hours]
    )
    delimiters = "\t" * 6
    lines_df = make_df(
        spark,
        "line string",
        [(f"0{delimiters}{TEA}",), (f"{HOUR_MS}{delimiters}{SOAP}",)],
    )
    assert row_multiset(
        audit_delivery(records_df, lines_df), "timestamp_hour", "delivered", "intact"
    ) == multiset_of((hours[0], 1, True), (hours[1], 1, False), (hours[2], 0, False))


def test_backfill_loads_appended_lines_without_duplicates(folder, tmp_path):
    line = make_hit()["msg_value"]
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    windows_text = "\N{BYTE ORDER MARK}" + (line + "\nheader\n").replace("\n", "\r\n")
    (landing_dir / "a b+%41.log").write_bytes(windows_text.encode())
    backfill = Backfill(folder)
    for line_count in (1, 3):
        (landing_dir / "growing.log").write_text(line * line_count)
        backfill.load(read_log_lines(folder / "landing"))
        loaded_rows = row_multiset(backfill.activities(), "file_name", "product")
        assert loaded_rows == {
            ("a b+%41.log", TEA): 1,
            ("growing.log", TEA): line_count,
        }
    assert row_multiset(backfill.quarantine()) == multiset_of(
        ("a b+%41.log", "header", "too_few_fields")
    )
