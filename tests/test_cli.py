"""End-to-end CLI tests, from raw messages to printed query results."""

import re
import shlex
from unittest.mock import patch

import pytest
from clicktide.cli import COMMANDS, main, stream_commands
from clicktide.maintenance.schema_upgrade import CAMEL_CASE_COLUMNS
from clicktide.sources.tables import RECORD_SCHEMA
from clicktide.storage.master import MasterDataset
from clicktide.streaming.job import StreamJob
from tests.feed import make_hit
from tests.support import (
    NOON,
    TEA,
    Crash,
    activities,
    row_multiset,
    multiset_of,
    make_df,
    minutes_after_noon,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a CLI runner that expands `~` to `tmp_path` and returns the captured stdout."""

    def run_command(command_line):
        main(
            [arg.replace("~", str(tmp_path)) for arg in shlex.split(command_line)],
            spark.newSession(),
        )
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize("command", [command.__name__ for command in COMMANDS])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"usage: clicktide {command}" in capsys.readouterr().out


def test_speed_and_batch_layer_outputs_match(spark, feed, run, tmp_path):
    feed.send(
        make_hit(),
        make_hit(),
        make_hit(action="purchase", visitor="Visitor-2"),
        make_hit(topic="other"),
    )
    run(
        "speed --source ~/inbox --topics site --output ~/out --checkpoint ~/ck --interval 0 --once"
    )
    stdout = run(
        "batch --dataset ~/out/master --output ~/views --as-of 2025-03-17T18:00 --show 5"
    )
    assert f"|{TEA}|{NOON}|1|0|2|2|" in stdout.replace(" ", "")

    query = """
        SELECT under_exposed, unique_visitors FROM activity_by_product
        NATURAL JOIN visitors_by_product NATURAL JOIN speed_exposure NATURAL JOIN speed_visitors
    """
    run(f"sql '{query}' --batch-output ~/views --speed-output ~/out --output ~/answer")
    assert row_multiset(spark.read.parquet(str(tmp_path / "answer"))) == multiset_of(
        (2, 2)
    )


def test_served_counts_can_be_read_from_another_session(spark, feed, run, tmp_path):
    activities(spark, {"until_offset": "1"}).write.parquet(str(tmp_path / "master"))
    feed.send(make_hit(), make_hit())
    run(
        "serve --source ~/inbox --dataset ~/master --output ~/out --checkpoint ~/ck --once"
    )
    stdout = run("sql 'SELECT * FROM served_activity' --serve-output ~/out")
    assert f"|{TEA}|{NOON}|0|0|2|both|" in stdout.replace(" ", "")


def test_batch_view_refresh_preserves_served_counts(spark, feed, run, tmp_path):
    activities(spark, {"until_offset": "1"}).write.parquet(str(tmp_path / "master"))
    feed.send(make_hit(), make_hit())
    with patch.object(StreamJob, "wait", side_effect=[True, False, False]):
        run(
            "serve --source ~/inbox --dataset ~/master --output ~/out --checkpoint ~/ck --renew 5"
        )
    assert len(list(tmp_path.glob("out/batch_view/*/_COMPLETE"))) == 2
    stdout = run("sql 'SELECT * FROM served_activity' --serve-output ~/out")
    assert f"|{TEA}|{NOON}|0|0|2|both|" in stdout.replace(" ", "")


def test_recovered_speed_layer_is_queryable_and_rejects_are_repaired(
    spark, feed, folder, run
):
    master = MasterDataset.from_rows(
        folder / "master", activities(spark, {"until_offset": "1"})
    )
    feed.send(make_hit(), make_hit(f"{NOON}.0", broker_ts=NOON), make_hit())
    run(
        "recover --source ~/inbox --dataset ~/master --checkpoint ~/ck --as-of 2025-03-17 --once"
    )
    stdout = run("sql 'SELECT * FROM speed_activity' --recovered ~/ck")
    assert f"|{TEA}|{NOON}|0|0|2|" in stdout.replace(" ", "")
    run("mend --messages ~/inbox --quarantine ~/rejects --dataset ~/master")
    assert master.read().count() == 3


def test_job_resuming_from_master_passes_saved_offsets_to_source(spark, folder, run):
    activities(spark, {"until_offset": "7"}).write.parquet((folder / "master").path)
    with patch.object(stream_commands, "MessageSource") as mock_source:
        mock_source().stream.side_effect = Crash
        with pytest.raises(Crash):
            run(
                "stream profiles --source ~/in --dataset ~/master --output ~/out --checkpoint ~/ck"
            )
    _, offsets_df = mock_source().stream.call_args.args
    assert row_multiset(offsets_df) == multiset_of(("site", 0, 7))


def test_brands_stream_requires_products_table(spark, feed, run, tmp_path):
    feed.send(make_hit())
    command_line = "stream brands --source ~/inbox --output ~/out --checkpoint ~/ck --interval 0 --once"
    with pytest.raises(SystemExit, match="needs --products"):
        run(command_line)
    products_df = make_df(spark, "product string, brand string", [(TEA, "Acme")])
    products_df.write.parquet(str(tmp_path / "products"))
    assert "Acme" in run(f"{command_line} --products ~/products --show 5")


def test_published_records_can_be_backfilled(spark, run, tmp_path):
    records_df = make_df(
        spark, RECORD_SCHEMA, [(1, NOON + 5, None, "purchase", "", "V", "P", TEA)]
    )
    records_df.write.parquet(str(tmp_path / "records"))
    run("publish --records ~/records --destination ~/lines --refused ~/refused")
    run("backfill --landing ~/lines --output ~/loaded")
    loaded_df = spark.read.parquet(str(tmp_path / "loaded" / "activities"))
    assert row_multiset(
        loaded_df, "timestamp_hour", "referrer", "product"
    ) == multiset_of((NOON, "", TEA))


def test_completed_upload_replaces_partial_upload_in_published_views(
    spark, run, tmp_path
):
    activities(spark, {}).write.parquet(str(tmp_path / "master"))
    (tmp_path / "landing").mkdir()
    sql_command = (
        "sql 'SELECT product, page_view_count FROM activity_by_product' --batch-output"
    )
    lines = make_hit()["msg_value"] * 2
    for content, expected in (
        (lines[:-3], {"Acme,T|1", f"{TEA}|2"}),
        (lines, {f"{TEA}|3"}),
    ):
        (tmp_path / "landing" / "a.log").write_text(content)
        run("backfill --landing ~/landing --output ~/loaded")
        run("rebuild --dataset ~/master --backfilled ~/loaded --views ~/views")
        stdout = run(f"{sql_command} ~/views").replace(" ", "")
        assert set(re.findall(r"Acme,\w+\|\d+", stdout)) == expected
    with pytest.raises(FileNotFoundError):
        run(f"{sql_command} ~/mistyped")


def test_run_once_job_reports_late_rows(feed, run):
    command_line = "stream deduplicate --source ~/inbox --output ~/out --checkpoint ~/c --interval 0 --once"
    feed.send(make_hit(minutes_after_noon(600)))
    assert "lagging" not in run(command_line)
    feed.send(make_hit(kafka_partition=1))
    assert "unique_messages lacks 1 lagging rows" in run(command_line)


def test_upgraded_camel_case_dataset_supports_maintenance_commands(
    spark, feed, run, tmp_path
):
    legacy_df = activities(
        spark, {"until_offset": "9", "product": TEA + "\n"}, {"until_offset": "10"}
    )
    legacy_df = legacy_df.withColumnsRenamed(
        {new: old for old, new in CAMEL_CASE_COLUMNS.items()}
    )
    legacy_df.write.partitionBy("topic", "kafkaPartition", "timestamp_hour").parquet(
        f"{tmp_path}/old"
    )
    dataset_path = run("upgrade --dataset ~/old --camel-case --output ~/new").strip()
    expected_ranges = multiset_of((TEA, None, 9), (TEA, 9, 10))
    assert (
        row_multiset(
            spark.read.parquet(dataset_path), "product", "from_offset", "until_offset"
        )
        == expected_ranges
    )

    feed.send(make_hit(msg_offset=9))
    run(f"compact --dataset {dataset_path}")
    run(f"rebuild --dataset {dataset_path} --views ~/views")
    run(f"purge --dataset {dataset_path} --views ~/views --output ~/purged")
    run("repair --dataset ~/purged --messages ~/inbox --output ~/repaired")
    run("expire --dataset ~/repaired --output ~/kept --as-of 2025-03-18")
    retained_df = spark.read.parquet(str(tmp_path / "kept" / "master"))
    assert (
        row_multiset(retained_df, "product", "from_offset", "until_offset")
        == expected_ranges
    )


def test_catalog_query_prints_first_rows(run, data_dir):
    stdout = run(f"query cohort_retention --data-dir {data_dir('odd')} --show 2")
    assert "cohort_size" in stdout and "only showing top 2 rows" in stdout
