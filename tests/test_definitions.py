"""Compare each exact query with its reference SQL on tables with ties and malformed records."""

import pytest

from clicktide.catalog import discover_queries
from clicktide.definitions import load_sql_definition, has_sql_definition

EXACT_QUERIES = [
    pytest.param(name, marks=pytest.mark.query(name, "odd"))
    for name in discover_queries()
    if has_sql_definition(name)
]


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_sql_definition(name, database):
    reference_sql = load_sql_definition(name)
    assert database.result.num_rows > 0
    assert database.result.column_names == database.columns(reference_sql)
    database.assert_result_is(reference_sql)


@pytest.mark.query("stream_ingest_master", "odd")
def test_ingest_stores_every_valid_line_with_enclosing_offset_range(database):
    line_columns = (
        "timestamp_hour, referrer, action, prev_page, page, visitor, product, topic, "
        "kafka_partition"
    )
    database.assert_result_is(f"SELECT {line_columns} FROM used_lines")
    assert not database.rows(f"""
        SELECT {line_columns}, from_offset, until_offset FROM result JOIN used_lines USING ({line_columns})
        GROUP BY ALL HAVING NOT bool_or(from_offset <= msg_offset AND msg_offset < until_offset)
    """)


@pytest.mark.parametrize(
    "name",
    [
        pytest.param(name, marks=pytest.mark.query(name, "empty"))
        for name in (
            "speed_layer_job",
            "batch_layer_job",
            "log_file_backfill",
            "stream_sessions",
            "offset_range_replay",
            "product_families",
            "referrer_removal_effect",
            "cart_conversion_model",
        )
    ],
)
def test_empty_tables_give_an_empty_result(name, database):
    assert database.result.num_rows == 0
