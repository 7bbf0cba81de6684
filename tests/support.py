"""Helpers for building small test inputs and checking results."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from threading import get_ident
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clicktide.definitions import SHARED_INPUTS, load_sql_definition
from clicktide.functions.clock import MINUTE_MS, utc_ms
from clicktide.schemas import MASTER_COLUMNS, master_schema
from clicktide.sources.tables import TABLES

NOON = utc_ms("2025-03-17 12:00")
TEA, SOAP = "Acme,Tea", 'Acme,"Soap, Mild"'

ACTIVITY_DEFAULTS = {
    "timestamp_hour": NOON,
    "referrer": "Search",
    "action": "page_view",
    "prev_page": "",
    "page": "Page-1",
    "visitor": "Visitor-1",
    "product": TEA,
    "topic": "site",
    "kafka_partition": 0,
    "from_offset": None,
    "until_offset": "1",
}


class Crash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def crashing_at(owner: type, method: str):
    """Inject and expect a `Crash` on the first `method` call, in this thread only."""
    original = getattr(owner, method)
    target_thread_id = get_ident()

    def crash(*args, **kwargs):
        if get_ident() == target_thread_id:
            raise Crash
        return original(*args, **kwargs)

    with patch.object(owner, method, crash), pytest.raises(Crash):
        yield


def minutes_after_noon(minutes: float) -> int:
    """Return `NOON` plus the given number of minutes, in epoch milliseconds."""
    return NOON + round(minutes * MINUTE_MS)


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Build a small DataFrame from tuples via Arrow, so reading it needs no Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def activities(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build master rows with string offsets, one per dict of overrides to `ACTIVITY_DEFAULTS`."""
    rows = (
        [(ACTIVITY_DEFAULTS | override)[name] for name in MASTER_COLUMNS]
        for override in overrides
    )
    return make_df(spark, master_schema("string"), rows)


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a Counter of tuples, optionally selecting only `columns`."""
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))


def multiset_of(*rows: tuple) -> Counter:
    return Counter(rows)


def list_data_files(path) -> set[str]:
    """Return the relative paths of Parquet files under `path`, excluding those hidden from Spark."""
    files = (file.relative_to(path) for file in Path(path).rglob("*.parquet"))
    return {
        str(file) for file in files if not any(part[0] in "._" for part in file.parts)
    }


class Database:
    """DuckDB connection with views for the source tables, the shared SQL inputs and `result`."""

    def __init__(self, data_dir: str, result: pa.Table):
        self.result = result
        self._connection = duckdb.connect()
        self._connection.execute("SET TimeZone = 'UTC'")
        self._connection.register("result", result)
        for name in TABLES:
            self._connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        for name in SHARED_INPUTS:
            self._connection.execute(
                f"CREATE VIEW {name} AS {load_sql_definition(name)}"
            )

    def rows(self, query: str) -> list[tuple]:
        return self._connection.execute(query).fetchall()

    def value(self, query: str):
        ((value,),) = self.rows(query)
        return value

    def assert_result_is(self, query: str) -> None:
        """Assert that `result`, projected to the query's columns, matches the query's rows."""
        columns = ", ".join(f'"{name}"' for name in self.columns(query))
        actual = self.rows(f"SELECT {columns} FROM result")
        expected = self.rows(query)
        assert Counter(map(_normalize_value, actual)) == Counter(
            map(_normalize_value, expected)
        )

    def columns(self, query: str) -> list[str]:
        return [column[0] for column in self.rows(f"DESCRIBE {query}")]


def _normalize_value(value):
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return f"{round(value, 10) + 0.0:.9g}" if isinstance(value, float) else value
