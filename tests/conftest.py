"""Shared fixtures for all tests.

A test marked `query(name, tables)` checks the result of a catalog query. `tables` is "odd" or
"empty" for generated edge-case or empty tables, or a directory in `TEST_DATA_DIR` such as "sf0.01".
On small data these queries are dominated by Spark overhead, so they run in a background thread pool
while the other tests execute.
"""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from clicktide.catalog import discover_queries
from clicktide.operators.running import HOT_KEY_SETTING
from clicktide.session import build_session, local_settings
from clicktide.storage.folders import Folder
from clicktide.storage.scratch import SHARED_FOLDER_SETTING, scratch_scope
from tests.feed import StreamHarness
from tests.odd_tables import EdgeCaseTableGenerator
from tests.support import Database

MAX_CONCURRENT_QUERIES = 3


def pytest_collection_modifyitems(items):
    items.sort(key=lambda item: item.get_closest_marker("query") is not None)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = local_settings(cores=8) | {
        "spark.sql.shuffle.partitions": "3",
        # Jobs must not depend on the session time zone, so test with a half-hour UTC offset.
        "spark.sql.session.timeZone": "Asia/Kolkata",
        # Low enough to trigger hot key splitting for the most active visitors in the small tables.
        HOT_KEY_SETTING: "40",
        SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("clicktide tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, tmp_path)


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory):
    """Return a function that resolves a dataset name to its directory."""
    generated_dirs = {name: tmp_path_factory.mktemp(name) for name in ("odd", "empty")}
    for name, path in generated_dirs.items():
        EdgeCaseTableGenerator(seed=1).write(path, empty=name == "empty")
    return lambda dataset: str(
        generated_dirs.get(dataset) or Path(os.environ["TEST_DATA_DIR"], dataset)
    )


@pytest.fixture(scope="session", autouse=True)
def running_queries(request, spark, data_dir):
    queries = discover_queries()

    def run_query(name, dataset):
        with scratch_scope():
            return queries[name](spark.newSession(), data_dir(dataset)).toArrow()

    marks = (
        mark for item in request.session.items for mark in item.iter_markers("query")
    )
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield {
        case: pool.submit(run_query, *case)
        for case in dict.fromkeys(mark.args for mark in marks)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def database(request, running_queries, data_dir):
    """Return a DuckDB database with the marked query's input tables and its output as `result`."""
    name, dataset = request.node.get_closest_marker("query").args
    return Database(data_dir(dataset), result=running_queries[name, dataset].result())
