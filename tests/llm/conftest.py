"""Fixtures for the corpus operator tests."""

import pytest

from clicktide.llm.corpus import read_table
from tests.llm.corpora import EDGE_CASE_ROWS, documents


@pytest.fixture
def odd(spark):
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture
def nothing(spark):
    return documents(spark, [])


@pytest.fixture
def sample(spark, data_dir):
    """Return a function that loads a sample table by name."""
    return lambda name, scale="sf0.001": read_table(spark, data_dir(scale), name)
