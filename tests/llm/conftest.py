"""Shared fixtures for the text operator tests."""

from __future__ import annotations

import pytest

from linkloom.plans.tuning import session_settings
from tests.llm.texts import DOCS_SCHEMA


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


@pytest.fixture
def docs(frame):
    """Return a factory that builds a two-partition DataFrame from (id, text[, source]) tuples."""
    return lambda rows: frame(list(rows), DOCS_SCHEMA).repartition(2)
