"""Shared fixtures: the Spark session and factories for small test inputs."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from linkloom.plans.tuning import session_settings
from linkloom.session import get_or_create_session
from linkloom.sources.schemas import LINKS
from linkloom.sources.tables import ParquetTable
from tests.crawls import to_arrow_table, write_table

pytest.register_assert_rewrite("tests.comparing", "tests.laws")

# Forces a few hundred rows through the code paths used for large, skewed tables.
LARGE_SCALE_CONF = {
    "spark.linkloom.listLength": 16,
    "spark.linkloom.sliceRows": 8,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": 3,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.driver.memory": "6g",
        "spark.buffer.pageSize": "1m",
        "spark.log.level": "ERROR",
    }
    return get_or_create_session("local[*]", conf)


@pytest.fixture(scope="session")
def data_folder() -> Path:
    """Return the directory containing the sample crawls sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample crawls")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def as_if_huge(spark):
    with session_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from tuples, using the link schema by default."""
    return lambda rows, schema=LINKS: spark.createDataFrame(
        to_arrow_table(rows, schema), schema
    )


@pytest.fixture
def table(spark, tmp_path):
    """Return a factory that creates a named Parquet table, populating it if rows are given."""

    def make_table(name, rows=None, schema=LINKS):
        if rows is not None:
            write_table(tmp_path / name / "part-0.parquet", rows, schema)
        return ParquetTable(spark, str(tmp_path / name))

    return make_table
