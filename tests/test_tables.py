"""Tests for read/write round trips across all table types and for key-range reads."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from linkloom import EmptyInputError, SettingsError, VerificationError
from linkloom.sources.locations import open_table
from linkloom.sources.ranges import KeyProfile, build_equal_width_ranges
from linkloom.sources.schemas import LINKS, RANKS_SCHEMA
from linkloom.sources.tables import ParquetTable, validate_tables, publish
from linkloom.sources.versioned import VersionedTable
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.crawls import TABLE_SCHEMAS, write_crawl


@pytest.mark.parametrize(
    ("least", "greatest", "count", "first", "last"),
    [
        (7, 7, 1, (7, 7), (7, 7)),
        (0, 198, 1, (0, 198), (0, 198)),
        (0, 349, 3, (0, 115), (232, 349)),
        (0, 999, 10, (0, 99), (900, 999)),
        (1, 1999, 10, (1, 199), (1792, 1999)),
        (-250, -1, 2, (-250, -126), (-125, -1)),
    ],
)
def test_equal_width_ranges(least, greatest, count, first, last):
    ranges = build_equal_width_ranges(KeyProfile(least, greatest, 1))
    assert (len(ranges), ranges[0], ranges[-1]) == (count, first, last)


def test_range_filters_are_pushed_down_to_single_parquet_scan(table):
    ranges = build_equal_width_ranges(KeyProfile(0, 199, 1))
    plan = get_physical_plan(
        table("links", [(0, 1)]).read_ranges(LINKS, "from_page", ranges)
    )
    assert "GreaterThanOrEqual(from_page,100)" in plan
    assert plan.count("FileScan") == 1


def test_batch_size_limits_parquet_row_group_size(table, frame):
    ranks = table("ranks")
    ranks.replace(
        frame([(page, 1.0) for page in range(2_500)], RANKS_SCHEMA).coalesce(1), 1_000
    )
    (metadata,) = [
        pq.read_metadata(path) for path in Path(ranks.path).glob("*.parquet")
    ]
    sizes = [metadata.row_group(i).num_rows for i in range(metadata.num_row_groups)]
    assert sizes == [1_000, 1_000, 500]


def test_failed_write_preserves_previous_version(spark, tmp_path, frame):
    links = VersionedTable(spark, str(tmp_path))
    with pytest.raises(EmptyInputError):
        links.read(LINKS)
    links.replace(frame([(1, 2)]))
    with pytest.raises(Exception, match="disk on fire"):
        links.replace(links.read(LINKS).where(F.raise_error("disk on fire").isNull()))
    with pytest.raises(FileExistsError):
        links.commit(frame([(3, 4)]), version=0)
    assert links.versions() == [0] and collect_sorted_rows(links.read(LINKS)) == [
        (1, 2)
    ]


def test_directory_with_unrelated_files_is_not_overwritten(table, frame):
    links = table("links", [(1, 2)])
    (Path(links.path) / "notes.txt").write_text("keep me")
    with pytest.raises(SettingsError, match="more than a Parquet table"):
        links.replace(frame([(3, 4)]))
    assert {path.name for path in Path(links.path).iterdir()} == {
        "notes.txt",
        "part-0.parquet",
    }


def test_rejects_crawl_root_as_destination(spark, frame, tmp_path):
    crawl = ParquetTable(spark, write_crawl(tmp_path))
    with pytest.raises(SettingsError, match="more than a Parquet table"):
        crawl.replace(frame([(3, 4)]))
    assert {path.stem for path in tmp_path.iterdir()} == set(TABLE_SCHEMAS)


def test_publish_fails_on_row_count_mismatch(spark, tmp_path, frame):
    class LossyTable(ParquetTable):
        def replace(self, df, batch_size=None):
            super().replace(df.where("from_page > 1"))

    with pytest.raises(VerificationError, match="found 1 rows, expected 2"):
        publish(frame([(1, 2), (2, 3)]), LossyTable(spark, str(tmp_path / "t")), LINKS)


@pytest.mark.parametrize(
    "other", ["{0}/a", "file://{0}/a/", "{0}/b/../a", "{0}", "versioned:{0}/a/b"]
)
def test_rejects_overlapping_tables(spark, tmp_path, other):
    source = open_table(spark, f"{tmp_path}/a")
    validate_tables(source=source, destination=open_table(spark, f"{tmp_path}/ab"))
    with pytest.raises(SettingsError, match="overlap"):
        validate_tables(
            source=source, destination=open_table(spark, other.format(tmp_path))
        )


def test_rejects_names_resolving_to_same_catalog_table(spark):
    unqualified = open_table(spark, "table:links")
    qualified = open_table(spark, "table:default.LINKS")
    with pytest.raises(SettingsError, match="overlap"):
        validate_tables(one=unqualified, other=qualified)
