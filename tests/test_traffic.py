"""Tests for per-link shuffle volume with broadcast joins disabled."""

from __future__ import annotations

import random
from contextlib import suppress
from itertools import combinations, product
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from linkloom.functions.draws import uniform, uniform_array
from linkloom.operators.cocitation import find_cocitations
from linkloom.operators.interlinking import count_page_triangles
from linkloom.operators.matrix import LinkMatrix
from linkloom.operators.rank_updates import measure_staleness
from linkloom.plans import lineage
from linkloom.plans.tuning import session_settings
from linkloom.sources.schemas import CHANGES_SCHEMA, RANKS_SCHEMA
from tests.comparing import collect_sorted_rows
from tests.crawls import at, url, write_crawl

NUM_PAGES = 1_000
NUM_LINKS = 30_000
SITE_SIZE = 50
SPARK_CONF = {
    "spark.linkloom.partitions": 2,
    "spark.linkloom.listLength": 300,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 2,
}


@pytest.fixture(scope="module")
def crawl(tmp_path_factory):
    """Write a synthetic crawl with sites, dangling pages, fan-out/fan-in hubs and a rank sink."""
    rng = random.Random(0)
    links = [(5, -1), (5, -1), (-1, -2), (-2, -1)]
    links += [
        link for page in range(1, NUM_PAGES, 2) for link in ((2, page), (page, 4))
    ]
    while len(links) < NUM_LINKS:
        source, target = rng.randrange(NUM_PAGES), rng.randrange(NUM_PAGES)
        same_site_target = source - source % SITE_SIZE + target % SITE_SIZE
        links += (
            [(source, same_site_target if rng.random() < 0.5 else target)]
            if source % 10
            else []
        )
    changes = [(*link, "remove") for link in links[10:200]]
    changes += [(target, source, "add") for source, target in links[-200:]]
    return write_crawl(
        tmp_path_factory.mktemp("traffic"),
        page_links=links,
        page_catalog=[
            (page, page // SITE_SIZE, url(page)) for page in range(NUM_PAGES)
        ],
        link_changes=[(i, *change, at(0), at(0)) for i, change in enumerate(changes)],
    )


@pytest.fixture
def shuffled_bytes(spark, monkeypatch):
    """Return a callable that reports the total size of shuffle files written during the test."""
    monkeypatch.setattr(lineage, "FREE_SHUFFLES", {})
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def get_shuffle_sizes() -> dict[Path, int]:
        sizes = {}
        for local_dir in disk_manager.localDirsString():
            for path in Path(local_dir).glob("*/shuffle_*.data"):
                with suppress(FileNotFoundError):
                    sizes[path] = path.stat().st_size
        return sizes

    seen, baseline = {}, get_shuffle_sizes()
    for cls, method_name in (
        (type(spark.range(0)), "checkpoint"),
        (DataFrameWriter, "parquet"),
    ):
        # Garbage collection may delete completed shuffle files, so record their sizes immediately.
        def tracking_wrapper(*args, action=getattr(cls, method_name), **kwargs):
            result = action(*args, **kwargs)
            seen.update(get_shuffle_sizes())
            return result

        monkeypatch.setattr(cls, method_name, tracking_wrapper)
    return lambda: sum(
        size
        for path, size in (seen | get_shuffle_sizes()).items()
        if path not in baseline
    )


def test_published_ranks_are_shuffled_only_once(spark, frame, shuffled_bytes):
    rng = random.Random(0)
    ranks = [(page, rng.random()) for page in range(20_000)]
    with session_settings(spark, SPARK_CONF):
        graph = LinkMatrix.build(frame([(0, 1), (1, -1)]))
        (metrics,) = measure_staleness(graph, frame(ranks, RANKS_SCHEMA)).collect()
    assert metrics[:3] == (3, 1, len(ranks) - 2)
    assert shuffled_bytes() / len(ranks) <= 12


def test_staleness_with_hub_and_incomplete_published_rows(spark, frame):
    links = frame([(0, 1), (0, 2), (0, 3), (0, 4), (1, 0)])
    rows = [
        (0, 4.0),
        (1, 0.0),
        (2, None),
        (3, 2.0),
        (9, 1.0),
        (9, 1.0),
        (8, None),
        (None, 1.0),
    ]
    published = spark.createDataFrame(rows, "page_id long, rank double")
    with session_settings(spark, {**SPARK_CONF, "spark.linkloom.listLength": 2}):
        graph = LinkMatrix.build(links)
        (metrics,) = measure_staleness(graph, published).collect()
    assert graph.layout.hubs == (0,)
    assert tuple(metrics) == pytest.approx((5, 2, 4, 1.17, 3.85, 7.8))


def test_duplicate_published_page_is_not_counted_as_removed(spark, frame):
    published = frame([(0, 1.0), (0, 2.0), (1, 2.0)], RANKS_SCHEMA)
    with session_settings(spark, SPARK_CONF):
        (metrics,) = measure_staleness(
            LinkMatrix.build(frame([(0, 1), (1, 0)])), published
        ).collect()
    assert tuple(metrics) == pytest.approx((2, 0, 0, 0.15, 0.15, 1.0))


def test_uniform_array_matches_column_expression(spark):
    ids = np.array([-(2**63), -1, 0, 7, 2**63 - 1])
    df = spark.createDataFrame(list(zip(ids.tolist(), range(5))), "id long, part int")
    samples = df.select(uniform(3, "id", "part", F.lit("moves 12345678")))
    spark_values = [value for (value,) in samples.collect()]
    assert (
        spark_values
        == uniform_array(
            3, ids, np.arange(5, dtype=np.int32), "moves 12345678"
        ).tolist()
    )


def test_finds_cocitations_across_multiple_batches(spark, frame):
    links = frame(list(product(range(100, 106), range(9))))
    with session_settings(spark, {**SPARK_CONF, "spark.linkloom.blockValues": 100}):
        assert collect_sorted_rows(find_cocitations(links)) == [
            (a, b, 6, 1.0) for a, b in combinations(range(9), 2)
        ]


def test_counts_triangles_across_multiple_batches(spark, frame):
    links = frame(list(product(range(12), repeat=2)))
    with session_settings(spark, {**SPARK_CONF, "spark.linkloom.blockValues": 100}):
        assert collect_sorted_rows(count_page_triangles(links)) == [
            (page, 11, 55, 1.0) for page in range(12)
        ]
