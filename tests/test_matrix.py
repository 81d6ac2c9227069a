"""Iterative link matrix algorithms: correctness with hubs and batching, and shuffle cleanup."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pytest
from pytest import approx

from linkloom.models.embeddings import embed_pages
from linkloom.operators.centrality import (
    estimate_betweenness,
    estimate_harmonic_centrality,
)
from linkloom.operators.cores import compute_core_numbers
from linkloom.operators.graph import Graph
from linkloom.plans.tuning import session_settings
from linkloom.queries import all_queries
from tests import brute_force
from tests.comparing import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    get_reference_sql,
)
from tests.crawls import make_edge_case_crawl, write_crawl

RNG = random.Random(0)
LINKS = [(RNG.randrange(14), RNG.randrange(14)) for _ in range(30)]
# Two hubs that link to each other, a duplicate link, and the minimum and maximum 64-bit IDs.
LINKS += [(hub, page) for hub in (0, 1) for page in range(9)]
LINKS += [(5, -(2**63)), (5, -(2**63)), (2**63 - 1, 0)]
# Force the large-graph code paths on this small input: hubs are split and values are batched.
SMALL_BLOCK_CONF = {
    "spark.linkloom.listLength": 8,
    "spark.linkloom.partitions": 2,
    "spark.linkloom.blockValues": 150,
}


@pytest.fixture(autouse=True)
def cramped(spark):
    with session_settings(spark, SMALL_BLOCK_CONF):
        yield


@pytest.fixture
def shuffles_left(spark):
    """Return a function that counts the shuffles created by the test that are still on disk."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def get_shuffle_ids() -> set[str]:
        files = [
            path
            for local_dir in disk_manager.localDirsString()
            for path in Path(local_dir).glob("*/shuffle_*")
        ]
        return {path.name.split("_")[1] for path in files}

    initial_ids = get_shuffle_ids()
    return lambda: len(get_shuffle_ids() - initial_ids)


def test_batched_embeddings_match_reference_and_clean_up_shuffles(frame, shuffles_left):
    actual = dict(embed_pages(frame(LINKS), dimensions=3, steps=2).collect())
    assert shuffles_left() <= 2
    vectors = {
        page: np.array(initial)
        for page, initial in embed_pages(frame(LINKS), 3, 0).collect()
    }
    neighbors = brute_force.get_targets_by_page(
        edge for a, b in LINKS if a != b for edge in ((a, b), (b, a))
    )
    for _ in range(2):
        messages = {
            page: vector / len(neighbors[page]) ** 0.5
            for page, vector in vectors.items()
        }
        sums = {
            page: vectors[page] / 2 + sum(messages[n] for n in neighbors[page])
            for page in vectors
        }
        vectors = {
            page: vector / np.linalg.norm(vector) for page, vector in sums.items()
        }
    assert actual == {page: approx(vector.tolist()) for page, vector in vectors.items()}


def test_batched_harmonic_centrality_matches_reference_and_cleans_up_shuffles(
    spark, frame, shuffles_left
):
    with session_settings(spark, {"spark.linkloom.blockValues": 1}):
        actual = collect_sorted_rows(estimate_harmonic_centrality(frame(LINKS)))
    assert shuffles_left() <= 2
    pages = brute_force.get_pages(LINKS)
    targets = brute_force.get_targets_by_page(LINKS)
    distance_maps = [brute_force.search(page, targets)[0] for page in pages]
    assert [row[0] for row in actual] == pages
    for page, *estimates in actual:
        inverse_distances = [
            1 / distances[page] for distances in distance_maps if distances.get(page)
        ]
        assert estimates == approx(
            [len(inverse_distances), sum(inverse_distances)], rel=0.15
        )


def test_core_numbers_with_hubs_are_exact_and_clean_up_shuffles(frame, shuffles_left):
    core_numbers = compute_core_numbers(frame(LINKS))
    assert shuffles_left() <= 2
    assert collect_sorted_rows(core_numbers) == brute_force.core_numbers(LINKS)


def test_batched_betweenness_with_hubs_matches_reference_and_cleans_up_shuffles(
    frame, shuffles_left
):
    estimates = estimate_betweenness(frame(LINKS)).drop("standard_error")
    assert shuffles_left() <= 2
    assert dict(collect_sorted_rows(estimates)) == approx(
        brute_force.betweenness(LINKS)
    )


@pytest.mark.parametrize(
    "name",
    [
        "rank_by_topic",
        "rank_until_converged",
        "hubs_and_authorities",
        "rank_with_parameters",
        "rank_damping_sweep",
        "site_rank_flows",
        "stream_rank_refresh",
        "rank_weighted_links",
        "trusted_rank_share",
    ],
)
def test_ranks_propagate_by_block_instead_of_by_row(spark, tmp_path, monkeypatch, name):
    monkeypatch.delattr(Graph, "receive")
    crawl = write_crawl(tmp_path, **make_edge_case_crawl())
    with session_settings(spark, {"spark.linkloom.blockValues": 3_000}):
        result = all_queries()[name](spark, crawl).toArrow()
    assert_same_rows(result, run_sql(get_reference_sql(name), crawl))
