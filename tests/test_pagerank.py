"""Tests for PageRank results on small, hand-checkable graphs, and for its physical plans."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from pytest import approx

from linkloom import Graph, SettingsError, Surfer, pagerank, rank_graph
from linkloom.operators import personalised, rank_tuning
from linkloom.operators.convergence import rank_until_settled, rank_with_mass_trace
from linkloom.operators.pagerank import run_iterations
from linkloom.plans.tuning import session_settings
from linkloom.sources.schemas import LINKS_INT32, TOPIC_PAGES_SCHEMA
from tests import brute_force
from tests.comparing import get_physical_plan, collect_sorted_rows

CYCLE = [(0, 1), (1, 2), (2, 0)]
DIAMOND = [(0, 1), (0, 2), (1, 2), (2, 0), (3, 2)]
CHAIN = [(0, 1), (1, 2)]
DUPLICATE_LINKS = [(0, 1), (0, 1), (0, 2), (1, 0), (2, 0)]
STAR = [(1, 0), (2, 0), (3, 0), (0, 1), (0, 2), (0, 3)]
# (links, ranks after 1 iteration, ranks after 10 iterations), computed with exact fractions.
EXPECTED_RANK_CASES = [
    (CYCLE, [1, 1, 1], [1, 1, 1]),
    (DIAMOND, [1, 0.575, 2.275, 0.15], [1.500218, 0.779748, 1.570034, 0.15]),
    (CHAIN, [0.15, 1, 1], [0.15, 0.2775, 0.385875]),
    (DUPLICATE_LINKS, [1.85, 0.716667, 0.433333], [1.369004, 1.037331, 0.593665]),
    ([(0, 0), (0, 1), (1, 0)], [1.425, 0.575], [1.298188, 0.701812]),
    (STAR, [2.7, *[0.433333] * 3], [1.738007, *[0.753998] * 3]),
]


@pytest.mark.parametrize(("iterations", "column"), [(1, 1), (10, 2)])
def test_ranks_match_precomputed_values(frame, iterations, column):
    links, expected = [], {}
    for index, case in enumerate(EXPECTED_RANK_CASES):
        links += [
            (10 * index + source, 10 * index + target) for source, target in case[0]
        ]
        expected |= dict(enumerate(case[column], 10 * index))
    assert dict(collect_sorted_rows(pagerank(frame(links), iterations))) == approx(
        expected, abs=1e-6
    )


def test_ignores_links_with_null_endpoints_and_casts_ids_to_bigint(frame):
    ranks = pagerank(
        frame([(0, 1), (1, 0), (0, None), (None, 1), (5, None)], LINKS_INT32), 2
    )
    assert ranks.dtypes == [("page_id", "bigint"), ("rank", "double")]
    assert dict(collect_sorted_rows(ranks)) == approx({0: 1, 1: 1})


@pytest.mark.parametrize(
    ("iterations", "damping"), [(0, 0.85), (2, 0.0), (3, 1.0), (23, 0.5)]
)
def test_edge_case_parameters(frame, iterations, damping):
    ranks = pagerank(frame(DIAMOND), iterations, damping)
    assert dict(collect_sorted_rows(ranks)) == approx(
        brute_force.ranks(DIAMOND, iterations, damping)
    )


@pytest.mark.parametrize(
    "parameters", [(-1, 0.85), (2.5, 0.85), (1, -0.1), (1, 1.1), (1, math.nan)]
)
def test_rejects_invalid_parameters_before_reading_links(parameters):
    with pytest.raises(SettingsError):
        pagerank(None, *parameters)
    with pytest.raises(SettingsError):
        rank_tuning.rank_with_settings(None, [(1, 0.85), parameters])


def test_mass_is_conserved_without_dangling_nodes_and_traced_after_odd_final_iteration(
    frame,
):
    ranks, mass_trace = rank_with_mass_trace(Graph.build(frame(STAR)), iterations=3)
    assert mass_trace == [(2, approx(4), 4), (3, approx(4), 4)]
    assert dict(collect_sorted_rows(ranks)) == approx(brute_force.ranks(STAR, 3))


@pytest.mark.parametrize(
    ("links", "tolerance", "most"),
    [(CYCLE, 1e-4, 100), (STAR, 1e-9, 7), ([(n, n + 1) for n in range(6)], 1e-9, 100)],
    ids=["at once", "never", "abruptly"],
)
def test_stops_at_first_iteration_within_tolerance(frame, links, tolerance, most):
    def compute_mean_delta(iteration):
        before, after = (
            brute_force.ranks(links, iterations)
            for iterations in (iteration - 1, iteration)
        )
        return sum(abs(after[page] - before[page]) for page in after) / len(after)

    expected = next(
        (
            iteration
            for iteration in range(1, most)
            if compute_mean_delta(iteration) < tolerance
        ),
        most,
    )
    ranks, iterations = rank_until_settled(Graph.build(frame(links)), tolerance, most)
    assert iterations == expected
    assert dict(collect_sorted_rows(ranks)) == approx(
        brute_force.ranks(links, expected)
    )


def test_topic_ranks_handle_multiple_passes_and_huge_weights(frame, monkeypatch):
    monkeypatch.setattr(personalised, "TOPICS_PER_PASS", 2)
    topics = [("a", 0, 1.0), ("b", 1, 5.0), ("c", 0, 1e308), ("c", 1, 1e308)]
    ranks = personalised.rank_topics(
        frame([(0, 0), (1, 1)]), frame(topics, TOPIC_PAGES_SCHEMA)
    )
    half, whole = approx(0.5), approx(1)
    assert collect_sorted_rows(ranks) == [
        ("a", 0, whole),
        ("b", 1, whole),
        ("c", 0, half),
        ("c", 1, half),
    ]


def test_each_iteration_shuffles_once_without_broadcasting(frame):
    graph = Graph.build(frame(DIAMOND))
    with graph.stepping():
        plan = get_physical_plan(run_iterations(graph, [Surfer()], 3))
    assert plan.count("Exchange") == 3
    assert not any(operator in plan for operator in ("Broadcast", "Sort", "Python"))


def test_lineage_is_truncated_over_many_iterations(frame):
    graph = Graph.build(frame(DIAMOND))
    with graph.stepping():
        assert (
            get_physical_plan(run_iterations(graph, [Surfer()], 21)).count("Exchange")
            == 1
        )


def test_hubs_and_duplicate_links_are_split_into_bounded_adjacency_lists(spark, frame):
    links = (
        [(0, page) for page in range(600)]
        + [(1, 2)] * 600
        + [(page, 0) for page in range(600)]
    )
    with session_settings(
        spark, {"spark.linkloom.listLength": 20, "spark.linkloom.partitions": 4}
    ):
        graph = Graph.build(frame(links))
    nodes = graph.nodes.withColumn("partition", F.spark_partition_id()).collect()
    assert max(len(node.targets or []) for node in nodes) <= 40
    assert {node.partition for node in nodes if node.page_id == 0} == {0, 1, 2, 3}
    ranks = rank_graph(graph, iterations=3).select("page_id", "rank")
    assert dict(collect_sorted_rows(ranks)) == approx(brute_force.ranks(links, 3))


def test_ranking_recovers_from_executor_storage_loss(spark, frame):
    graph = Graph.build(frame(DIAMOND))
    intermediate_ranks = rank_graph(graph, iterations=2)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    with graph.stepping():
        ranks = run_iterations(graph, [Surfer()], 2, intermediate_ranks).select(
            "page_id", "rank"
        )
        assert dict(collect_sorted_rows(ranks)) == approx(brute_force.ranks(DIAMOND, 4))


def test_ranking_preserves_session_conf(spark, frame):
    original_conf = spark.conf.getAll
    pagerank(frame(CHAIN), 1)
    assert spark.conf.getAll == original_conf
