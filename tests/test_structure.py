"""Tests for the graph structure operators on pathological topologies."""

from __future__ import annotations

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from fractions import Fraction
from functools import partial
from itertools import combinations, pairwise, permutations, product

import pytest
from pyspark.sql import functions as F
from pytest import approx

from linkloom.functions.draws import scramble
from linkloom.functions.sketches import BitSketch
from linkloom.operators import cocitation, mirrors
from linkloom.operators.centrality import estimate_betweenness
from linkloom.operators.components import find_weak_components, strong_component_regions
from linkloom.operators.cores import compute_core_numbers
from linkloom.operators.fetches import resolve_redirect_chains
from linkloom.operators.graph import Graph
from linkloom.operators.matrix import LinkMatrix
from linkloom.operators.profile import find_heavy_keys
from linkloom.operators.random_walks import walk_ranks
from linkloom.operators.rank_reports import compute_inlink_correlation, sample_by_rank
from linkloom.operators.sinks import find_sinks
from linkloom.operators.traversal import compute_click_depths
from linkloom.plans.tuning import session_settings
from linkloom.sources.schemas import (
    BIGINT,
    FETCHES_SCHEMA,
    LINKS,
    RANKS_SCHEMA,
    columns,
)
from tests import brute_force
from tests.comparing import collect_sorted_rows
from tests.conftest import LARGE_SCALE_CONF
from tests.crawls import at, write_table
from tests.laws import expected_regions


def random_links(num_pages, num_links, seed=0):
    rng = random.Random(seed)
    return [
        (rng.randrange(num_pages), rng.randrange(num_pages)) for _ in range(num_links)
    ]


@pytest.fixture
def side_by_side(spark, tmp_path):
    """Yield a function that runs (operator, links) cases and returns the rows of each.

    Cases run concurrently because a single operator leaves cores idle.
    """

    def run_case(index, case):
        operator, links = case
        path = write_table(tmp_path / f"{index}.parquet", links, LINKS)
        return collect_sorted_rows(operator(spark.newSession().read.parquet(path)))

    with ThreadPoolExecutor() as pool:
        yield lambda cases: pool.map(run_case, range(len(cases)), cases)


def test_weak_components_of_long_chains(frame):
    shuffled_pages = random.Random(0).sample(range(1_000, 1_500), 500)
    links = frame([*pairwise(range(1_000)), *pairwise(shuffled_pages)])
    expected = [(page, 0, 1_000) for page in range(1_000)]
    expected += [(page, 1_000, 500) for page in shuffled_pages]
    assert collect_sorted_rows(find_weak_components(links)) == sorted(expected)


def test_click_depths_of_long_chain_after_wide_frontier(frame):
    links = [(0, page) for page in range(100, 150)] + list(
        pairwise([149, *range(1, 14), 100])
    )
    entry_pages = frame([(0,), (-1,)], columns(page_id=BIGINT))
    depths = collect_sorted_rows(
        compute_click_depths(frame([*links, (99, 0)]), entry_pages)
    )
    expected, _ = brute_force.search(0, brute_force.get_targets_by_page(links))
    assert [row[:2] for row in depths] == sorted({**expected, 99: None}.items())


def test_core_component_can_exclude_highest_degree_page(frame):
    hub_links = [(page, 0) for page in range(1, 6)] + [
        (0, page) for page in range(6, 11)
    ]
    links = [*hub_links, *pairwise([10, 11, 12, 10]), *pairwise([12, 20, 21, 22, 20])]
    assert collect_sorted_rows(
        strong_component_regions(frame(links))
    ) == expected_regions(links)


def test_strong_components_of_sparse_graph_with_many_small_cycles(frame):
    links = [(a, b) for a, b in random_links(60, 130) if a // 4 <= b // 4]
    links += [(page, page // 4 * 4 + (page + 1) % 4) for page in range(60) if page % 13]
    assert collect_sorted_rows(
        strong_component_regions(frame(links))
    ) == expected_regions(links)


def test_long_redirect_chains_and_loops(frame):
    redirects = [*pairwise(range(70)), *pairwise([*range(100, 140), 110])]
    fetches = frame(
        [(page, page, at(0), 301, target, None) for page, target in redirects],
        FETCHES_SCHEMA,
    )
    expected_resolved = [(page, 69, 69 - page, False) for page in range(69)]
    expected_loops = [(page, None, None, True) for page in range(100, 140)]
    assert (
        collect_sorted_rows(resolve_redirect_chains(fetches))
        == expected_resolved + expected_loops
    )


def test_betweenness_is_exact_when_all_sources_are_sampled(frame):
    links = random_links(45, 130)
    estimates = collect_sorted_rows(estimate_betweenness(frame(links), error=0.2))
    assert {page: value for page, value, _ in estimates} == approx(
        brute_force.betweenness(links)
    )
    assert {error for _, _, error in estimates} == {0}


def test_betweenness_finds_bridge_page_in_every_component(frame):
    hubs = range(0, 10_000, 100)
    links = [
        link
        for h, n in product(hubs, range(1, 21))
        for link in ((h + n, h), (h, h - n))
    ]
    bridges = estimate_betweenness(frame(links)).where("approx_betweenness > 0")
    assert collect_sorted_rows(bridges) == [(hub, approx(400), 0) for hub in hubs]


@pytest.fixture
def steps(monkeypatch):
    """Return a list that records one entry for each traversal pass over a graph."""
    calls, original_send = [], Graph.send_and_keep
    monkeypatch.setattr(
        Graph, "send_and_keep", lambda *args: calls.append(1) or original_send(*args)
    )
    original_apply = LinkMatrix._apply
    monkeypatch.setattr(
        LinkMatrix, "_apply", lambda *args: calls.append(1) or original_apply(*args)
    )
    return calls


def core_with_chain(length):
    chain = [3, *random.Random(0).sample(range(100, 100 + length), length)]
    return [*permutations(range(4), 2), *pairwise(chain)], chain


def test_click_depths_of_chain_with_back_edges_and_multiple_entries(frame, steps):
    links, chain = core_with_chain(2_000)
    # Mid-chain pages also link to their predecessor and to page 0; a second entry page is deeper.
    links += [
        link
        for n in range(500, 900)
        for link in ((chain[n], chain[n - 1]), (chain[n], 0))
    ]
    entries = [0, chain[1_500]]
    distance_maps = [
        brute_force.search(entry, brute_force.get_targets_by_page(links))[0]
        for entry in entries
    ]
    expected = [
        (
            page,
            *min(
                (distances[page], entry)
                for distances, entry in zip(distance_maps, entries)
                if page in distances
            ),
        )
        for page in brute_force.get_pages(links)
    ]
    entry_pages = frame([(entry,) for entry in entries], columns(page_id=BIGINT))
    assert (
        collect_sorted_rows(compute_click_depths(frame(links), entry_pages)) == expected
    )
    assert len(steps) <= 40


def test_strong_components_of_long_chain_ending_in_long_cycle(frame, steps):
    links, chain = core_with_chain(2_000)
    links.append((chain[-1], chain[-300]))
    assert collect_sorted_rows(
        strong_component_regions(frame(links))
    ) == expected_regions(links)
    assert len(steps) <= 200


def test_finds_sink_at_end_of_long_chain(frame, steps):
    links, chain = core_with_chain(2_000)
    (sink,) = collect_sorted_rows(find_sinks(frame([*links, (chain[-1], chain[-300])])))
    assert sink[:3] == (min(chain[-300:]), 300, 1) and len(steps) <= 80


def test_core_numbers_of_long_chains_and_cycles(frame, steps):
    links, _ = core_with_chain(500)
    links += [
        *pairwise([0, *range(1_000, 1_100), 1]),
        *pairwise([*range(2_000, 2_050), 2_000]),
    ]
    assert collect_sorted_rows(
        compute_core_numbers(frame(links))
    ) == brute_force.core_numbers(links)
    assert len(steps) <= 40


def test_random_walk_ranks_of_small_cycle_among_many_dangling_nodes(side_by_side):
    links = [(page, (page + 1) % 100) for page in range(100)]
    links += [(page, page + 1) for page in range(1_000, 21_000, 2)]
    operators = [
        partial(walk_ranks, walks_per_page=10_000, seed=seed) for seed in (2, 6, 42)
    ]
    for ranks in side_by_side([(operator, links) for operator in operators]):
        assert [rank for _, rank in ranks[:100]] == approx([1.0] * 100, rel=0.05)


@pytest.mark.parametrize("least", [1, 5])
def test_cocitation_counts_include_high_out_degree_sources(frame, monkeypatch, least):
    monkeypatch.setattr(cocitation, "WIDE_SOURCE", 12)
    links = [link for link in random_links(25, 220) if link[0] != link[1]]
    links += [(100 + n, page) for n in range(6) for page in range(2 * n, 30)]
    sources = brute_force.get_sources_by_page(links)
    expected = []
    for a, b in combinations(sorted(sources), 2):
        shared_count = len(sources[a] & sources[b])
        if shared_count >= least:
            expected.append(
                (
                    a,
                    b,
                    shared_count,
                    approx(shared_count / len(sources[a] | sources[b])),
                )
            )
    assert (
        collect_sorted_rows(cocitation.find_cocitations(frame(links), least))
        == expected
    )


def test_four_hubs_linking_to_all_targets_produce_no_cocitations(spark):
    links = spark.range(400_000).selectExpr(
        "-1 - id % 4 AS from_page", "id div 4 AS to_page"
    )
    links = links.union(spark.range(100_000).selectExpr("id + 1", "id"))
    assert cocitation.find_cocitations(links).isEmpty()


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5)])
def test_finds_all_near_mirrors(frame, monkeypatch, threshold):
    monkeypatch.setattr(mirrors, "TARGETS_PER_SLICE", 11)
    rng = random.Random(0)
    targets_by_page = {
        100 + page: set(rng.sample(range(14), rng.randint(4, 13))) for page in range(70)
    }
    expected = [
        (
            a,
            b,
            len(targets_a & targets_b),
            approx(len(targets_a & targets_b) / len(targets_a | targets_b)),
        )
        for (a, targets_a), (b, targets_b) in combinations(targets_by_page.items(), 2)
        if min(len(targets_a), len(targets_b)) >= 5
        and len(targets_a & targets_b) >= threshold * len(targets_a | targets_b)
    ]
    links = frame(
        [
            (page, target)
            for page, targets in targets_by_page.items()
            for target in targets
        ]
    )
    assert collect_sorted_rows(mirrors.find_near_mirrors(links, threshold)) == expected


def test_large_group_of_exact_mirrors_is_compared_only_once(frame, monkeypatch):
    candidate_counts = []
    original_with_overlaps = mirrors._with_overlaps

    def spy_with_overlaps(candidates, links):
        candidate_counts.append(candidates.count())
        return original_with_overlaps(candidates, links)

    monkeypatch.setattr(mirrors, "_with_overlaps", spy_with_overlaps)
    links = [
        *product(range(100, 1_600), range(20)),
        *product((50, 2_000), range(1, 21)),
    ]
    pairs = mirrors.find_near_mirrors(frame(links)).where("page_a < page_b").distinct()
    counts = collect_sorted_rows(pairs.groupBy("shared_targets").count())
    assert counts == [
        (19, 2 * 1_500),
        (20, 1_500 * 1_499 // 2 + 1),
    ] and candidate_counts == [1]


def test_fingerprint_collision_does_not_merge_different_sets(frame, monkeypatch):
    monkeypatch.setattr(
        mirrors, "scramble", lambda seed, page: scramble(seed, page) * min(seed, 1)
    )
    links = [*product((1, 2), (10, 11)), *product((3,), (10, 12))]
    assert collect_sorted_rows(mirrors.find_mirror_groups(frame(links))) == [
        (1, 1, 2, 2),
        (2, 1, 2, 2),
    ]


def generate_ten_site_graph(out_degree, intra_site_prob):
    """Generate links for 20,000 pages across ten sites.

    Each link stays within its site with probability at least `intra_site_prob`.
    """
    rng = random.Random(1)

    def sample_target(page):
        is_intra_site = rng.random() < intra_site_prob
        return (
            page - page % 2_000 + rng.randrange(2_000)
            if is_intra_site
            else rng.randrange(20_000)
        )

    return [
        (page, sample_target(page)) for page in range(20_000) for _ in range(out_degree)
    ]


def test_finds_heavy_keys_when_cardinality_far_exceeds_bucket_count(frame):
    links = (
        random_links(3_000, 5_000)
        + [(page, -1) for page in range(280)]
        + [(-2, 5)] * 300
    )
    random.Random(0).shuffle(links)
    counts = Counter(
        endpoint for link in links for endpoint in zip(("source", "target"), link)
    )
    expected = [
        (*endpoint, count)
        for endpoint, count in counts.items()
        if 20 * count >= len(links)
    ]
    assert collect_sorted_rows(
        find_heavy_keys(frame(links).repartition(4), one_in=20)
    ) == sorted(expected)


def test_sketch_estimates_small_and_large_cardinalities(spark):
    sketch = BitSketch(capacity=100_000)
    digits = F.length(F.col("id").cast("string")).alias("digits")
    sketches = spark.range(1, 100_001).select(digits, *sketch.of(F.col("id"), seed=1))
    merged = sketches.groupBy("digits").agg(*sketch.union())
    cardinalities = merged.select("digits", sketch.size(sketch.set_bits()))
    expected = {1: 9, 2: 90, 3: 900, 4: 9_000, 5: 90_000, 6: 1}
    assert dict(collect_sorted_rows(cardinalities)) == approx(expected, rel=0.2)


def test_correlation_is_null_when_ranks_are_nearly_constant(frame):
    ranks = frame([(1, 1.0), (2, 1.0 + 1e-12)], RANKS_SCHEMA).withColumn(
        "in_links", F.col("page_id")
    )
    assert collect_sorted_rows(compute_inlink_correlation(ranks)) == [(2, None, None)]


def test_sampling_is_proportional_to_rank_and_independent_of_partitioning(spark, frame):
    low_rank_rows = [(page, 0.01) for page in range(100, 200)]
    ranks = frame([(1, 6.0), (2, 0.0), (3, 3.0), *low_rank_rows], RANKS_SCHEMA)
    sampled_rows = collect_sorted_rows(sample_by_rank(ranks, 5_000))
    sample_counts = {page: count for page, _, count in sampled_rows}
    assert sum(sample_counts.values()) == 5_000 and 2 not in sample_counts
    assert (sample_counts[1], sample_counts[3]) == approx((3_000, 1_500), abs=150)
    with session_settings(spark, LARGE_SCALE_CONF):
        assert (
            collect_sorted_rows(sample_by_rank(ranks.repartition(5), 5_000))
            == sampled_rows
        )
