"""Checks for the queries whose result SQL cannot state: by brute force, or on held-out data.

Each takes the query's result and the crawl's folder, and may return the quality that it measured.
"""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from collections.abc import Callable
from itertools import islice

import numpy as np
import pyarrow as pa
from pytest import approx

from tests import brute_force
from tests.comparing import fetch_sql_rows, to_tuples

PROPERTY_CHECKS: dict[str, Callable[[pa.Table, str], object]] = {}


def register_check(schema: str) -> Callable:
    """Register a check under its query's name, together with the columns that the query returns."""

    def register(check: Callable) -> Callable:
        def with_schema(result: pa.Table, folder: str) -> object:
            found = [
                f"{field.name} {str(field.type).partition('<')[0]}"
                for field in result.schema
            ]
            assert ", ".join(found) == schema, found
            return check(to_tuples(result), folder)

        PROPERTY_CHECKS[check.__name__] = with_schema
        return check

    return register


def read_non_null_links(folder):
    return fetch_sql_rows(
        "FROM page_links WHERE from_page IS NOT NULL AND to_page IS NOT NULL", folder
    )


def read_simple_links(folder):
    return fetch_sql_rows(
        "SELECT DISTINCT * FROM page_links WHERE from_page <> to_page", folder
    )


def sites(folder):
    return dict(fetch_sql_rows("SELECT page_id, site_id FROM page_catalog", folder))


def assert_one_row_per_page(rows, links):
    assert sorted(row[0] for row in rows) == brute_force.get_pages(links)


def assert_count_close(found, expected):
    assert abs(found - expected) <= 5 * math.sqrt(expected) + 5, (found, expected)


@register_check("from_page int32, to_page int32")
def generate_and_load_links(rows, folder):
    num_pages = len(sites(folder))
    if num_pages < 2:
        assert not rows
        return
    assert len(set(rows)) == len(rows)
    assert all(source != target and 0 <= target < num_pages for source, target in rows)
    out_links = Counter(source for source, _ in rows)
    assert sorted(out_links) == list(range(num_pages)) and max(out_links.values()) <= 20
    found = np.bincount([target for _, target in rows], minlength=num_pages)
    expected = brute_force.expected_inlinks(num_pages)
    for pages in (
        slice(0, 1),
        slice(1, 2),
        slice(2, 30),
        slice(num_pages // 2, None),
        slice(None),
    ):
        assert_count_close(found[pages].sum(), expected[pages].sum())


@register_check("link_count int64, avg_rank double, num_pages int64")
def generate_rank_and_report(rows, folder):
    num_pages = len(sites(folder))
    if num_pages < 2:
        assert not rows
        return
    assert rows == sorted(rows)
    assert sum(pages for _, _, pages in rows) == num_pages
    assert sum(rank * pages for _, rank, pages in rows) == approx(num_pages, rel=1e-9)
    num_links = sum(count * pages for count, _, pages in rows)
    assert_count_close(num_links, brute_force.expected_inlinks(num_pages).sum())


@register_check("page_id int64, approx_rank double")
def random_walk_rank(rows, folder):
    links = read_non_null_links(folder)
    assert_one_row_per_page(rows, links)
    settled = brute_force.ranks(links, 150)
    linked_to = {target for _, target in links}
    assert all(rank >= 0.15 for _, rank in rows)
    assert all(rank == approx(0.15) for page, rank in rows if page not in linked_to)
    error = sum(abs(rank - settled[page]) for page, rank in rows) / (
        sum(settled.values()) or 1
    )
    assert error <= 0.1, error
    return error


@register_check("per_mille int32, threshold double")
def approx_rank_quantiles(rows, folder):
    ranks = sorted(brute_force.ranks(read_non_null_links(folder)).values())
    assert [tier for tier, _ in rows] == (
        [100, 250, 500, 750, 900, 990, 999] if ranks else []
    )
    for tier, threshold in rows:
        low = max(1, math.floor((tier - 0.5) / 1000 * len(ranks)))
        high = min(len(ranks), math.ceil((tier + 0.5) / 1000 * len(ranks)) + 1)
        assert ranks[low - 1] * (1 - 1e-9) <= threshold <= ranks[high - 1] * (1 + 1e-9)


@register_check("page_id int64, rank double, draws int64")
def sample_pages_by_rank(rows, folder):
    ranks = brute_force.ranks(read_non_null_links(folder))
    draws = {page: count for page, _, count in rows}
    total = math.ceil(len(ranks) / 10)
    assert len(draws) == len(rows) and sum(draws.values()) == total
    assert all(rank == approx(ranks[page]) for page, rank, _ in rows)
    best_first = sorted(ranks, key=ranks.get, reverse=True)
    for pages in filter(
        None, (best_first[:1], best_first[1:100], best_first[len(ranks) // 2 :])
    ):
        expected = total * sum(map(ranks.get, pages)) / sum(ranks.values())
        assert_count_close(sum(draws.get(page, 0) for page in pages), expected)


@register_check("range_id int32, range_start int64, range_end int64, num_rows int64")
def balanced_key_ranges(rows, folder):
    counting = "SELECT from_page, count(*) FROM page_links WHERE from_page IS NOT NULL GROUP BY ALL"
    counts = dict(fetch_sql_rows(counting, folder))
    if not counts:
        assert not rows
        return
    numbers, starts, ends, sizes = map(list, zip(*rows))
    assert numbers == list(range(len(rows))) and len(rows) <= 10
    assert starts == [min(counts), *[end + 1 for end in ends[:-1]]] and ends[-1] == max(
        counts
    )
    for start, end, size in zip(starts, ends, sizes):
        assert size == sum(
            count for key, count in counts.items() if start <= key <= end
        )
        assert 0 < size <= sum(counts.values()) / 10 + max(counts.values())


@register_check("page_id int64, approx_pages int64, approx_sites int64")
def approx_referring_sites(rows, folder):
    sources = brute_force.get_sources_by_page(read_simple_links(folder))
    site_of = sites(folder)
    assert sorted(row[0] for row in rows) == sorted(sources)
    misses = 0
    for page, *estimates in rows:
        truths = len(sources[page]), len(set(map(site_of.get, sources[page])) - {None})
        for estimate, truth in zip(estimates, truths):
            misses += abs(estimate - truth) > max(2, 0.1 * truth)
            assert 0 < truth < 1000 or abs(estimate - truth) <= 0.15 * truth
    assert misses <= 0.01 * len(rows)


@register_check(
    "page_id int64, component_id int64, component_size int64, region string"
)
def strong_components(rows, folder):
    assert sorted(rows) == expected_regions(read_non_null_links(folder))


def expected_regions(links):
    components = brute_force.strongly_connected_components(links)
    sizes = Counter(components.values())
    core = min(sizes, key=lambda name: (-sizes[name], name), default=None)
    after, _ = brute_force.search(core, brute_force.get_targets_by_page(links))
    before, _ = brute_force.search(core, brute_force.get_sources_by_page(links))
    regions = {(True, True): "core", (True, False): "in", (False, True): "out"}
    return [
        (page, name, sizes[name], regions.get((page in before, page in after), "other"))
        for page, name in sorted(components.items())
    ]


@register_check(
    "sink_id int64, num_pages int64, entering_links int64, total_rank double"
)
def rank_sinks(rows, folder):
    links = read_non_null_links(folder)
    components = brute_force.strongly_connected_components(links)
    held = defaultdict(list)
    for page, rank in brute_force.ranks(links).items():
        held[components[page]].append(rank)
    moves = [(components[source], components[target]) for source, target in links]
    closed = {a for a, b in moves if a == b} - {a for a, b in moves if a != b}
    entering = Counter(b for a, b in moves if a != b)
    assert sorted(rows) == [
        (sink, len(held[sink]), entering[sink], approx(sum(held[sink])))
        for sink in sorted(closed)
    ]


@register_check("page_id int64, approx_reach double, approx_centrality double")
def harmonic_centrality(rows, folder):
    links = read_non_null_links(folder)
    assert_one_row_per_page(rows, links)
    sources = brute_force.get_sources_by_page(links)
    errors = []
    assert all(0 <= value < math.inf for row in rows for value in row[1:])
    assert all(row[1:] == (0, 0) for row in rows if sources[row[0]] <= {row[0]})
    for page, reach, centrality in random.Random(0).sample(
        sorted(rows), min(len(rows), 60)
    ):
        distances = list(filter(None, brute_force.search(page, sources)[0].values()))
        if distances:
            closeness = sum(1 / distance for distance in distances)
            errors.append(
                max(abs(reach / len(distances) - 1), abs(centrality / closeness - 1))
            )
    worst_usual_error = float(np.quantile(errors or [0], 0.9))
    assert worst_usual_error <= 0.25, worst_usual_error
    return worst_usual_error


@register_check("page_id int64, neighbours int64, core_number int64")
def page_core_numbers(rows, folder):
    assert sorted(rows) == brute_force.core_numbers(read_non_null_links(folder))


@register_check("page_id int64, shard_id int32, out_links int64, cut_links int64")
def shard_link_graph(rows, folder):
    links = read_non_null_links(folder)
    site_of = sites(folder)
    loads = Counter()
    assert_one_row_per_page(rows, links)
    shard_of = {page: shard for page, shard, _, _ in rows}
    out_links = Counter(source for source, _ in links)
    cut = Counter(
        source for source, target in links if shard_of[source] != shard_of[target]
    )
    for page, shard, *counts in rows:
        assert 0 <= shard < 10 and counts == [out_links[page], cut[page]]
        loads[shard] += 1 + out_links[page]
    heaviest = 1 + max(out_links.values(), default=0)
    assert all(load <= 0.11 * loads.total() + heaviest for load in loads.values())
    if len(rows) < 5_000:
        return None
    apart = [
        a != b and (site_of.get(a) is None or site_of[a] != site_of.get(b))
        for a, b in links
    ]
    assert cut.total() <= 0.87 * sum(apart), cut.total() / sum(apart)
    return cut.total() / sum(apart)


@register_check("page_id int64, approx_betweenness double, standard_error double")
def bridge_pages(rows, folder):
    assert_one_row_per_page(rows, read_non_null_links(folder))
    links = read_simple_links(folder)
    estimates = {page: value for page, value, _ in rows}
    passable = {source for source, _ in links} & {target for _, target in links}
    assert all(
        min(found) >= 0 if page in passable else found == [0, 0]
        for page, *found in rows
    )
    if not passable:
        return None
    exact = brute_force.betweenness(links)
    found, best = (sorted(exact, key=scores.get)[-10:] for scores in (estimates, exact))
    captured = sum(map(exact.get, found)) / sum(map(exact.get, best))
    assert captured >= 0.8, captured
    assert sum(estimates.values()) == approx(sum(exact.values()), rel=0.1)
    return captured


@register_check(
    "page_id int64, community_id int64, community_size int64, num_sites int64"
)
def link_communities(rows, folder):
    links = read_simple_links(folder)
    site_of = sites(folder)
    members = defaultdict(list)
    assert_one_row_per_page(rows, links)
    for page, *summary in rows:
        members[tuple(summary)].append(page)
    for summary, pages in members.items():
        assert summary == (
            min(pages),
            len(pages),
            len(set(map(site_of.get, pages)) - {None}),
        )
    if not links:
        return None
    by_site = {
        page: (page,) if site_of.get(page) is None else site_of[page]
        for page, *_ in rows
    }
    found = brute_force.modularity(links, {row[0]: row[1] for row in rows})
    of_sites = brute_force.modularity(links, by_site)
    assert found >= 0.8 * of_sites, (found, of_sites)
    return found, of_sites


@register_check("page_id int64, held_out bool, spam_score double")
def spam_page_classifier(rows, folder):
    assert_one_row_per_page(rows, read_non_null_links(folder))
    assert all(
        held_out == (page % 5 == 0) and 0 <= score <= 1
        for page, held_out, score in rows
    )
    verdicts = dict(fetch_sql_rows("FROM page_verdicts", folder))
    spam, honest = (
        [
            score
            for page, held_out, score in rows
            if held_out and verdicts.get(page) is verdict
        ]
        for verdict in (True, False)
    )
    if min(len(spam), len(honest)) < 50:
        return None
    auc = brute_force.roc_auc(spam, honest)
    assert auc >= 0.85, auc
    return auc


@register_check("page_id int64, rank double, estimate double")
def rank_estimate_model(rows, folder):
    ranks = brute_force.ranks(read_non_null_links(folder))
    assert sorted(row[0] for row in rows) == [page for page in ranks if page % 5 == 0]
    assert all(
        rank == approx(ranks[page]) and 0 < guess < math.inf
        for page, rank, guess in rows
    )
    if len(rows) < 100:
        return None
    truths, guesses = np.log([row[1:] for row in rows]).T
    unexplained = float(np.mean((guesses - truths) ** 2) / truths.var())
    assert unexplained <= 0.4, unexplained
    return unexplained


@register_check("from_page int64, place int32, to_page int64")
def link_suggestions(rows, folder):
    links = read_simple_links(folder)
    suggested = defaultdict(dict)
    targets = dict(brute_force.get_targets_by_page(links))
    pages = set(brute_force.get_pages(links))

    def is_allowed(source, target):
        is_other_page = target in pages and target != source
        return source in targets and is_other_page and target not in targets[source]

    for source, place, target in rows:
        assert is_allowed(source, target) and target not in suggested[source]
        suggested[source][target] = place
    for source, existing in targets.items():
        wanted = min(5, len(pages) - 1 - len(existing))
        assert sorted(suggested[source].values()) == list(range(1, wanted + 1))

    additions = "SELECT from_page, to_page FROM link_changes WHERE lower(op) = 'add'"
    new = {
        pair
        for pair in fetch_sql_rows(additions, folder)
        if is_allowed(*pair) and pair[0] % 5 == 0
    }
    if len(new) < 500:
        return None
    in_links = Counter(target for _, target in links)
    popular = sorted(pages, key=lambda page: (-in_links[page], page))
    baseline = sum(
        (source, target) in new
        for source in {source for source, _ in new}
        for target in islice((page for page in popular if is_allowed(source, page)), 5)
    )
    hits = sum(target in suggested[source] for source, target in new)
    assert hits > baseline, (hits, baseline)
    return hits, baseline


@register_check("page_id int64, embedding list")
def page_embeddings(rows, folder):
    links = read_simple_links(folder)
    assert_one_row_per_page(rows, links)
    vectors = np.array([vector for _, vector in rows]).reshape(len(rows), 16)
    np.testing.assert_allclose(np.linalg.norm(vectors, axis=1), 1, atol=1e-9)
    if len(rows) < 1_000:
        return None
    index = {page: number for number, (page, _) in enumerate(rows)}
    linked = np.array([(index[source], index[target]) for source, target in links])
    chosen = np.random.default_rng(0).integers(len(rows), size=(50_000, 2))
    closeness = [
        (vectors[pairs[:, 0]] * vectors[pairs[:, 1]]).sum(axis=1)
        for pairs in (linked, chosen[chosen[:, 0] != chosen[:, 1]])
    ]
    auc = brute_force.roc_auc(*closeness)
    assert auc >= 0.7, auc
    return auc
