"""Naive single-machine reference implementations for checking the distributed results."""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Hashable, Iterable, Mapping

import numpy as np

Links = list[tuple[int, int]]


def get_pages(links: Links) -> list[int]:
    return sorted({page for link in links for page in link})


def get_targets_by_page(links: Iterable[tuple[int, int]]) -> dict[int, set[int]]:
    targets = defaultdict(set)
    for source, target in links:
        targets[source].add(target)
    return targets


def get_sources_by_page(links: Links) -> dict[int, set[int]]:
    return get_targets_by_page((target, source) for source, target in links)


def ranks(
    links: Links, iterations: int = 10, damping: float = 0.85
) -> dict[int, float]:
    pages = get_pages(links)
    index = {page: i for i, page in enumerate(pages)}
    sources, targets = (
        np.array([index[link[end]] for link in links], int) for end in (0, 1)
    )
    weights = 1 / np.bincount(sources)[sources]
    scores = np.ones(len(pages))
    for _ in range(iterations):
        scores = (
            1
            - damping
            + damping * np.bincount(targets, scores[sources] * weights, len(pages))
        )
    return dict(zip(pages, scores.tolist()))


def search(
    origin: int, adjacency: Mapping[int, set[int]]
) -> tuple[dict[int, int], Counter]:
    """Run BFS and return each reachable page's distance (nearest first) and shortest-path count."""
    distances = {origin: 0}
    path_counts = Counter({origin: 1})
    queue = deque([origin])
    while queue:
        page = queue.popleft()
        for target in adjacency.get(page, ()):
            if target not in distances:
                distances[target] = distances[page] + 1
                queue.append(target)
            if distances[target] == distances[page] + 1:
                path_counts[target] += path_counts[page]
    return distances, path_counts


def strongly_connected_components(links: Links) -> dict[int, int]:
    """Map each page to the smallest page ID in its component, using Kosaraju's algorithm."""
    targets = get_targets_by_page(links)
    sources = get_sources_by_page(links)
    postorder, visited = [], set()
    stack = [(page, False) for page in get_pages(links)]
    while stack:
        page, is_done = stack.pop()
        if is_done:
            postorder.append(page)
        elif page not in visited:
            visited.add(page)
            stack += [(page, True), *[(target, False) for target in targets[page]]]
    components: dict[int, int] = {}
    for root in reversed(postorder):
        members, pending = set(), [root]
        while pending:
            page = pending.pop()
            if page not in components and page not in members:
                members.add(page)
                pending += sources[page]
        components.update(dict.fromkeys(members, min(members, default=root)))
    return components


def betweenness(links: Links, max_origins: int = 2_000) -> dict[int, float]:
    """Compute betweenness centrality using Brandes' algorithm.

    Exact for up to `max_origins` pages; otherwise extrapolated from that many sampled origins.
    """
    pages, endpoints = np.unique(list(set(links)), return_inverse=True)
    sources, targets = endpoints.reshape(-1, 2).T
    origins = np.random.default_rng(0).permutation(len(pages))[:max_origins]
    totals = np.zeros(len(pages))
    for origin in origins:
        path_counts, dependency = np.zeros((2, len(pages)))
        path_counts[origin], levels = 1, []
        in_frontier = path_counts > 0
        while in_frontier.any():
            out_edges = np.flatnonzero(in_frontier[sources])
            level_edges = out_edges[path_counts[targets[out_edges]] == 0]
            new_counts = np.bincount(
                targets[level_edges], path_counts[sources[level_edges]], len(pages)
            )
            path_counts = path_counts + new_counts
            in_frontier = new_counts > 0
            levels.append((sources[level_edges], targets[level_edges]))
        for src, dst in reversed(levels[1:]):
            dependency += np.bincount(
                src,
                path_counts[src] * (1 + dependency[dst]) / path_counts[dst],
                len(pages),
            )
        totals += dependency
    return dict(zip(pages.tolist(), totals * len(pages) / len(origins)))


def core_numbers(links: Links) -> list[tuple[int, int, int]]:
    """Return (page, degree, core number) for each page, using k-core peeling."""
    adjacency = dict(
        get_targets_by_page(
            edge for a, b in links if a != b for edge in ((a, b), (b, a))
        )
    )
    degrees, cores, k = (
        {page: len(neighbours) for page, neighbours in adjacency.items()},
        {},
        0,
    )
    while adjacency:
        k += 1
        to_remove = [page for page in adjacency if len(adjacency[page]) <= k]
        while to_remove:
            page = to_remove.pop()
            cores[page] = k
            for neighbour in adjacency.pop(page):
                adjacency[neighbour].remove(page)
                to_remove += [neighbour] * (len(adjacency[neighbour]) == k)
    return [(page, degrees[page], cores[page]) for page in sorted(cores)]


def modularity(links: Links, communities: Mapping[int, Hashable]) -> float:
    edges = {(min(link), max(link)) for link in links if link[0] != link[1]}
    degrees = Counter(communities[page] for edge in edges for page in edge)
    num_internal = sum(communities[u] == communities[v] for u, v in edges)
    return num_internal / len(edges) - sum(
        (total / (2 * len(edges))) ** 2 for total in degrees.values()
    )


def expected_inlinks(
    num_pages: int, min_links: int = 5, max_links: int = 20
) -> np.ndarray:
    """Return the expected in-degree of each page in a generated graph."""
    weights = 1 / np.sqrt(np.arange(1, num_pages + 1))
    draws = np.minimum(np.arange(min_links, max_links + 1), num_pages - 1)[:, None]
    expected = np.zeros(num_pages)
    # Approximate sources in chunks, since all but the first few have nearly identical weights.
    for sources in np.array_split(np.arange(num_pages), min(num_pages, 100)):
        draw_probs = np.minimum(1, weights / (weights.sum() - weights[sources].mean()))
        link_probs = (1 - (1 - draw_probs) ** draws).mean(axis=0)
        expected += len(sources) * link_probs
        expected[sources] -= link_probs[sources]
    return expected


def roc_auc(positives: Iterable[float], negatives: Iterable[float]) -> float:
    """Return the probability that a positive scores above a negative, counting ties as half."""
    positives = np.array(list(positives))
    negatives = np.sort(list(negatives))
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return float(doubled_ranks.mean() / (2 * len(negatives)))
