"""Detect rank sinks: groups of pages that accumulate rank because no link leaves the group."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.draws import scramble
from linkloom.operators.blocks import Block
from linkloom.operators.chains import with_shortcuts
from linkloom.operators.graph import Graph, is_self_message, own
from linkloom.operators.links import (
    ENDPOINT_COLUMNS,
    join_endpoint_attributes,
    reverse_links,
)
from linkloom.operators.matrix import LinkMatrix
from linkloom.operators.pagerank import rank_graph
from linkloom.operators.traversal import STEPS_PER_STRIDE, run_until_converged
from linkloom.plans.lineage import delete_checkpoints, materialize_to_parquet

# Leak propagation stops when a stride prunes less than this fraction of the remaining pages. Label
# propagation finds the other leaks, so this affects cost but not results.
MIN_PROGRESS = 0.1


def find_sinks(links: DataFrame) -> DataFrame:
    """Return each sink with its total rank.

    A sink is a strongly connected component with at least one internal link and no outgoing links.
    """
    graph = LinkMatrix.build(links)
    pairs = _prune_leaking_pairs(graph)
    augmented_links = with_shortcuts(pairs.where("NOT leaks").select(ENDPOINT_COLUMNS))
    members = _find_candidate_sinks(
        Graph.build(augmented_links), Graph.build(reverse_links(augmented_links))
    )
    is_source = F.col("end") == 0
    inbound_count = F.sum(F.when(~is_source, F.col("links")))
    boundary_counts = (
        join_endpoint_attributes(pairs, members, "left")
        .where(~F.col("from_label").eqNullSafe(F.col("to_label")))
        .select(
            "links",
            F.posexplode(F.array("from_label", "to_label")).alias("end", "label"),
        )
        .groupBy("label")
        .agg(
            F.count_if(is_source).alias("leaving"),
            inbound_count.alias("entering_links"),
        )
    )
    return (
        members.join(rank_graph(graph), "page_id")
        .groupBy("label")
        .agg(
            F.min("page_id").alias("sink_id"),
            F.count("*").alias("num_pages"),
            F.sum("rank").alias("total_rank"),
        )
        .join(boundary_counts, "label", "left")
        .fillna(0, ["leaving", "entering_links"])
        .where("leaving = 0")
        .select("sink_id", "num_pages", "entering_links", "total_rank")
    )


def _prune_leaking_pairs(matrix: LinkMatrix) -> DataFrame:
    """Drop the linked pairs whose endpoints are both known to leak, i.e. to reach a dead end.

    This needs only one bit per page and excludes most of the web from further search. Each
    remaining pair has its `links` count and a `leaks` flag for its source.
    """
    state, remaining = matrix.run([], _mark_dead_ends)
    is_shrinking = remaining < matrix.num_pages
    while is_shrinking:
        prev_state, prev_remaining = state, remaining
        state, remaining = matrix.run([state], *[_propagate_leaks] * STEPS_PER_STRIDE)
        delete_checkpoints(prev_state)
        is_shrinking = 0 < remaining < prev_remaining * (1 - MIN_PROGRESS)
    columns = dict.fromkeys([*ENDPOINT_COLUMNS, "links"], "long")
    target_flags, _ = matrix.run([state], _send_leak_flags)
    pairs = materialize_to_parquet(
        matrix.rows([state, target_flags], _emit_pairs, **columns, leaks="boolean")
    )
    delete_checkpoints(state, target_flags)
    return pairs


def _mark_leaking_pages(block: Block, leaks: np.ndarray) -> None:
    block.keep_totals("leaks", leaks[None])
    block.show_to_sources("leaking", leaks)
    block.report((block.is_home & ~leaks).sum())


def _mark_dead_ends(block: Block) -> None:
    _mark_leaking_pages(block, block.out_totals()[0] == 0)


def _propagate_leaks(block: Block) -> None:
    (leaks,) = block.totals("leaks")
    for tile in block.tiles():
        (target_leaks,) = block.kept("leaking", tile.address)
        leaks[tile.sources[np.repeat(target_leaks, tile.lengths)]] = True
    _mark_leaking_pages(block, leaks)


def _send_leak_flags(block: Block) -> None:
    block.show_to_sources("ends", block.pages, block.totals("leaks")[0])


def _emit_pairs(block: Block) -> None:
    (leaks,) = block.totals("leaks")
    for tile in block.tiles():
        (target_pages, target_leaks), targets = (
            block.kept("ends", tile.address),
            tile.targets(),
        )
        mask = ~(leaks[tile.sources] & target_leaks[targets])
        rows = tile.sources[mask]
        link_counts = tile.weights[0, mask].astype(np.int64)
        block.emit(
            block.pages[rows], target_pages[targets[mask]], link_counts, leaks[rows]
        )


def _find_candidate_sinks(graph: Graph, reversed_graph: Graph) -> DataFrame:
    """Return `page_id` and `label` for complete strongly connected components, including all sinks.

    Each page starts with a random label and adopts the minimum among its descendants. In a sink,
    that label belongs to one of the sink's own pages. It is therefore enough to find, for each root
    (a page that kept its label), the descendants that adopted its label. Pages that reach a dead
    end, which is most of the web, are pruned early.
    """
    return _find_pages_reached_by_root(graph, _propagate_min_labels(reversed_graph))


def _initial_label() -> Column:
    return scramble(0, "page_id")


def _propagate_min_labels(reversed_graph: Graph) -> DataFrame:
    """Return each non-leaking page with the minimum `label` among itself and its descendants."""
    label, leaks = F.col("label"), F.col("leaks")
    initial_state = reversed_graph.pages.select(
        "page_id",
        _initial_label().alias("label"),
        (F.col("in_links") == 0).alias("leaks"),
        F.lit(True).alias("active"),
    )
    has_changed = F.when(F.max(leaks), ~own("leaks")).otherwise(
        F.min(label) < own("label")
    )
    aggs = [
        F.min(label).alias("label"),
        F.max(leaks).alias("leaks"),
        has_changed.alias("active"),
    ]
    state = run_until_converged(
        reversed_graph,
        initial_state,
        lambda messages: reversed_graph.receive(messages, aggs),
        final=leaks,
    )
    return state.where(~leaks).select("page_id", "label")


def _find_pages_reached_by_root(graph: Graph, labels: DataFrame) -> DataFrame:
    """Return the pages that are reachable from the root whose label they adopted."""
    label = F.col("label")
    is_root = label == _initial_label()
    # Labels never decrease along a link, so only the largest incoming label can match.
    has_matching_label = F.max(F.when(~is_self_message(), label)).eqNullSafe(
        own("label")
    )
    aggs = [
        own("label").alias("label"),
        (has_matching_label | own("inside")).alias("inside"),
        (has_matching_label & ~own("inside")).alias("active"),
    ]
    initial_state = labels.withColumns({"inside": is_root, "active": is_root})
    state = run_until_converged(
        graph, initial_state, lambda messages: graph.receive(messages, aggs)
    )
    return state.where("inside").select("page_id", "label")
