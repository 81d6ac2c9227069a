"""Detect interlinking patterns typical of link farms: reciprocal links and triangles."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.arrays import concat_parts, argsort_rows, find_runs, sum_by_key
from linkloom.functions.pairs import PairSet
from linkloom.operators.blocks import Block
from linkloom.operators.links import ENDPOINT_COLUMNS, select_complete_links
from linkloom.operators.matrix import LinkMatrix
from linkloom.operators.wedges import WedgePass, count_wedges
from linkloom.plans.lineage import delete_checkpoints


def find_reciprocal_pairs(links: DataFrame) -> DataFrame:
    """Return pairs of distinct pages that link to each other, with the count in each direction."""
    source = F.col("from_page")
    target = F.col("to_page")
    return (
        select_complete_links(links)
        .groupBy(
            F.least(*ENDPOINT_COLUMNS).alias("page_a"),
            F.greatest(*ENDPOINT_COLUMNS).alias("page_b"),
        )
        .agg(
            F.count_if(source < target).alias("links_ab"),
            F.count_if(source > target).alias("links_ba"),
        )
        .where((F.col("links_ab") > 0) & (F.col("links_ba") > 0))
    )


def count_page_triangles(links: DataFrame) -> DataFrame:
    """Compute each page's `neighbours` and `triangles` counts and local `clustering` coefficient.

    Every edge is oriented towards its higher-degree endpoint. With m edges, out-degree is then at
    most sqrt(2m), and close to zero for the largest hubs. Each triangle is found once, in the block
    of its middle vertex, as a closed wedge from the lowest vertex's adjacency list.
    """
    edges = (
        select_complete_links(links)
        .select(F.least(*ENDPOINT_COLUMNS), F.greatest(*ENDPOINT_COLUMNS))
        .toDF(*ENDPOINT_COLUMNS)
    )
    matrix = LinkMatrix.build(edges, simple=True, load=2)
    oriented_edges, _ = matrix.run([], _send_degrees, _orient_edges)
    partial_counts = [
        matrix.run(
            [],
            partial(_send_adjacency_lists, wedge_pass),
            partial(_close_triangles, wedge_pass),
            fixed=[oriented_edges],
        )[0]
        for wedge_pass in WedgePass.enough_for(
            matrix, matrix.run([oriented_edges], _report_wedge_count)[1]
        )
    ]
    delete_checkpoints(oriented_edges)
    pages = matrix.rows(
        partial_counts,
        _emit_counts,
        page_id="long",
        neighbours="long",
        triangles="long",
    )
    max_triangles = F.col("neighbours") * (F.col("neighbours") - 1.0) / 2
    clustering = F.coalesce(F.try_divide("triangles", max_triangles), F.lit(0.0))
    return pages.withColumn("clustering", clustering)


def _compute_degrees(block: Block) -> np.ndarray:
    return (block.out_totals() + block.sums("in"))[0].astype(np.int64)


def _send_degrees(block: Block) -> None:
    block.show_to_sources("neighbours", block.pages, _compute_degrees(block))


def _orient_edges(block: Block) -> None:
    """Send each edge to its lower-degree endpoint, with the other endpoint's id and degree."""
    source_degrees, (target_pages, target_degrees) = _compute_degrees(
        block
    ), block.seen("neighbours", 2)
    for _, sources, targets, _ in block.strips():
        endpoints = (block.pages[sources], target_pages[targets])
        is_forward = source_degrees[sources] <= target_degrees[targets]
        upper_degrees = np.maximum(source_degrees[sources], target_degrees[targets])
        block.post_home(
            np.where(is_forward, *endpoints),
            "edges",
            np.where(~is_forward, *endpoints),
            upper_degrees,
        )


def _report_wedge_count(block: Block) -> None:
    block.report(count_wedges(find_runs(np.sort(block.arrived("edges", 2)[0]))[1]))


def _send_adjacency_lists(turn: WedgePass, block: Block) -> None:
    lower, upper, upper_degrees = block.arrived("edges", 2)
    order = argsort_rows(lower, upper_degrees, np.unique(upper, return_inverse=True)[1])
    turn.send(block, lower[order], upper[order])


def _close_triangles(turn: WedgePass, block: Block) -> None:
    """Find closed wedges and count each triangle for all three of its vertices."""
    edges = PairSet(*block.arrived("edges", 2)[:2])
    sources, lengths, neighbours = turn.lists(block)
    neighbour_triangles = np.zeros_like(neighbours)
    for first, second in turn.wedges(block, lengths, neighbours):
        is_closed = edges.holds(neighbours[first], neighbours[second])
        np.add.at(
            neighbour_triangles,
            np.concatenate([first[is_closed], second[is_closed]]),
            1,
        )
    source_triangles = (
        np.add.reduceat(neighbour_triangles, lengths.cumsum() - lengths) // 2
    )
    vertex_triangles = [(sources, source_triangles), (neighbours, neighbour_triangles)]
    pages, counts = concat_parts(
        (
            [ids[triangles > 0], triangles[triangles > 0]]
            for ids, triangles in vertex_triangles
        ),
        2,
    )
    pages, counts = sum_by_key([pages], counts)
    block.post_home(pages, "corners", counts)


def _emit_counts(block: Block) -> None:
    triangles = np.zeros_like(block.pages)
    for _, (page_id_deltas, counts) in block.mail("corners"):
        triangles[block.pages.searchsorted(page_id_deltas.cumsum())] += counts
    block.emit_pages(_compute_degrees(block), triangles)
