"""Distributed k-core decomposition of the link graph.

Each page's level (its core number estimate) starts at its degree and is repeatedly lowered to the
largest k such that k of its neighbours have a level of at least k (Montresor, De Pellegrini and
Miorandi, 2013). Each step sends every block the levels of its pages' neighbours, at less than a
byte each. For hubs, blocks build partial histograms of neighbour levels and merge them in the next
step.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.blocks import ALL_BLOCKS, Block
from linkloom.operators.components import find_weak_components
from linkloom.operators.links import (
    ENDPOINT_COLUMNS,
    with_reversed_links,
    join_endpoint_attributes,
    is_self_link,
    explode_endpoints,
    to_undirected_links,
)
from linkloom.operators.matrix import LinkMatrix
from linkloom.operators.traversal import STEPS_PER_STRIDE
from linkloom.plans.lineage import delete_checkpoints, materialize_to_parquet
from linkloom.plans.skew import lookup

# Pages with exactly two neighbours form chains.
CHAIN_DEGREE = 2


def compute_core_numbers(links: DataFrame) -> DataFrame:
    """Compute `neighbours` and `core_number` per page, ignoring direction, duplicates and self-links.

    The core number is the largest k such that the page belongs to a subgraph in which every page
    has at least k neighbours.
    """
    edges = materialize_to_parquet(to_undirected_links(links))
    degrees = materialize_to_parquet(
        explode_endpoints(edges)
        .groupBy("page_id")
        .agg(F.count("*").alias("neighbours"))
    )
    # Pages in a chain share a core number, so contract it to one node to avoid a step per link.
    chain_edges = join_endpoint_attributes(
        edges, degrees.where(F.col("neighbours") == CHAIN_DEGREE)
    ).select(ENDPOINT_COLUMNS)
    chains = materialize_to_parquet(
        find_weak_components(materialize_to_parquet(chain_edges)).selectExpr(
            "page_id", "component_id AS chain"
        )
    )
    contracted = join_endpoint_attributes(edges, chains, "left").select(
        F.coalesce("from_chain", "from_page").alias("from_page"),
        F.coalesce("to_chain", "to_page").alias("to_page"),
    )
    levels = _compute_final_levels(
        LinkMatrix.build(
            with_reversed_links(
                materialize_to_parquet(contracted.where(~is_self_link()))
            )
        )
    )
    # An isolated cycle contracts to a node with no edges, so its level is null.
    core_number = F.coalesce("level", F.lit(CHAIN_DEGREE)).alias("core_number")
    return (
        degrees.join(chains, "page_id", "left")
        .withColumn("node", F.coalesce("chain", "page_id"))
        .transform(lookup, levels.toDF("node", "level"), "node", "left")
        .select("page_id", "neighbours", core_number)
    )


def _compute_final_levels(matrix: LinkMatrix) -> DataFrame:
    """Iterate to convergence and return each `page_id` with its final `level`."""
    state, num_updates = matrix.run([], _init_levels)
    while num_updates:
        previous_state = state
        state, num_updates = matrix.run(
            [previous_state], *[_lower_levels] * STEPS_PER_STRIDE
        )
        delete_checkpoints(previous_state)
    levels = materialize_to_parquet(
        matrix.rows([state], _emit_levels, page_id="long", level="long")
    )
    delete_checkpoints(state, matrix.blocks)
    return levels


def _init_levels(block: Block) -> None:
    _send_levels(block, block.out_totals()[0].astype(np.int64), len(block.pages))


def _lower_levels(block: Block) -> None:
    previous_levels, previous_num_updates = block.kept("level")
    # Each page has one histogram bin per level up to its own. Higher levels go in its last bin.
    ends = (previous_levels + 1).cumsum()
    starts = ends - previous_levels - 1
    histogram = np.zeros(len(previous_levels) + previous_levels.sum(), np.int64)
    for tile in block.tiles():
        neighbour_levels = np.repeat(
            block.kept("around", tile.address)[0], tile.lengths
        )
        bins = starts[tile.sources] + np.minimum(
            neighbour_levels.astype(np.int64), previous_levels[tile.sources]
        )
        np.add.at(histogram, bins, tile.weights[0].astype(np.int64))
    if block.layout.hubs:
        _exchange_hub_counts(block, histogram, starts, previous_levels)
    # Binary search for each page's largest k with at least k neighbours at level k or above.
    cumulative = histogram.cumsum(out=histogram)
    levels = np.zeros_like(previous_levels)
    high = previous_levels.copy()
    rows = np.flatnonzero(high)
    while len(rows):
        mid = (levels[rows] + high[rows] + 1) // 2
        is_feasible = (
            cumulative[ends[rows] - 1] - cumulative[starts[rows] + mid - 1] >= mid
        )
        levels[rows[is_feasible]], high[rows[~is_feasible]] = (
            mid[is_feasible],
            mid[~is_feasible] - 1,
        )
        rows = rows[levels[rows] < high[rows]]
    _send_levels(block, levels, np.count_nonzero(levels < previous_levels))
    # Updates take two steps to reach a hub, so convergence needs two steps without changes.
    block.report(previous_num_updates.sum())


def _exchange_hub_counts(
    block: Block, histogram: np.ndarray, starts: np.ndarray, previous_levels: np.ndarray
) -> None:
    """Send each hub's partial histogram, then replace it with the previous step's merged one."""
    entries = []
    for hub, row in enumerate(block.hub_rows):
        hub_histogram = histogram[starts[row] : starts[row] + previous_levels[row] + 1]
        levels = np.flatnonzero(hub_histogram)
        entries.append(
            np.array([np.full(len(levels), hub), levels, hub_histogram[levels]])
        )
        hub_histogram[:] = 0
        if not block.routes("tally"):
            # Keep the hub's level unchanged until the first partial histograms arrive.
            hub_histogram[-1] = previous_levels[row]
    block.post(ALL_BLOCKS, "tally", np.hstack(entries))
    for _, ((hubs, levels, counts),) in block.mail("tally"):
        rows = block.hub_rows[hubs]
        np.add.at(
            histogram, starts[rows] + np.minimum(levels, previous_levels[rows]), counts
        )


def _send_levels(block: Block, levels: np.ndarray, num_updates: int) -> None:
    block.keep("level", levels, np.array([num_updates]))
    block.show_to_sources(
        "around", levels.astype(np.min_scalar_type(levels.max(initial=0)))
    )
    block.report(num_updates)


def _emit_levels(block: Block) -> None:
    block.emit_pages(block.kept("level")[0])
