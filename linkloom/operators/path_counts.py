"""Shortest-path counting over a batch of breadth-first searches (based on Brandes, 2001).

A *visit* is a (page, search) pair, indexed as `row * width + search` within its block. The backward
pass sends values only to the tiles through which a visit was first reached. Each BFS level is
checkpointed separately and deleted as soon as the backward pass has processed it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from linkloom.functions.arrays import delta_encode
from linkloom.operators.blocks import AGAINST, ALONG, ALL_BLOCKS, Block, Tile
from linkloom.operators.matrix import LinkMatrix
from linkloom.plans.lineage import delete_checkpoints, materialize_to_parquet

DIRECTION_SIGNS = {ALONG: 1, AGAINST: -1}
# Number of length buckets for a page's downstream paths: one hop, two hops, and three or more.
ONWARD = 3


def compute_path_credits(
    matrix: LinkMatrix, origins: DataFrame, width: int
) -> DataFrame:
    """Sum the path credits (`total`) and their `squares` per page and direction (`way`).

    `origins` has a `page_id` and one column per direction in `DIRECTION_SIGNS`, holding the number
    (1 to `width`) of the search that starts at that page, or 0 if none does.
    """
    origin_blocks = matrix.deal("origins", origins)
    level, frontier_size = matrix.run([origin_blocks], partial(_init_searches, width))
    levels = []
    while frontier_size:
        levels.append(level)
        level, frontier_size = matrix.run(
            [level],
            partial(_send_path_counts, width),
            partial(_receive_path_counts, width),
        )
    delete_checkpoints(origin_blocks, level)
    state = []
    for distance in range(len(levels) - 1, 0, -1):
        inputs = [*state, levels[distance]]
        if matrix.layout.hubs:
            inputs.append(matrix.run(inputs, partial(_send_hub_partial_sums, width))[0])
        state = [matrix.run(inputs, partial(_accumulate_credits, width, distance))[0]]
        delete_checkpoints(*inputs)
    schema = {"page_id": "long", "way": "int", "total": "double", "squares": "double"}
    credits = materialize_to_parquet(matrix.rows(state, _emit_credits, **schema))
    delete_checkpoints(*state, *levels)
    return credits


def _init_searches(width: int, block: Block) -> None:
    for direction, search_ids in zip(
        DIRECTION_SIGNS, block.dealt("origins", len(DIRECTION_SIGNS), np.int64)
    ):
        rows = np.flatnonzero(search_ids)
        seen = np.zeros(len(block.pages) * width, bool)
        _store_frontier(
            block,
            direction,
            seen,
            rows * width + search_ids[rows] - 1,
            np.ones(len(rows)),
        )


def _store_frontier(
    block: Block,
    direction: str,
    seen: np.ndarray,
    visits: np.ndarray,
    path_counts: np.ndarray,
) -> None:
    seen[visits] = True
    block.keep(f"seen {direction}", np.packbits(seen))
    block.keep(f"visits {direction}", delta_encode(visits), path_counts)
    block.report(len(visits))


def _iter_frontier_links(
    block: Block, direction: str, width: int, visits: np.ndarray
) -> Iterator[tuple[Tile, np.ndarray, np.ndarray]]:
    """Yield the frontier's links as (tile, source indices in `visits`, tile-local target visits)."""
    counts = np.bincount(visits // width, minlength=len(block.pages))
    end_offsets = counts.cumsum()
    for tile in block.tiles(direction) if len(visits) else ():
        if (repeats := counts[tile.sources]).any():
            indices = np.repeat(
                end_offsets[tile.sources] - repeats.cumsum(), repeats
            ) + np.arange(repeats.sum())
            yield tile, indices, np.repeat(tile.targets() * width, repeats) + visits[
                indices
            ] % width


def _send_path_counts(width: int, block: Block) -> None:
    for direction in DIRECTION_SIGNS:
        block.carry_over(f"seen {direction}")
        deltas, path_counts = block.kept(f"visits {direction}")
        for tile, indices, tile_visits in _iter_frontier_links(
            block, direction, width, deltas.cumsum()
        ):
            sums = np.bincount(tile_visits, path_counts[indices])
            reached = np.flatnonzero(sums > 0)
            block.post(
                tile.address, f"paths {direction}", delta_encode(reached), sums[reached]
            )


def _to_local_visits(
    block: Block, direction: str, width: int, route: int, tile_visits: np.ndarray
) -> np.ndarray:
    return (
        block.target_rows(route, direction)[tile_visits // width] * width
        + tile_visits % width
    )


def _receive_path_counts(width: int, block: Block) -> None:
    for direction in DIRECTION_SIGNS:
        path_counts = np.zeros(len(block.pages) * width)
        seen = np.unpackbits(
            *block.kept(f"seen {direction}"), count=len(path_counts)
        ).view(bool)
        for route, (deltas, sums) in block.mail(f"paths {direction}"):
            tile_visits = deltas.cumsum()
            visits = _to_local_visits(block, direction, width, route, tile_visits)
            if (is_new := ~seen[visits]).any():
                path_counts[visits[is_new]] += sums[is_new]
                block.keep(
                    f"first {direction}", delta_encode(tile_visits[is_new]), route=route
                )
        visits = np.flatnonzero(path_counts > 0)
        _store_frontier(block, direction, seen, visits, path_counts[visits])


def _sum_downstream_credits(
    block: Block, direction: str, width: int, visits: np.ndarray
) -> np.ndarray:
    """Sum 1 / (endpoint's path count) over each visit's downstream paths, per length bucket."""
    sums = np.zeros((ONWARD, len(visits)))
    for tile, indices, tile_visits in _iter_frontier_links(
        block, direction, width, visits
    ):
        for _, (deltas, values) in block.mail(f"onward {direction}", tile.address):
            value_indices = np.full(len(tile.lengths) * width, -1, np.int32)
            value_indices[deltas.cumsum()] = np.arange(len(deltas))
            value_indices = value_indices[tile_visits]
            on_path = np.flatnonzero(value_indices >= 0)
            for bucket_sums, bucket_values in zip(sums, values):
                np.add.at(
                    bucket_sums, indices[on_path], bucket_values[value_indices[on_path]]
                )
    return sums


def _send_hub_partial_sums(width: int, block: Block) -> None:
    """Send this block's partial hub sums to all blocks, since a hub's links are split across them."""
    for direction in DIRECTION_SIGNS:
        visits = block.kept(f"visits {direction}")[0].cumsum()
        hub_visits = visits[np.isin(visits // width, block.hub_rows)]
        block.post(
            ALL_BLOCKS,
            f"hubs {direction}",
            _sum_downstream_credits(block, direction, width, hub_visits),
        )


def _accumulate_credits(width: int, distance: int, block: Block) -> None:
    for direction in DIRECTION_SIGNS:
        deltas, path_counts = block.kept(f"visits {direction}")
        visits = deltas.cumsum()
        downstream = _sum_downstream_credits(block, direction, width, visits)
        if partial_sums := [part for _, (part,) in block.mail(f"hubs {direction}")]:
            downstream[:, np.isin(visits // width, block.hub_rows)] = sum(partial_sums)
        # If a path's endpoints are about equally far away, each one's search gets half the credit.
        *nearer, equidistant = downstream[:distance]
        credit = path_counts * (sum(nearer) + equidistant / 2)
        sums = [
            np.bincount(visits // width, credit**power, len(block.pages))
            for power in (1, 2)
        ]
        previous_sums = sum(part for _, (part,) in block.mail(f"credits {direction}"))
        block.keep(f"credits {direction}", np.array(sums, float) + previous_sums)
        for route, (deltas,) in block.mail(f"first {direction}"):
            indices = visits.searchsorted(
                _to_local_visits(block, direction, width, route, deltas.cumsum())
            )
            one_hop, two_hops, more_hops = downstream[:, indices]
            extended_sums = np.array(
                [1 / path_counts[indices], one_hop, two_hops + more_hops]
            )
            block.reply(route, f"onward {direction}", deltas, extended_sums)


def _emit_credits(block: Block) -> None:
    for direction, sign in DIRECTION_SIGNS.items():
        for _, (sums,) in block.mail(f"credits {direction}"):
            rows = np.flatnonzero(block.is_home & (sums[0] > 0))
            block.emit(
                block.pages[rows], np.full(len(rows), sign, np.int32), *sums[:, rows]
            )
