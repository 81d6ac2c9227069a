"""Estimate reach and centrality by propagating a sketch of each page's ancestors, hop by hop.

The words of a sketch merge independently, so large graphs process them in multiple passes. Each
pass retains only the number of bits that each page gained at each distance.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.arrays import delta_encode, find_run_starts
from linkloom.functions.sketches import BitSketch
from linkloom.operators.blocks import Block
from linkloom.operators.matrix import LinkMatrix
from linkloom.operators.traversal import STEPS_PER_STRIDE
from linkloom.plans.lineage import delete_checkpoints, materialize_to_parquet

# Number of sketch words that compress to roughly the size of one numeric value.
WORDS_PER_VALUE = 3


def estimate_reach_and_centrality(matrix: LinkMatrix, seed: int) -> DataFrame:
    """Return `approx_reach` and `approx_centrality` for each `page_id`."""
    sketch = BitSketch(matrix.num_pages)
    bits = matrix.deal(
        "bit", matrix.page_ids.withColumn("bit", sketch.bit(F.col("page_id"), seed))
    )
    num_passes = math.ceil(sketch.num_words / (WORDS_PER_VALUE * matrix.room))
    pass_results = []
    for pass_index in range(num_passes):
        words = np.arange(pass_index, sketch.num_words, num_passes)
        (state, num_changed), distance = (
            matrix.run([bits], partial(_init_sketches, words)),
            0,
        )
        stride = max(1, min(STEPS_PER_STRIDE, matrix.room // len(words)))
        while num_changed:
            merges = [
                partial(_merge_sketches, distance + step)
                for step in range(1, stride + 1)
            ]
            prev_state, distance = state, distance + stride
            state, num_changed = matrix.run([prev_state], *merges)
            delete_checkpoints(prev_state)
        pass_results.append(state)
    columns = {
        "page_id": "long",
        "approx_reach": "double",
        "approx_centrality": "double",
    }
    estimates = materialize_to_parquet(
        matrix.rows(pass_results, partial(_emit_estimates, sketch.sizes), **columns)
    )
    delete_checkpoints(bits, *pass_results)
    return estimates


def _init_sketches(words: np.ndarray, block: Block) -> None:
    (bit,) = block.dealt("bit", 1, np.int64)
    sketches = np.where(bit // 64 == words[:, None], np.int64(1) << bit % 64, 0)
    _send_sketches(block, sketches, np.ones(len(bit), bool))


def _merge_sketches(distance: int, block: Block) -> None:
    (sketches,) = block.kept("sketches")
    bits_gained = np.zeros(len(block.pages), np.uint16)
    for route, (deltas, incoming_words) in block.mail("offers"):
        rows = block.target_rows(route)[deltas.cumsum()]
        for word, incoming in zip(sketches, incoming_words):
            current = word[rows]
            bits_gained[rows] += np.bitwise_count((incoming & ~current).view(np.uint64))
            word[rows] = current | incoming
    block.carry_over("gained")
    block.keep(
        "gained",
        delta_encode(np.flatnonzero(bits_gained)),
        bits_gained[bits_gained > 0],
        route=distance,
    )
    _send_sketches(block, sketches, bits_gained > 0)


def _send_sketches(block: Block, sketches: np.ndarray, has_changed: np.ndarray) -> None:
    block.keep("sketches", sketches)
    block.report(has_changed.sum())
    for tile in block.tiles() if has_changed.any() else ():
        if (is_active := has_changed[tile.sources]).any():
            sources, targets = tile.sources[is_active], tile.targets()[is_active]
            starts = find_run_starts(targets)
            merged_words = [
                np.bitwise_or.reduceat(word[sources], starts) for word in sketches
            ]
            block.post(
                tile.address,
                "offers",
                delta_encode(targets[starts]),
                np.array(merged_words),
            )


def _emit_estimates(sizes: np.ndarray, block: Block) -> None:
    bit_counts = np.ones(len(block.pages), np.int64)
    centrality = np.zeros(len(block.pages))
    for distance in block.routes("gained"):
        prev_sizes = sizes[bit_counts]
        for _, (deltas, bits_gained) in block.mail("gained", distance):
            bit_counts[deltas.cumsum()] += bits_gained
        centrality += (sizes[bit_counts] - prev_sizes) / distance
    block.emit_pages(sizes[bit_counts] - 1, centrality)
