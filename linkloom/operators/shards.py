"""Partition pages into load-balanced shards with few cross-shard links.

Sites are ordered randomly and split into ranges of equal load. In each round, pages then propose
moving to the shard that holds most of their in-links and out-links. A shard accepts proposals by
highest gain per unit of load until it reaches capacity. Rejected pages go to shards with spare
capacity, so each round ends balanced.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.errors import SettingsError
from linkloom.functions.arrays import argmax_by_run, concat_parts, sum_by_key
from linkloom.functions.draws import DEFAULT_SEED, scramble, uniform_array
from linkloom.operators.blocks import Block
from linkloom.operators.end_details import enrich_links
from linkloom.operators.links import (
    with_reversed_links,
    select_complete_links,
    is_self_link,
    get_page_sites,
)
from linkloom.operators.matrix import LinkMatrix
from linkloom.plans.lineage import measure, materialize_to_parquet
from linkloom.plans.ordering import with_running_totals

NUM_SHARDS = 10
# Each round eliminates about a third as many cross-shard links as the previous one.
ROUNDS = 3
# A shard accepts pages until it reaches this percentage of the average shard load.
MAX_LOAD_PERCENT = 110
# Only some pages may move each round; otherwise two neighbours could swap shards indefinitely.
MOVE_FRACTION = 0.9
# Measured in links: the minimum gain for a move, and the jitter that breaks ties between shards.
INERTIA, LUCK = 0.5, 0.1
ASSIGNMENT_COLUMNS = ["page_id", "load", "line_up", "shard_id"]


def build_affinity_matrix(links: DataFrame | LinkMatrix) -> LinkMatrix:
    """Build a link matrix that both `assign_shards` and `with_shard_ids` can reuse.

    Each pair has two weights: `links`, its directed link count, and `ties`, its link count in both
    directions excluding self-links.
    """
    if isinstance(links, LinkMatrix):
        return links
    weights = {
        "links": (~F.col("turned")).cast("int"),
        "ties": (~is_self_link()).cast("int"),
    }
    return LinkMatrix.build(
        with_reversed_links(select_complete_links(links)).withColumns(weights),
        list(weights),
    )


def assign_shards(
    links: DataFrame | LinkMatrix,
    catalog: DataFrame,
    num_shards: int = NUM_SHARDS,
    rounds: int = ROUNDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign a zero-based `shard_id` to each `page_id`.

    A page's load is 1 plus its out-degree. No shard exceeds the average load by more than 10% plus
    the load of one page.
    """
    if num_shards < 1 or rounds < 0:
        raise SettingsError(
            "there must be at least one shard, and no fewer than zero rounds"
        )
    sort_key = scramble(seed, F.isnull("site"), F.coalesce("site", "page_id")).alias(
        "line_up"
    )
    matrix = build_affinity_matrix(links)
    pages, metrics = measure(
        matrix.pages.select("page_id", "out_links")
        .join(get_page_sites(catalog), "page_id", "left")
        .select("page_id", (F.col("out_links") + 1).alias("load"), sort_key),
        load=F.coalesce(F.sum("load"), F.lit(1)),
    )
    target_load = metrics["load"] / num_shards
    assignments = _fill_shards(pages, [target_load] * num_shards)
    sort_keys = matrix.deal("line-ups", pages.select("page_id", "line_up"))
    for round_index in range(rounds):
        proposals = _propose_moves(
            matrix, sort_keys, assignments, num_shards, seed + round_index
        )
        assignments = _apply_moves_within_capacity(proposals, num_shards, target_load)
    return materialize_to_parquet(assignments.select("page_id", "shard_id"))


def with_shard_ids(links: DataFrame | LinkMatrix, shards: DataFrame) -> DataFrame:
    """Return each link with its source's shard as `shard_id` and its target's as `to_shard`."""
    enriched = enrich_links(build_affinity_matrix(links), shards).dropna()
    return enriched.withColumnsRenamed(
        {"from_shard_id": "shard_id", "to_shard_id": "to_shard"}
    )


def count_cut_links_by_page(sharded_links: DataFrame, shards: DataFrame) -> DataFrame:
    """Add each page's count of `out_links` and of `cut_links`, those that end in another shard."""
    counts = sharded_links.groupBy(F.col("from_page").alias("page_id")).agg(
        F.count("*").alias("out_links"),
        F.count_if(F.col("to_shard") != F.col("shard_id")).alias("cut_links"),
    )
    return shards.join(counts, "page_id", "left").fillna(0, ["out_links", "cut_links"])


def _propose_moves(
    matrix: LinkMatrix,
    sort_keys: DataFrame,
    assignments: DataFrame,
    num_shards: int,
    seed: int,
) -> DataFrame:
    """Return each page's proposed shard and its `pull`, the links gained per unit of load."""
    current_shards = matrix.deal("homes", assignments.select("page_id", "shard_id"))
    neighbour_shards, _ = matrix.run([current_shards], _send_shard_assignments)
    hub_affinities, _ = matrix.run([neighbour_shards], _send_hub_affinities)
    columns = dict(
        zip([*ASSIGNMENT_COLUMNS, "pull"], ["long", "long", "long", "int", "double"])
    )
    emit = partial(_emit_move_proposals, num_shards, seed)
    return matrix.rows(
        [sort_keys, current_shards, neighbour_shards, hub_affinities], emit, **columns
    )


def _send_shard_assignments(block: Block) -> None:
    block.show_to_sources("shards", *block.dealt("homes", 1, np.int32))


def _iter_shard_affinities(
    block: Block, page_mask: np.ndarray
) -> Iterator[list[np.ndarray]]:
    """Yield the selected pages' rows, neighbouring shards and block-local affinities to them."""
    (shards,) = block.seen("shards", 1)
    for _, rows, targets, (_, affinities) in block.strips():
        mask = page_mask[rows] & (affinities > 0)
        yield sum_by_key([rows[mask], shards[targets[mask]]], affinities[mask])


def _send_hub_affinities(block: Block) -> None:
    rows, shards, affinities = concat_parts(
        _iter_shard_affinities(block, block.is_hub) if block.layout.hubs else (), 3
    )
    block.post_home(block.pages[rows], "hub ties", shards, affinities)


def _emit_move_proposals(num_shards: int, seed: int, block: Block) -> None:
    (current_shards,), (out_links, total_affinities) = (
        block.dealt("homes", 1, np.int32),
        block.out_totals(),
    )
    loads = out_links.astype(np.int64) + 1
    proposals = current_shards.copy()
    gains = np.full(len(current_shards), -1.0)
    may_move = uniform_array(seed, block.pages) < MOVE_FRACTION
    hubs, shards, affinities = block.arrived("hub ties", 2)
    hub_affinities = sum_by_key([block.pages.searchsorted(hubs), shards], affinities)
    for rows, shards, affinities in chain(
        [hub_affinities], _iter_shard_affinities(block, ~block.is_hub)
    ):
        is_eligible = may_move[rows] | (shards == current_shards[rows])
        rows = rows[is_eligible]
        shards = shards[is_eligible].astype(np.int32)
        affinities = affinities[is_eligible]
        jitter = LUCK * uniform_array(seed, block.pages[rows], shards)
        best = argmax_by_run(
            rows, affinities + jitter + INERTIA * (shards == current_shards[rows])
        )
        rows = rows[best]
        proposals[rows] = shards[best]
        gains[rows] = (affinities[best] - total_affinities[rows] / num_shards) / loads[
            rows
        ]
    block.emit_pages(loads, *block.dealt("line-ups", 1, np.int64), proposals, gains)


def _apply_moves_within_capacity(
    proposals: DataFrame, num_shards: int, target_load: float
) -> DataFrame:
    order_by = [F.desc("pull"), "line_up", "page_id"]
    ranked = materialize_to_parquet(
        with_running_totals(proposals, order_by, ["shard_id"], through=F.col("load"))
    )
    is_accepted = (
        F.col("through") - F.col("load") < target_load * MAX_LOAD_PERCENT / 100
    )
    loads = dict(
        ranked.where(is_accepted).groupBy("shard_id").agg(F.sum("load")).collect()
    )
    capacities = [
        max(0.0, target_load - loads.get(shard, 0)) for shard in range(num_shards)
    ]
    return (
        ranked.where(is_accepted)
        .select(ASSIGNMENT_COLUMNS)
        .union(_fill_shards(ranked.where(~is_accepted), capacities))
    )


def _fill_shards(pages: DataFrame, capacities: list[float]) -> DataFrame:
    """Assign pages to shards site by site, filling each shard to capacity before the next."""
    ordered = with_running_totals(pages, ["line_up", "page_id"], through=F.col("load"))
    boundaries = F.lit(list(accumulate(capacities))[:-1]).cast("array<double>")
    crossed = F.filter(
        boundaries, lambda boundary: boundary <= F.col("through") - F.col("load")
    )
    return ordered.withColumn("shard_id", F.size(crossed)).select(ASSIGNMENT_COLUMNS)
