"""HITS hub and authority scores (Kleinberg, 1999), a complement to PageRank."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from linkloom.errors import SettingsError
from linkloom.operators.blocks import AGAINST, ALONG, Block
from linkloom.operators.matrix import LinkMatrix
from linkloom.operators.pagerank import ITERATIONS
from linkloom.plans.lineage import delete_checkpoints, materialize


def hub_and_authority_scores(
    links: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """Compute the HITS `hub` and `authority` scores per page, each normalised to sum to 1.

    Good hubs link to good authorities, and good authorities are linked from good hubs. Scaling
    commutes with propagation, so each step divides by the previous step's total, which keeps the
    scores in range at no extra cost.
    """
    if iterations < 1:
        raise SettingsError(f"iterations must be at least 1, not {iterations!r}")
    matrix = LinkMatrix.build(links, simple=True, two_way=True)
    states = [matrix.run([], _init_scores)[0]]
    totals = [1.0]
    for direction in [ALONG, AGAINST] * iterations:
        delete_checkpoints(*states[:-2])
        state, total = matrix.run(
            states[-1:], partial(_propagate_scores, direction, totals[-1])
        )
        states = [*states[-2:], state]
        totals = [totals[-1], total or 1.0]
    schema = {"page_id": "long", "hub": "double", "authority": "double"}
    scores = materialize(
        matrix.rows(states[:2], partial(_emit_scores, *totals), **schema)
    )
    delete_checkpoints(*states, matrix.blocks)
    return scores


def _init_scores(block: Block) -> None:
    block.send_sums(ALONG, np.ones((1, len(block.pages))))


def _propagate_scores(way: str, last_total: float, block: Block) -> None:
    """Sum the scores received in direction `way`, then rescale and send them in reverse."""
    scores = block.sums(way, way=way)
    reverse_direction = AGAINST if way == ALONG else ALONG
    block.report(scores[0, block.is_home].sum())
    block.send_sums(reverse_direction, scores / last_total, way=reverse_direction)


def _emit_scores(all_authority: float, all_hub: float, block: Block) -> None:
    (authority,), (hub,) = block.sums(ALONG), block.sums(AGAINST, way=AGAINST)
    block.emit_pages(hub / all_hub, authority / all_authority)
