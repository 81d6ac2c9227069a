"""PageRank convergence utilities: rank mass tracking, per-iteration deltas and early stopping."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.errors import SettingsError
from linkloom.operators.blocks import Block
from linkloom.operators.graph import Graph
from linkloom.operators.matrix import LinkMatrix
from linkloom.operators.pagerank import (
    DAMPING,
    ITERATIONS,
    Surfer,
    to_link_matrix,
    validate_parameters,
    send_ranks,
    run_iterations,
)
from linkloom.plans.lineage import delete_checkpoints, materialize, measure


class RankMass(NamedTuple):
    """Total rank after an iteration. It equals `num_pages` if no rank has leaked."""

    iteration: int
    total_rank: float
    num_pages: int


class RankDelta(NamedTuple):
    """Mean and maximum absolute rank change in one iteration."""

    mean: float
    largest: float


def rank_with_mass_trace(
    graph: Graph,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    interval: int = 2,
) -> tuple[DataFrame, list[RankMass]]:
    """Run PageRank, recording the total rank every `interval` iterations and after the last."""
    validate_parameters(iterations, damping)
    surfers = [Surfer(damping=damping)]
    mass_trace = []
    with graph.stepping():
        ranks = run_iterations(graph, surfers, 0)
        for completed in range(0, iterations if graph.num_pages else 0, interval):
            steps = min(interval, iterations - completed)
            ranks, metrics = measure(
                run_iterations(graph, surfers, steps, ranks), total=F.sum("rank")
            )
            mass_trace.append(
                RankMass(completed + steps, metrics["total"], graph.num_pages)
            )
    return ranks.select("page_id", "rank"), mass_trace


def compute_rank_deltas(
    graph: Graph, iterations: int = ITERATIONS, damping: float = DAMPING
) -> list[RankDelta]:
    """Return the rank delta of each iteration, to check whether the run has converged."""
    validate_parameters(iterations, damping)
    surfers, deltas = [Surfer(damping=damping)], []
    with graph.stepping():
        ranks = run_iterations(graph, surfers, 0)
        for _ in range(iterations if graph.num_pages else 0):
            ranks, delta = _step_with_delta(graph, surfers, ranks)
            deltas.append(delta)
    return deltas


def rank_until_settled(
    graph: LinkMatrix | Graph,
    tolerance: float = 1e-4,
    max_iterations: int = 100,
    damping: float = DAMPING,
) -> tuple[DataFrame, int]:
    """Run PageRank until the mean absolute rank change falls below `tolerance`.

    Returns the ranks and the iteration count, which is capped at `max_iterations`.

    Each delta is computed from consecutive inflows, so it needs no extra shuffle.
    """
    validate_parameters(max_iterations, damping)
    if not tolerance > 0:
        raise SettingsError(f"tolerance must be above 0, not {tolerance!r}")
    matrix = to_link_matrix(graph)
    inflows: list[DataFrame] = []
    completed = 0
    while completed < max_iterations and matrix.num_pages:
        next_inflow, total_delta = matrix.run(
            inflows, partial(_measure_and_send, damping, completed)
        )
        if completed and total_delta / matrix.num_pages < tolerance:
            delete_checkpoints(next_inflow)
            break
        delete_checkpoints(*inflows[:-1])
        inflows = [*inflows[-1:], next_inflow]
        completed = completed + 1
    emit = partial(_emit_ranks, damping, completed)
    ranks = materialize(matrix.rows(inflows[-1:], emit, page_id="long", rank="double"))
    delete_checkpoints(*inflows)
    return ranks, completed


def _ranks_after(damping: float, step: int, block: Block) -> np.ndarray:
    if not step:
        return np.ones((1, len(block.pages)))
    return (1.0 - damping) + damping * block.sums(f"inflow {step}")


def _measure_and_send(damping: float, step: int, block: Block) -> None:
    ranks = _ranks_after(damping, step, block)
    if step:
        block.report(
            np.abs(ranks - _ranks_after(damping, step - 1, block))[
                0, block.is_home
            ].sum()
        )
    send_ranks(block, f"inflow {step + 1}", ranks)


def _emit_ranks(damping: float, step: int, block: Block) -> None:
    block.emit_pages(*_ranks_after(damping, step, block))


def _step_with_delta(
    graph: Graph, surfers: Sequence[Surfer], ranks: DataFrame
) -> tuple[DataFrame, RankDelta]:
    """Run one iteration and return the updated ranks and their delta."""
    previous_ranks = ranks.select("page_id", F.col("rank").alias("before"))
    next_ranks = run_iterations(graph, surfers, 1, ranks).select("page_id", "rank")
    paired_ranks = (
        next_ranks.unionByName(previous_ranks, allowMissingColumns=True)
        .groupBy("page_id")
        .agg(F.max("rank").alias("rank"), F.max("before").alias("before"))
    )
    abs_delta = F.abs(F.col("rank") - F.col("before"))
    updated_ranks, metrics = measure(
        paired_ranks, mean=F.avg(abs_delta), largest=F.max(abs_delta)
    )
    return updated_ranks, RankDelta(**metrics)
