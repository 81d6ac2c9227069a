"""PageRank parameter sweeps for tuning the iteration count and the damping factor."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.errors import SettingsError
from linkloom.functions.scores import quantize_score
from linkloom.operators.blocks import Block
from linkloom.operators.matrix import LinkMatrix
from linkloom.operators.pagerank import ITERATIONS, validate_parameters, send_ranks
from linkloom.plans.lineage import delete_checkpoints, materialize
from linkloom.plans.reshaping import stack_variants
from linkloom.plans.skew import top_per_group

# Power series terms are checkpointed, then added to the ranks in batches of this size.
TERMS_PER_SUM = 3


def rank_with_settings(
    links: DataFrame, settings: Sequence[tuple[int, float]]
) -> DataFrame:
    """Compute ranks for each `(num_iterations, damping)`, sharing the passes of the longest run."""
    if not settings:
        raise SettingsError("no settings to rank with")
    for iterations, damping in settings:
        validate_parameters(iterations, damping)
    runs = {f"rank_{index}": setting for index, setting in enumerate(sorted(settings))}
    variants = [
        {
            "num_iterations": F.lit(steps),
            "damping": F.lit(float(damping)),
            "rank": F.col(name),
        }
        for name, (steps, damping) in runs.items()
    ]
    ranks = stack_variants(
        _compute_power_series_ranks(LinkMatrix.build(links), runs), variants
    )
    return ranks.select("num_iterations", "damping", "page_id", "rank")


def _compute_power_series_ranks(
    matrix: LinkMatrix, runs: dict[str, tuple[int, float]]
) -> DataFrame:
    """Return `page_id` and one named rank column per `(num_iterations, damping)` in `runs`.

    Let x(j) be the ranks after j undamped iterations. The ranks after k iterations with damping d
    are d**k * x(k) plus the sum of (1 - d) * d**j * x(j) for j < k. Only one value therefore has to
    be propagated along the links, regardless of the number of settings.
    """
    max_steps = max(steps for steps, _ in runs.values())
    ranks: dict[str, DataFrame] = {}
    terms: list[DataFrame] = []
    for batch_start in range(0, max_steps + 1, TERMS_PER_SUM):
        numbers = range(batch_start, min(batch_start + TERMS_PER_SUM, max_steps + 1))
        terms, previous_terms = terms[-1:], terms[-1:]
        for number in filter(None, numbers):
            terms.append(matrix.run(terms[-1:], partial(_send_term, number))[0])
        terms = terms[len(previous_terms) :]
        active_runs = {name: run for name, run in runs.items() if run[0] >= batch_start}
        previous_sums = list({ranks[name] for name in active_runs if name in ranks})
        updated_sums, _ = matrix.run(
            [*previous_sums, *terms], partial(_add_terms, active_runs, numbers)
        )
        ranks |= dict.fromkeys(active_runs, updated_sums)
        delete_checkpoints(
            *previous_terms, *terms[:-1], *set(previous_sums) - set(ranks.values())
        )
    # Filter by name, since a run's final checkpoint also holds the partial sums of longer runs.
    final_states = [state.where(F.col("name") == name) for name, state in ranks.items()]
    schema = {"page_id": "long"} | dict.fromkeys(runs, "double")
    pages = materialize(
        matrix.rows(final_states, partial(_emit_runs, list(runs)), **schema)
    )
    delete_checkpoints(*terms, *ranks.values())
    return pages


def _get_term(number: int, block: Block) -> np.ndarray:
    return block.sums(f"term {number}") if number else np.ones((1, len(block.pages)))


def _send_term(number: int, block: Block) -> None:
    send_ranks(block, f"term {number}", _get_term(number - 1, block))


def _add_terms(
    runs: dict[str, tuple[int, float]], numbers: range, block: Block
) -> None:
    terms = {number: _get_term(number, block)[0] for number in numbers}
    for name, (steps, damping) in runs.items():
        ranks = block.kept(name)[0] if numbers[0] else 0.0
        for number in range(numbers[0], min(numbers[-1], steps) + 1):
            coefficient = damping**number * (1.0 if number == steps else 1.0 - damping)
            ranks = ranks + coefficient * terms[number]
        block.keep(name, ranks)


def _emit_runs(names: list[str], block: Block) -> None:
    block.emit_pages(*[block.kept(name)[0] for name in names])


def run_damping_sweep(
    links: DataFrame,
    damping_pcts: Sequence[int] = (50, 70, 85, 95),
    baseline_pct: int = 85,
    iterations: int = ITERATIONS,
    top_n: int = 20,
) -> DataFrame:
    """Compare the ranks and top pages at each damping percentage against the baseline."""
    damping_pcts = sorted({*damping_pcts, baseline_pct})
    runs = {f"rank_{pct}": (iterations, pct / 100) for pct in damping_pcts}
    for run in runs.values():
        validate_parameters(*run)
    ranks = stack_variants(
        _compute_power_series_ranks(LinkMatrix.build(links), runs),
        [
            {"damping_pct": F.lit(pct), "rank": F.col(f"rank_{pct}")}
            for pct in damping_pcts
        ],
    )
    stats = ranks.groupBy("damping_pct").agg(
        F.sum("rank").alias("total_rank"),
        F.max("rank").alias("max_rank"),
        F.avg(F.abs(F.col("rank") - F.col(f"rank_{baseline_pct}"))).alias("mean_shift"),
    )
    scored = ranks.select(
        "damping_pct", "page_id", quantize_score("rank").alias("score")
    )
    top_pages = materialize(
        top_per_group(scored, "damping_pct", [F.desc("score"), "page_id"], top_n)
    )
    baseline_pages = top_pages.where(F.col("damping_pct") == baseline_pct).select(
        "page_id"
    )
    overlap = (
        top_pages.join(baseline_pages, "page_id", "left_semi")
        .groupBy("damping_pct")
        .count()
    )
    return stats.join(overlap, "damping_pct", "left").select(
        *stats.columns,
        F.coalesce("count", F.lit(0)).cast("int").alias(f"top{top_n}_shared"),
    )
