"""Checkpointed PageRank that resumes from the last completed iteration after a restart."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.errors import SettingsError
from linkloom.jobs.ranking import read_links
from linkloom.operators.graph import Graph
from linkloom.operators.links import ENDPOINT_COLUMNS, select_complete_links
from linkloom.operators.pagerank import (
    DAMPING,
    ITERATIONS,
    Surfer,
    validate_parameters,
    run_iterations,
)
from linkloom.sources.schemas import RANKS_SCHEMA
from linkloom.sources.tables import Table, validate_tables, publish
from linkloom.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """The iterations executed by a run. `stored_rows` is None if it stopped before publishing."""

    resumed_after: int
    finished_step: int
    stored_rows: int | None


def rank_resumably(
    source: Table,
    state: VersionedTable,
    destination: Table,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    stop_after: int | None = None,
) -> RunReport:
    """Run PageRank, committing the ranks from iteration n as version n of `state`.

    A partially written iteration has no commit and is recomputed. State created with different
    parameters or links is rejected. The destination is written only after the final iteration.
    `stop_after` ends the run early, for example to fit a maintenance window.
    """
    validate_parameters(iterations, damping)
    validate_tables(source=source, state=state, destination=destination)
    links = read_links(source)
    run_metadata = {
        "iterations": iterations,
        "damping": damping,
        "links": _compute_fingerprint(links),
    }
    committed_step = max(state.versions(), default=0)
    if committed_step and state.note(committed_step) != run_metadata:
        raise SettingsError(
            f"{state.location} belongs to the run {state.note(committed_step)}, not {run_metadata}"
        )
    log.info("%d of %d steps are finished already", committed_step, iterations)

    end_step = (
        iterations
        if stop_after is None
        else max(committed_step, min(stop_after, iterations))
    )
    ranks = state.read(RANKS_SCHEMA, committed_step) if committed_step else None
    if ranks is None or committed_step < end_step:
        graph = Graph.build(links)
        surfers = [Surfer(damping=damping)]
        with graph.stepping():
            for step in range(committed_step + 1, end_step + 1):
                state.commit(
                    run_iterations(graph, surfers, 1, ranks).select(RANKS_SCHEMA.names),
                    step,
                    run_metadata,
                )
                ranks = state.read(RANKS_SCHEMA, step)
            if ranks is None:
                ranks = run_iterations(graph, surfers, 0)
    stored_rows = (
        publish(ranks, destination, RANKS_SCHEMA) if end_step == iterations else None
    )
    return RunReport(committed_step, end_step, stored_rows)


def _compute_fingerprint(links: DataFrame) -> str:
    """Compute a fingerprint of a link table that is independent of row order."""
    checksum_expr = F.sum(F.xxhash64(*ENDPOINT_COLUMNS).cast("decimal(28,0)"))
    row_count, checksum = (
        select_complete_links(links).agg(F.count("*"), checksum_expr).first()
    )
    return f"{row_count}:{checksum}"
