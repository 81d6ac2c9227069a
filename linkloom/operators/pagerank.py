"""PageRank.

Every page starts with rank 1. Each iteration updates all ranks synchronously to
`(1 - d) + d * inflow`, where `d` is the damping factor and a page's inflow is the sum, over its
in-links, of the source's rank divided by the source's out-degree.

Ranks are not normalised: they sum to the number of pages if every page has an out-link. Dangling
pages (those without out-links) propagate nothing, so their rank is lost.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.errors import SettingsError
from linkloom.operators.blocks import Block
from linkloom.operators.graph import UNIT_WEIGHT, Graph
from linkloom.operators.matrix import LinkMatrix
from linkloom.plans.lineage import delete_checkpoints, materialize, measure

ITERATIONS = 10
DAMPING = 0.85
STEPS_PER_CHECKPOINT = 10


def validate_parameters(iterations: int = ITERATIONS, damping: float = DAMPING) -> None:
    """Raise `SettingsError` if the iteration count or damping factor is invalid."""
    if (
        isinstance(iterations, bool)
        or not isinstance(iterations, int)
        or iterations < 0
    ):
        raise SettingsError(
            f"iterations must be a whole number from 0 up, not {iterations!r}"
        )
    if not 0 <= damping <= 1:
        raise SettingsError(f"damping must lie from 0 to 1, not {damping!r}")


@dataclass(frozen=True, eq=False)
class Surfer:
    """Random-surfer parameters for one PageRank variant. Several can share passes over the links.

    The column `name` is initialised to `start`, and each iteration updates it to
    `(1 - damping) * restart + damping * inflow`. A page distributes its rank across its links in
    proportion to the link weight named `weight`. `start` and `restart` may refer to page columns.
    """

    name: str = "rank"
    damping: float = DAMPING
    start: Column | float = 1.0
    restart: Column | float = 1.0
    weight: str = UNIT_WEIGHT

    def __post_init__(self) -> None:
        validate_parameters(damping=self.damping)

    @cached_property
    def contribution(self) -> Column:
        """The rank contributed by one link, evaluated on the output of `Graph.send`."""
        return F.try_divide(F.col(self.name) * F.col(self.weight), f"out_{self.weight}")

    @cached_property
    def inflow(self) -> Column:
        """The sum of link contributions, aliased to `name`."""
        return F.sum(self.contribution).alias(self.name)

    @cached_property
    def damped(self) -> Column:
        """A page's updated rank. A null inflow (no in-links) is treated as zero."""
        inflow = F.coalesce(self.name, F.lit(0.0))
        return (1.0 - self.damping) * self.restart + self.damping * inflow


def run_iterations(
    graph: Graph,
    surfers: Sequence[Surfer],
    iterations: int,
    ranks: DataFrame | None = None,
) -> DataFrame:
    """Iterate from `ranks`, or from the surfers' initial values, and return the ranked pages.

    Iterations after the last checkpoint are evaluated lazily. Call this function and materialize
    its result within `graph.stepping()`.
    """
    inflows = [surfer.inflow for surfer in surfers]
    updates = {surfer.name: surfer.damped for surfer in surfers}
    if ranks is None:
        initial_ranks = {
            surfer.name: F.lit(surfer.start).cast("double") for surfer in surfers
        }
        nodes = graph.nodes.withColumns(initial_ranks)
    else:
        nodes = graph.attach(ranks.select("page_id", *updates))
    for iteration in range(1, iterations + 1):
        inflow = graph.receive(graph.send(nodes), inflows)
        if iteration % STEPS_PER_CHECKPOINT == 0 and iteration < iterations:
            inflow = materialize(inflow)
        nodes = graph.attach(inflow, keep_all=True).withColumns(updates)
    return graph.per_page(nodes)


def rank_graph(
    graph: LinkMatrix | Graph,
    *surfers: Surfer,
    iterations: int = ITERATIONS,
    previous: DataFrame | None = None,
) -> DataFrame:
    """Return the graph's pages with one rank column per surfer (by default, just `rank`).

    Pages with a `rank` in `previous` are warm-started from it. That table is shuffled once, as
    compressed arrays, and adds two columns: `previous`, the page's previous rank or null, and
    `previous_rows`, its row count. If a page has several previous ranks, the highest is used.
    """
    validate_parameters(iterations)
    matrix, surfers = to_link_matrix(graph), surfers or [Surfer()]
    batches = [
        surfers[offset : offset + matrix.room]
        for offset in range(0, len(surfers), matrix.room)
    ]
    warm_start_state = (
        [] if previous is None else [_distribute_previous_ranks(matrix, previous)]
    )
    rank_states = [
        _run_surfer_batch(matrix, batch, iterations, warm_start_state)
        for batch in batches
    ]
    names = [surfer.name for surfer in surfers]
    pages = materialize(_build_ranks_df(matrix, names, rank_states, warm_start_state))
    delete_checkpoints(*rank_states, *warm_start_state)
    return pages


def to_link_matrix(graph: LinkMatrix | Graph) -> LinkMatrix:
    """Convert a graph to a `LinkMatrix`, preserving its links and annotations.

    Build the matrix directly if the adjacency lists are not needed.
    """
    if isinstance(graph, LinkMatrix):
        return graph
    links = graph.send(graph.nodes).withColumnRenamed("page_id", "from_page")
    matrix = LinkMatrix.build(links, graph.weights)
    attributes = graph.pages.drop(
        *[f"{prefix}_{name}" for prefix in ("out", "in") for name in matrix.weights]
    )
    return matrix.annotate(attributes) if len(attributes.columns) > 1 else matrix


def send_ranks(
    block: Block, name: str, ranks: np.ndarray, weight_indices: Sequence[int] = (0,)
) -> None:
    """Distribute each row of `ranks` across out-links, using the weight at its given index."""
    totals = block.out_totals()[list(weight_indices)]
    rank_per_weight = np.divide(
        ranks, totals, out=np.zeros_like(totals), where=totals != 0
    )
    block.send_sums(name, rank_per_weight, weight_indices)


@dataclass(frozen=True)
class _SurferBatch:
    """Executor-side parameters for a batch of surfers.

    `terms` holds the start values, then the restart values. None marks a per-page value
    distributed by `LinkMatrix.deal`.
    """

    names: list[str]
    dampings: list[float]
    weights: list[int]
    terms: list[float | None]

    def step(self, block: Block, *, is_first: bool, is_last: bool) -> None:
        num_surfers = len(self.names)
        damping = np.array(self.dampings)[:, None]
        page_terms = iter(block.dealt("terms", self.terms.count(None)))
        ones = np.ones(len(block.pages))
        terms = np.array(
            [next(page_terms) if term is None else term * ones for term in self.terms]
        )
        if is_first:
            previous, _ = _get_previous_ranks(block)
            ranks = np.where(np.isnan(previous), terms[:num_surfers], previous)
        else:
            ranks = (1.0 - damping) * terms[num_surfers:] + damping * block.sums(
                "inflow", num_surfers
            )
        if is_last:
            for name, values in zip(self.names, ranks):
                block.keep(f"rank {name}", values)
        else:
            send_ranks(block, "inflow", ranks, self.weights)


def _run_surfer_batch(
    matrix: LinkMatrix,
    surfers: Sequence[Surfer],
    iterations: int,
    warm_start_state: Sequence[DataFrame],
) -> DataFrame:
    """Run the surfers in shared passes over the links and return the state with their final ranks."""
    terms = [surfer.start for surfer in surfers] + [
        surfer.restart for surfer in surfers
    ]
    batch = _SurferBatch(
        [surfer.name for surfer in surfers],
        [surfer.damping for surfer in surfers],
        [list(matrix.weights).index(surfer.weight) for surfer in surfers],
        [None if isinstance(term, Column) else term for term in terms],
    )
    term_columns = [
        F.coalesce(term.cast("double"), F.lit(0.0)).alias(f"term_{index}")
        for index, term in enumerate(terms)
        if isinstance(term, Column)
    ]
    term_state = (
        [matrix.deal("terms", matrix.pages.select("page_id", *term_columns))]
        if term_columns
        else []
    )
    fixed_state = [*term_state, *warm_start_state]
    steps = [
        partial(batch.step, is_first=step == 0, is_last=step == iterations)
        for step in range(iterations + 1)
    ]
    # Shuffle files accumulate on disk between checkpoints, so checkpoint large shuffles more often.
    state = []
    checkpoint_interval = min(STEPS_PER_CHECKPOINT + 1, matrix.room // len(surfers))
    for offset in range(0, len(steps), checkpoint_interval):
        old_state = state
        state = [
            matrix.run(
                state, *steps[offset : offset + checkpoint_interval], fixed=fixed_state
            )[0]
        ]
        delete_checkpoints(*old_state)
    delete_checkpoints(*term_state)
    return state[0]


def _distribute_previous_ranks(matrix: LinkMatrix, previous: DataFrame) -> DataFrame:
    rank = F.nanvl(F.col("rank").cast("double"), F.lit(None))
    columns = {
        "rank": F.coalesce(rank, F.lit(0.0)),
        "has_rank": rank.isNotNull().cast("double"),
    }
    return matrix.deal(
        "previous", previous.select("page_id", "rank").withColumns(columns)
    )


def _get_previous_ranks(block: Block) -> list[np.ndarray]:
    """Return each page's highest previous rank (NaN if it has none) and its input row count."""
    max_ranks = np.full(len(block.pages), np.nan)
    row_counts = np.zeros(len(block.pages))
    for indices, (ranks, has_rank) in block.dealt_parts("previous"):
        np.fmax.at(max_ranks, indices, np.where(has_rank, ranks, np.nan))
        np.add.at(row_counts, indices, 1.0)
    return [max_ranks, row_counts]


def _build_ranks_df(
    matrix: LinkMatrix,
    names: Sequence[str],
    rank_states: Sequence[DataFrame],
    warm_start_state: Sequence[DataFrame],
) -> DataFrame:
    if not warm_start_state:
        return matrix.pages_with(rank_states, names, partial(_get_stored_ranks, names))
    pages = matrix.pages_with(
        [*rank_states, *warm_start_state],
        [*names, "previous", "previous_rows"],
        lambda block: _get_stored_ranks(names, block) + _get_previous_ranks(block),
    )
    previous = F.nanvl("previous", F.lit(None))
    row_counts = F.col("previous_rows").cast("long")
    return pages.withColumns({"previous": previous, "previous_rows": row_counts})


def _get_stored_ranks(names: Sequence[str], block: Block) -> list[np.ndarray]:
    return [block.kept(f"rank {name}")[0] for name in names]


def pagerank(
    links: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Return `page_id` and `rank` for every linked page. Rows with a null endpoint are ignored."""
    validate_parameters(iterations, damping)
    ranks = rank_graph(
        LinkMatrix.build(links), Surfer(damping=damping), iterations=iterations
    )
    return ranks.select("page_id", "rank")


def compute_rank_probabilities(
    links: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Compute ranks that sum to 1 by redistributing dangling pages' rank uniformly each iteration."""
    validate_parameters(iterations, damping)
    graph = Graph.build(links)
    uniform_prob = 1 / max(graph.num_pages, 1)
    surfers = [Surfer(damping=damping, start=uniform_prob, restart=uniform_prob)]
    dangling_mass = F.sum(F.when(F.col("out_links") == 0, F.col("rank")))
    with graph.stepping():
        ranks, metrics = measure(run_iterations(graph, surfers, 0), rank=dangling_mass)
        for _ in range(iterations):
            dangling_share = damping * uniform_prob * (metrics["rank"] or 0.0)
            next_ranks = run_iterations(graph, surfers, 1, ranks)
            next_ranks = next_ranks.withColumn("rank", F.col("rank") + dangling_share)
            ranks, metrics = measure(next_ranks, rank=dangling_mass)
    return ranks.select("page_id", "rank")


def compute_link_contributions(graph: Graph, ranks: DataFrame) -> DataFrame:
    """Return the out-links of the pages in `ranks`, each with its rank `contribution`.

    Rows keep their source page's columns. Duplicate links may appear as one row or several;
    the `links` column gives the number of links each row represents.
    """
    contributions = graph.send(graph.attach(ranks)).withColumn(
        "contribution", Surfer().contribution
    )
    return contributions.withColumnRenamed("page_id", "from_page").drop("targets")
