"""Propagate state along links until convergence."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.operators.chains import build_shortcuts
from linkloom.operators.graph import Graph, own
from linkloom.operators.links import select_complete_links
from linkloom.plans.lineage import measure, materialize_to_parquet

# Number of steps between convergence checks.
STEPS_PER_STRIDE = 5

# Maps the output of `Graph.send_and_keep` to the next state, which has `page_id` and `active`.
Step = Callable[[DataFrame], DataFrame]


def run_stride(graph: Graph, state: DataFrame, step: Step) -> DataFrame:
    """Lazily apply `STEPS_PER_STRIDE` steps and return the resulting state."""
    for _ in range(STEPS_PER_STRIDE):
        state = step(graph.send_and_keep(graph.attach(state)))
    return state


def run_until_converged(
    graph: Graph,
    state: DataFrame,
    step: Step,
    *,
    changing: str = "active",
    final: Column | None = None,
) -> DataFrame:
    """Apply `step`, with no iteration limit, until the `changing` column is false for every page.

    `final` optionally marks inactive pages that can never change again. Once those are the majority
    they are pruned from the graph, so the long tail of a search does not keep processing them.
    """
    is_done = F.lit(False) if final is None else final & ~F.col("active")
    finalized: list[DataFrame] = []
    with graph.stepping():
        while True:
            state = run_stride(graph, state, step)
            if finalized:
                state = graph.per_page(graph.attach(state)).select(state.columns)
            state, metrics = measure(
                state, changing=F.count_if(changing), done=F.count_if(is_done)
            )
            if not metrics["changing"]:
                return reduce(DataFrame.unionByName, finalized, state)
            if 2 * metrics["done"] > graph.num_pages:
                finalized.append(state.where(is_done))
                graph, state = graph.without(finalized[-1]), state.where(~is_done)


def compute_click_depths(links: DataFrame, entry_pages: DataFrame) -> DataFrame:
    """Return each page's nearest `entry_page` and its `depth` in clicks from that page.

    Ties go to the smallest entry page ID. Both columns are null for unreachable pages.
    """
    entries = entry_pages.select("page_id").dropna().distinct()
    initial_state = entries.selectExpr(
        "page_id", "0 AS depth", "page_id AS entry_page", "true AS active"
    )
    if (shortcuts := build_shortcuts(links)) is None:
        graph = Graph.build(links)
        reached = _run_bfs(graph, initial_state)
    else:
        unit_links = select_complete_links(links).withColumn("length", F.lit(1))
        graph = Graph.build(
            unit_links.union(materialize_to_parquet(shortcuts)), ["length"]
        )
        reached = _run_bellman_ford(graph, initial_state)
    return graph.pages.join(reached, "page_id", "left").select(
        "page_id", "depth", "entry_page"
    )


def _run_bfs(graph: Graph, initial_state: DataFrame) -> DataFrame:
    """Find shortest paths over unit-length links, where a page's first depth is final."""
    aggs = [
        F.coalesce(own("depth"), F.min("depth") + 1).alias("depth"),
        F.coalesce(own("entry_page"), F.min("entry_page")).alias("entry_page"),
        own("depth").isNull().alias("active"),
    ]
    step = partial(graph.receive, combined=aggs)
    return run_until_converged(graph, initial_state, step, final=F.lit(True))


def _run_bellman_ford(graph: Graph, initial_state: DataFrame) -> DataFrame:
    """Find shortest paths over links weighted by `length`, propagating every improvement."""
    depth = F.col("depth") + F.coalesce("length", F.lit(0))
    best = F.min(F.struct(depth.alias("depth"), "entry_page"))
    is_unchanged = best["depth"].eqNullSafe(own("depth")) & (
        best["entry_page"] == own("entry_page")
    )
    aggs = [best[name].alias(name) for name in ("depth", "entry_page")]
    step = partial(graph.receive, combined=[*aggs, (~is_unchanged).alias("active")])
    return run_until_converged(graph, initial_state, step)
