"""Monte Carlo PageRank: estimate converged ranks by simulating random walks.

Walks are not tracked individually. Each page counts the walks currently on it and distributes them
over its out-links, so a page that attracts a third of all walks costs no more than any other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.errors import SettingsError
from linkloom.functions.draws import DEFAULT_SEED, uniform
from linkloom.operators.graph import Graph, is_self_message, own
from linkloom.operators.pagerank import DAMPING
from linkloom.operators.traversal import Step, run_stride
from linkloom.plans.lineage import measure

WALKS_PER_PAGE = 32


def walk_ranks(
    links: DataFrame,
    walks_per_page: int = WALKS_PER_PAGE,
    damping: float = DAMPING,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate each page's `approx_rank` as `(1 - damping) * visits / walks_per_page`.

    After each visit, a walk follows a random out-link with probability `damping` or terminates.
    Iteration continues until no walks remain, so the step count is logarithmic in the walk count.
    """
    if walks_per_page < 1 or not 0 <= damping < 1:
        raise SettingsError(
            "walks need a positive count and a damping from 0 to below 1"
        )
    graph = Graph.build(links, ordered=True)

    initial_walks = F.lit(walks_per_page).cast("long")
    state = graph.pages.select(
        "page_id", initial_walks.alias("walks"), F.lit(0).alias("step")
    )
    visits = [state.select("page_id", F.col("walks").alias("visits"))]
    num_active = graph.num_pages
    step = _make_walk_step(graph, damping, seed)
    reset_columns = {"visits": F.lit(0).cast("long"), "active": F.lit(True)}
    with graph.stepping():
        while num_active:
            state = run_stride(
                graph, state.where("walks > 0").withColumns(reset_columns), step
            )
            state, metrics = measure(state, walks=F.sum("walks"))
            visits.append(state.select("page_id", "visits"))
            num_active = metrics["walks"]
    estimate = (1 - damping) * (F.sum("visits") / walks_per_page)
    return (
        reduce(DataFrame.union, visits)
        .groupBy("page_id")
        .agg(estimate.alias("approx_rank"))
    )


def _make_walk_step(graph: Graph, damping: float, seed: int) -> Step:
    """Build a step that advances walks with probability `damping` and updates per-page counts."""
    arrivals = F.sum(F.when(is_self_message(), 0).otherwise(F.col("taking")))
    aggregations = [
        arrivals.alias("walks"),
        (F.coalesce(own("visits"), F.lit(0)) + arrivals).alias("visits"),
        (F.max("step") + 1).alias("step"),
        (arrivals > 0).alias("active"),
    ]
    link_walks = _allocate_walks_to_link(graph, damping, seed)
    should_keep = is_self_message() | (F.col("taking") > 0)
    return lambda messages: graph.receive(
        messages.withColumn("taking", link_walks).where(should_keep), aggregations
    )


def _allocate_walks_to_link(graph: Graph, damping: float, seed: int) -> Column:
    """Return how many of a page's walks follow this link, using systematic sampling.

    Links map to consecutive intervals sized by their expected walk counts. All intervals are
    shifted by the same random fraction, and a link gets one walk per integer in its interval.
    No walk is lost or duplicated, and the variance is far lower than with independent sampling.
    """
    expected_walks = F.try_divide(damping * F.col("walks"), "out_links")
    offset = uniform(seed, "page_id", "step")
    link_number = graph.link_number()
    return F.floor(link_number * expected_walks + offset) - F.floor(
        (link_number - 1) * expected_walks + offset
    )
