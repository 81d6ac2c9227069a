"""Estimate a page's PageRank from its own link counts and those of the pages linking to it.

These counts are available as soon as a page is crawled, long before the next full ranking run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.models.evaluation import Outcome, is_held_out
from linkloom.models.linear import fit_least_squares
from linkloom.operators.graph import Graph
from linkloom.operators.pagerank import DAMPING, rank_graph
from linkloom.plans.lineage import materialize

# Candidate values for the rank a source gains per in-link. The model learns how to weight them.
RANK_PER_LINK = (0.01, 0.04, 0.16)


def estimate_ranks(links: DataFrame) -> Outcome:
    """Fit on the training pages and return each held-out page's true `rank` and its `estimate`."""
    graph = Graph.build(links)
    features = extract_local_features(graph)
    with graph.stepping():
        pages = materialize(
            features.join(rank_graph(graph).select("page_id", "rank"), "page_id")
        )
    training = pages.where(~is_held_out("page_id"))
    model = fit_least_squares(training, features.drop("page_id").columns, F.log("rank"))
    # Clamp estimates to the range of possible ranks.
    min_rank = F.lit(1 - DAMPING)
    max_rank = F.lit(graph.num_pages)
    estimate = F.least(F.greatest(F.exp(model.margin()), min_rank), max_rank).alias(
        "estimate"
    )
    held_out = pages.where(is_held_out("page_id")).select("page_id", "rank", estimate)
    log_mse = F.avg(F.pow(F.log("estimate") - F.log("rank"), 2))
    metrics = held_out.agg(
        log_mse.alias("squared_log_error"),
        F.try_divide(log_mse, F.var_pop(F.log("rank"))).alias("unexplained_variance"),
    )
    return Outcome(held_out, model, metrics.first().asDict()).reported(
        "the rank estimate"
    )


def extract_local_features(graph: Graph) -> DataFrame:
    """Return `page_id` and the model features, computed in a single pass over the links."""
    link_weight = F.col("links") / F.col("out_links")
    aggregates = {
        "shares": F.sum(link_weight),
        "fed_shares": F.sum(link_weight * F.col("in_links")),
        "sole_links": F.count_if(link_weight == 1),
    }
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    inbound_stats = graph.receive(graph.send(graph.nodes), agg_exprs)
    pages = graph.per_page(graph.attach(inbound_stats, keep_all=True)).fillna(
        0, list(aggregates)
    )
    min_rank = 1 - DAMPING
    two_step_estimates = [
        F.log(
            min_rank
            + DAMPING
            * (min_rank * F.col("shares") + rank_per_link * F.col("fed_shares"))
        )
        for rank_per_link in RANK_PER_LINK
    ]
    return pages.select(
        "page_id",
        *[
            F.log1p(name).alias(f"log_{name}")
            for name in ("in_links", "out_links", *aggregates)
        ],
        *[
            estimate.alias(f"log_guess_{i}")
            for i, estimate in enumerate(two_step_estimates)
        ],
    )
