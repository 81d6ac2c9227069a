"""Incremental updates, staleness checks and point-in-time ranks for a changing graph."""

from __future__ import annotations

import calendar
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.errors import SettingsError
from linkloom.operators.changes import CHANGE_ORDER, copies_after, valid_changes
from linkloom.operators.graph import Graph
from linkloom.operators.links import ENDPOINT_COLUMNS, count_links_by_pair
from linkloom.operators.matrix import LinkMatrix
from linkloom.operators.pagerank import DAMPING, Surfer, rank_graph
from linkloom.plans.lineage import materialize_to_parquet
from linkloom.plans.reshaping import stack_variants

WARM_START_ITERATIONS = 3


def warm_start_ranks(
    graph: LinkMatrix | Graph,
    previous_ranks: DataFrame,
    iterations: int = WARM_START_ITERATIONS,
    *,
    with_previous: bool = False,
) -> DataFrame:
    """Run a few iterations on a changed graph from the previous ranks. New pages start at 1.

    Set `with_previous` to keep the `previous` and `previous_rows` columns from `rank_graph`.
    """
    ranks = rank_graph(graph, iterations=iterations, previous=previous_ranks)
    extra_columns = ["previous", "previous_rows"] if with_previous else []
    return ranks.select(
        "page_id", "rank", F.col("previous").isNull().alias("is_new"), *extra_columns
    )


def measure_staleness(
    graph: LinkMatrix | Graph, published_ranks: DataFrame
) -> DataFrame:
    """Return one row of staleness metrics for the published ranks, based on a single iteration.

    `missing_pages` counts pages with no rank yet, and `vanished_pages` counts ranked pages that are
    no longer in the graph. `mean_drift` and `max_drift` measure how much the iteration changes the
    ranks. Each further iteration changes them at most `DAMPING` times as much, so on average they
    are within `error_bound` of the converged ranks.
    """
    pages = warm_start_ranks(graph, published_ranks, 1, with_previous=True)
    drift = F.abs(F.col("rank") - F.coalesce("previous", F.lit(1.0)))
    matched_count = F.coalesce(F.sum("previous_rows"), F.lit(0))
    return pages.agg(
        F.count("rank").alias("num_pages"),
        F.count_if("is_new").alias("missing_pages"),
        (published_ranks.count() - matched_count).alias("vanished_pages"),
        F.avg(drift).alias("mean_drift"),
        F.max(drift).alias("max_drift"),
        (F.avg(drift) / (1 - DAMPING)).alias("error_bound"),
    )


def compute_ranks_as_of(
    links: DataFrame, changes: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Compute ranks as of 00:00 UTC on each date, returning `as_of`, `page_id` and `rank`.

    The snapshots differ in few links, so they are stored as one graph with a weight column per
    date and are ranked in the same passes.
    """
    dates_by_column = {f"copies_{day:%Y%m%d}": day for day in dates}
    if not dates_by_column:
        raise SettingsError("no dates to rank")
    aggregations = []
    for name, day in dates_by_column.items():
        is_before_cutoff = F.unix_seconds("changed_at") < calendar.timegm(
            day.timetuple()
        )
        sort_key = F.when(is_before_cutoff, F.struct(*CHANGE_ORDER))
        aggregations.append(F.max_by(copies_after(), sort_key).alias(name))
    latest_changes = (
        valid_changes(changes).groupBy(*ENDPOINT_COLUMNS).agg(*aggregations)
    )
    weights = [
        F.coalesce(name, "copies", F.lit(0)).alias(name) for name in dates_by_column
    ]
    pairs = (
        count_links_by_pair(links)
        .join(latest_changes, ENDPOINT_COLUMNS, "full")
        .select(*ENDPOINT_COLUMNS, *weights)
    )

    graph = LinkMatrix.build(materialize_to_parquet(pairs), list(dates_by_column))
    ranks = rank_graph(
        graph, *[Surfer(f"rank_{name}", weight=name) for name in dates_by_column]
    )
    variants = [
        {
            "as_of": F.lit(day.isoformat()).cast("date"),
            "rank": F.col(f"rank_{name}"),
            "is_linked": F.col(f"in_{name}") + F.col(f"out_{name}") > 0,
        }
        for name, day in dates_by_column.items()
    ]
    return (
        stack_variants(ranks, variants)
        .where("is_linked")
        .select("as_of", "page_id", "rank")
    )
