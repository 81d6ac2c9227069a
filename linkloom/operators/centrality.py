"""Distance-based centrality measures: harmonic and betweenness centrality."""

from __future__ import annotations

import math
from functools import reduce
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.errors import SettingsError
from linkloom.functions.draws import DEFAULT_SEED, scramble
from linkloom.operators.components import find_weak_components
from linkloom.operators.links import get_linked_pages, to_simple_links
from linkloom.operators.matrix import LinkMatrix
from linkloom.operators.path_counts import DIRECTION_SIGNS, compute_path_credits
from linkloom.operators.reach import estimate_reach_and_centrality
from linkloom.plans.lineage import materialize, measure, materialize_to_parquet
from linkloom.plans.skew import lookup, top_per_group

ERROR, CONFIDENCE = 0.25, 0.95
# BATCH caps concurrent searches per direction; large graphs run fewer. A BFS level holds only part
# of a search, so SEARCHES_PER_VALUE searches use as much memory as one value per link.
BATCH, SEARCHES_PER_VALUE = 32, 4


def estimate_harmonic_centrality(
    links: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate how many other pages reach each page, and the sum of 1/distance over them.

    Each page keeps a cardinality sketch of the pages that reach it within a given number of hops.
    Each iteration merges sketches along the links, and a sketch's growth estimates the number of
    pages at exactly that distance (Boldi and Vigna, 2013). Only sketches that grew are propagated.
    """
    return estimate_reach_and_centrality(LinkMatrix.build(links, load=4), seed)


def estimate_betweenness(
    links: DataFrame,
    error: float = ERROR,
    confidence: float = CONFIDENCE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate how many shortest paths between other pages pass through each page.

    If a pair has several shortest paths, each counts fractionally. The exact value requires a
    breadth-first search (BFS) from every page. This samples origins from each weakly connected
    component, searches forward from half and backward from the rest, and extrapolates, so
    `approx_betweenness` is unbiased. Components no larger than the sample get exact values and a
    `standard_error` of 0.

    The sample size is (z / `error`) ** 2, where z is the normal quantile for `confidence`. This
    achieves the requested relative error for pages whose credit varies between searches by no more
    than its mean. The standard error reports the actual precision for each page.

    Nearly all paths in a search pass through the origin's neighbours, so extrapolation would
    overestimate their betweenness. A path therefore credits a page only in the search from its
    farther endpoint (see Geisberger, Sanders and Schultes, 2008).
    """
    if error <= 0 or not 0 < confidence < 1:
        raise SettingsError(
            "the error must be positive, and the confidence between 0 and 1"
        )
    samples_per_stratum = max(
        2, math.ceil((NormalDist().inv_cdf((1 + confidence) / 2) / error) ** 2 / 2)
    )
    simple_links = materialize_to_parquet(to_simple_links(links))
    graph = LinkMatrix.build(simple_links, two_way=True, load=4)
    # Stratify by component and search direction (`way`): 1 for forward, -1 for backward.
    strata = materialize(
        graph.pages.join(find_weak_components(simple_links), "page_id")
        .withColumn("way", F.explode(F.lit([1, -1])))
        .selectExpr(
            "page_id",
            "way",
            "struct(component_id, way) AS stratum",
            "if(way > 0, out_links, in_links) > 0 AS can_start",
        )
    )
    candidates = strata.where("can_start")
    random_order = [scramble(seed, "page_id", "way"), "page_id"]
    credits = _sum_dependencies(
        graph, top_per_group(candidates, "stratum", random_order, samples_per_stratum)
    )
    populations = candidates.groupBy("stratum").agg(
        F.count("*").cast("double").alias("population")
    )
    credits = credits.join(strata, ["page_id", "way"])
    estimates = _extrapolate_from_sample(
        lookup(credits, populations, "stratum", skew_of=strata), samples_per_stratum
    )
    return (
        get_linked_pages(links)
        .join(estimates, "page_id", "left")
        .fillna(0.0, estimates.columns[1:])
    )


def _sum_dependencies(graph: LinkMatrix, origins: DataFrame) -> DataFrame:
    """Sum credits (`total`) and squared credits (`squares`) over all searches, by page and `way`.

    Searches in different components never overlap, so those with the same `place` share an id.
    """
    origins, maxima = measure(origins, place=F.coalesce(F.max("place"), F.lit(1)))
    aggregations = [F.sum("total").alias("total"), F.sum("squares").alias("squares")]
    batches = []
    max_batch_size = min(BATCH, SEARCHES_PER_VALUE * graph.room)
    for offset in range(0, maxima["place"], max_batch_size):
        batch_size, search_id = (
            min(max_batch_size, maxima["place"] - offset),
            F.col("place") - offset,
        )
        search_columns = [
            F.max(F.when(F.col("way") == sign, search_id).otherwise(0)).alias(direction)
            for direction, sign in DIRECTION_SIGNS.items()
        ]
        batch_origins = (
            origins.where(search_id.between(1, batch_size))
            .groupBy("page_id")
            .agg(*search_columns)
        )
        batches.append(compute_path_credits(graph, batch_origins, batch_size))
    return reduce(DataFrame.union, batches).groupBy("page_id", "way").agg(*aggregations)


def _extrapolate_from_sample(credits: DataFrame, samples_per_stratum: int) -> DataFrame:
    """Compute each page's estimate and standard error for origins sampled without replacement."""
    population = F.col("population")
    total = F.col("total")
    sample_size = F.least(population, F.lit(samples_per_stratum))
    sample_variance = F.try_divide(
        F.col("squares") - total * total / sample_size, sample_size - 1
    )
    variance = F.greatest(
        population * (population - sample_size) / sample_size * sample_variance,
        F.lit(0.0),
    )
    return credits.groupBy("page_id").agg(
        F.sum(total * population / sample_size).alias("approx_betweenness"),
        F.sqrt(F.sum(variance)).alias("standard_error"),
    )
