"""Site-aware PageRank variants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.errors import SettingsError
from linkloom.operators.end_details import enrich_pairs
from linkloom.operators.links import (
    ENDPOINT_COLUMNS,
    select_complete_links,
    join_endpoint_attributes,
    get_page_sites,
)
from linkloom.operators.matrix import LinkMatrix
from linkloom.operators.pagerank import Surfer, rank_graph
from linkloom.plans.lineage import materialize_to_parquet


def rank_discounting_own_site(
    links: DataFrame, catalog: DataFrame, own_site_weight: float = 0.25
) -> DataFrame:
    """Rank pages, weighting same-site links by `own_site_weight` and all other links by 1."""
    if not own_site_weight >= 0:
        raise SettingsError(f"a link weight cannot be negative: {own_site_weight}")
    enriched = enrich_pairs(LinkMatrix.build(links), get_page_sites(catalog))
    link_weight = F.when(
        F.col("from_site") == F.col("to_site"), own_site_weight
    ).otherwise(1.0)
    weighted = materialize_to_parquet(
        enriched.select(
            *ENDPOINT_COLUMNS, (link_weight * F.col("links")).alias("weight")
        )
    )
    graph = LinkMatrix.build(weighted, ["weight"])
    return rank_graph(graph, Surfer(weight="weight")).select("page_id", "rank")


def rank_sites(links: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute site-level PageRank from cross-site links."""
    enriched = join_endpoint_attributes(
        select_complete_links(links), get_page_sites(catalog)
    )
    cross_site_links = (
        enriched.where(F.col("from_site") != F.col("to_site"))
        .groupBy(
            F.col("from_site").alias("from_page"), F.col("to_site").alias("to_page")
        )
        .agg(F.count("*").alias("links"))
    )
    ranks = rank_graph(
        LinkMatrix.build(materialize_to_parquet(cross_site_links), ["links"])
    )
    return ranks.select(
        F.col("page_id").alias("site_id"), "rank", "in_links", "out_links"
    )
