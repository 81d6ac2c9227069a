"""Reports on how computed rank flows along links between pages and sites."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.arrays import delta_encode, group_indices_by_key, sum_by_key
from linkloom.functions.scores import quantize_score
from linkloom.functions.text import normalize_anchor_text
from linkloom.operators.blocks import Block, hash_ids
from linkloom.operators.fetches import (
    HTTP_OK,
    find_dead_pages,
    get_latest_fetches,
    resolve_hrefs,
)
from linkloom.operators.graph import UNIT_WEIGHT, Graph
from linkloom.operators.links import get_page_sites
from linkloom.operators.matrix import LinkMatrix
from linkloom.operators.pagerank import to_link_matrix, compute_link_contributions
from linkloom.plans.lineage import delete_checkpoints, materialize_to_parquet
from linkloom.plans.skew import lookup, top_per_group

# Approximate number of links whose flows a block aggregates at a time.
LINKS_PER_PARTITION = 8_000_000


def compute_pair_contributions(graph: Graph, ranks: DataFrame) -> DataFrame:
    """Return the number of `links` and their total rank `contribution` per source-target pair."""
    return (
        compute_link_contributions(graph, ranks.select("page_id", "rank"))
        .groupBy("from_page", "to_page")
        .agg(F.sum("links").alias("links"), F.sum("contribution").alias("contribution"))
    )


def get_top_contributors(graph: Graph, ranks: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each page's top sources by rank contribution, with their shares of its inflow."""
    pairs = compute_pair_contributions(graph, ranks).withColumnRenamed(
        "to_page", "page_id"
    )
    inflows = pairs.groupBy("page_id").agg(F.sum("contribution").alias("inflow"))
    scored = pairs.withColumn("score", quantize_score("contribution"))
    share = F.try_divide("contribution", "inflow").alias("share")
    return (
        top_per_group(scored, "page_id", [F.desc("score"), "from_page"], top_n)
        .join(inflows, "page_id")
        .select("page_id", "from_page", "place", "contribution", share)
    )


def compute_site_flows(
    graph: LinkMatrix | Graph, ranks: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the link count, source page count and rank flow for each ordered pair of sites.

    Each block pre-aggregates its links and sends the partial sums to the block that owns the pair.
    """
    matrix = to_link_matrix(graph)
    sites = get_page_sites(catalog)
    page_sites = sites.selectExpr("page_id", "1L AS known", "bigint(site) AS site")
    page_ranks = ranks.selectExpr("page_id", "1D AS known", "double(rank) AS rank")
    block_inputs = [matrix.deal("sites", page_sites), matrix.deal("ranks", page_ranks)]
    parts = 1 + matrix.num_links // (matrix.layout.count * LINKS_PER_PARTITION)
    aggregate_flows = partial(
        _aggregate_block_flows, list(matrix.weights).index(UNIT_WEIGHT), parts
    )
    partial_sums, _ = matrix.run(
        [], _send_target_sites, aggregate_flows, fixed=block_inputs
    )
    delete_checkpoints(*block_inputs)
    schema = dict.fromkeys(
        ["from_site", "to_site", "num_links", "source_pages"], "long"
    )
    flows = matrix.rows(
        [partial_sums], partial(_emit_flows, parts), **schema, rank_flow="double"
    )
    site_type = sites.schema["site"].dataType
    return flows.withColumns(
        {name: F.col(name).cast(site_type) for name in ("from_site", "to_site")}
    )


def _send_target_sites(block: Block) -> None:
    block.show_to_sources("target sites", *block.dealt("sites", 2, np.int64))


def _aggregate_block_flows(weight: int, parts: int, block: Block) -> None:
    """Pre-aggregate this block's flows by site pair and send them to the owning blocks.

    A hub's sums are tagged with its 1-based id, so it counts as one source despite spanning blocks.
    """
    has_site, sites = block.dealt("sites", 2, np.int64)
    has_rank, ranks = block.dealt("ranks", 2)
    (target_has_site, target_sites), out_degrees = (
        block.seen("target sites", 2),
        block.out_totals()[weight],
    )
    is_source = has_site * has_rank > 0
    hub_ids = block.is_hub.cumsum() * block.is_hub
    rank_per_link = np.divide(
        ranks, out_degrees, out=np.zeros_like(ranks), where=out_degrees != 0
    )
    for strip in block.strips():
        is_valid = is_source[strip.sources] & (target_has_site[strip.targets] > 0)
        keys = [strip.sources[is_valid], target_sites[strip.targets[is_valid]]]
        rows, to_sites, links = sum_by_key(
            keys, strip.weights[weight][is_valid].astype(np.int64)
        )
        keys = [sites[rows], to_sites, hub_ids[rows]]
        from_sites, *columns = sum_by_key(
            keys, links, np.ones_like(links), rank_per_link[rows] * links
        )
        buckets = hash_ids(from_sites ^ hash_ids(columns[0])) % (
            parts * block.layout.count
        )
        for bucket, indices in group_indices_by_key(buckets):
            (address, partition), indices = divmod(bucket, parts), np.sort(indices)
            sums = [column[indices] for column in columns]
            block.post(
                address, f"flows {partition}", delta_encode(from_sites[indices]), *sums
            )


def _emit_flows(parts: int, block: Block) -> None:
    for partition in range(parts):
        *keys, links, pages, flows = block.arrived(f"flows {partition}", 5)
        *sites, hub_ids, links, pages, flows = sum_by_key(
            keys, links, pages, flows.astype(float)
        )
        block.emit(*sum_by_key(sites, links, np.where(hub_ids > 0, 1, pages), flows))


def compute_broken_link_loss(
    graph: Graph, ranks: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Return the broken link count and the rank lost for each page that links to dead pages."""
    links = compute_link_contributions(graph, ranks.select("page_id", "rank"))
    broken_links = lookup(
        links, find_dead_pages(fetches).toDF("to_page"), "to_page", "left_semi"
    )
    return broken_links.groupBy(F.col("from_page").alias("page_id"), "out_links").agg(
        F.sum("links").alias("broken_links"), F.sum("contribution").alias("wasted_rank")
    )


def compute_anchor_scores(
    ranks: DataFrame, fetches: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Count the source pages and sum their ranks for each target page and anchor text.

    Anchor texts come from each source page's latest successful fetch.
    """
    latest_fetches = get_latest_fetches(
        fetches.where(F.col("http_status") == HTTP_OK), "out_links"
    )
    anchors = (
        latest_fetches.select("page_id", F.inline("out_links"))
        .select(
            "page_id", "href", normalize_anchor_text(F.col("anchor")).alias("anchor")
        )
        .where(F.col("anchor") != "")
    )
    resolved = resolve_hrefs(materialize_to_parquet(anchors), catalog, "inner")
    distinct_anchors = materialize_to_parquet(
        resolved.select("page_id", "to_page", "anchor").distinct()
    )
    return (
        lookup(distinct_anchors, ranks.select("page_id", "rank"), "page_id", "left")
        .groupBy(F.col("to_page").alias("page_id"), "anchor")
        .agg(
            F.count("*").alias("num_sources"),
            F.sum(F.coalesce("rank", F.lit(0.0))).alias("score"),
        )
    )
