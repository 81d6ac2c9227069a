"""PageRank reporting queries for a crawl."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from linkloom.jobs.reporting import write_ranking
from linkloom.operators import rank_flows, rank_reports
from linkloom.operators.graph import Graph
from linkloom.operators.matrix import LinkMatrix
from linkloom.operators.pagerank import rank_graph
from linkloom.sources.crawl import Crawl
from linkloom.sources.locations import Workspace
from linkloom.sources.schemas import RANKING_SCHEMA


def _load_and_rank_graph(spark: SparkSession, folder: str) -> tuple[Graph, DataFrame]:
    graph = Graph.build(Crawl(spark, folder).links)
    return graph, rank_graph(graph)


def _ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute `rank` and `in_links` for each page."""
    return rank_graph(LinkMatrix.build(Crawl(spark, folder).links))


def top_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 pages with the highest rank.

    The first thing to look at after a run. Returns `place`, `page_id` and `rank`; ranks that agree
    to six decimals are ordered by id.
    """
    return rank_reports.get_top_pages(_ranks(spark, folder).select("page_id", "rank"))


def rank_vs_inlinks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 highest-ranked pages with their inlink counts.

    Shows whether the top pages get their rank from many links or from a few high-value ones.
    `incoming_links` includes duplicates and self-links.
    """
    return rank_reports.get_top_pages_with_inlinks(_ranks(spark, folder))


def avg_rank_by_inlinks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean rank and page count, grouped by inlink count.

    Shows the typical rank contribution of a link. Returns `link_count`, `avg_rank` and `num_pages`
    in ascending order of `link_count`, which may be 0.
    """
    return rank_reports.average_rank_by_inlinks(_ranks(spark, folder))


def full_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Export every page in rank order, with its position and cumulative share of total rank.

    Consumers can read from the top and stop once `running_share` reaches a threshold, for example
    to select the pages for an index tier.
    """
    output_table = Workspace(spark, "ranking").table("ranking")
    write_ranking(_ranks(spark, folder), output_table)
    return output_table.read(RANKING_SCHEMA)


def rank_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the top pages' shares of total rank and the Gini coefficient.

    Returns one row to monitor across crawls, since growing link farms and broken crawls both shift
    these metrics. `gini` is 0 if all ranks are equal and approaches 1 if one page has all the rank.
    """
    return rank_reports.compute_rank_concentration(_ranks(spark, folder))


def rank_inlink_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation between rank and inlink count.

    Shows how well inlink count works as a proxy for rank. `pearson` is dominated by the few largest
    values, while `spearman` compares the ordering of all pages.
    """
    return rank_reports.compute_inlink_correlation(_ranks(spark, folder))


def rank_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find pages whose rank is more than three times the mean for their inlink count.

    These pages get their rank from a few high-value links, whether organic or paid. `lift` is the
    page's `rank` divided by the `avg_rank` for its `link_count`.
    """
    return rank_reports.find_rank_outliers(_ranks(spark, folder))


def approx_rank_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the rank quantiles that divide pages into tiers.

    Provides cutoffs for crawl or index tiers without a global sort. Returns a `threshold` for
    each `per_mille`, from the 10th to the 99.9th percentile.
    """
    return rank_reports.estimate_tier_thresholds(_ranks(spark, folder))


def sample_pages_by_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Sample pages with probability proportional to rank, using one draw per ten pages.

    Gives a sample for recrawls or reviews that reflects visitor traffic. Sampling is with
    replacement, and `draws` is the number of times a page was selected.
    """
    graph, ranks = _load_and_rank_graph(spark, folder)
    return rank_reports.sample_by_rank(ranks, math.ceil(graph.num_pages / 10))


def top_pages_per_site(spark: SparkSession, folder: str) -> DataFrame:
    """Return each site's top three pages, with their URLs and shares of the site's rank.

    Identifies a site's representative pages. Pages without a site still propagate rank, but are
    excluded from the output.
    """
    return rank_reports.get_top_pages_per_site(
        _ranks(spark, folder), Crawl(spark, folder).catalog
    )


def rank_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rank contribution for each pair of linked pages.

    Shows how much rank a target would lose if a source removed its links to it. Returns the pair,
    its number of `links` and their `contribution` before damping.
    """
    return rank_flows.compute_pair_contributions(*_load_and_rank_graph(spark, folder))


def top_rank_contributors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three source pages that contribute the most rank to each page.

    Helps explain a page's rank. Each `from_page` has its `place`, its `contribution` and that
    contribution's `share` of the page's total incoming rank.
    """
    return rank_flows.get_top_contributors(*_load_and_rank_graph(spark, folder))


def site_rank_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate link counts and rank flow within and between sites.

    Shows which sites boost each other's rank. High `num_links` from few `source_pages` suggests
    template links or a link scheme rather than independent endorsements.
    """
    crawl = Crawl(spark, folder)
    matrix = LinkMatrix.build(crawl.links)
    return rank_flows.compute_site_flows(matrix, rank_graph(matrix), crawl.catalog)


def broken_link_rank_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rank each page wastes on links to dead pages.

    Helps prioritize fixes by recoverable rank. A page is dead if its latest fetch returned 404 or
    410. Returns `out_links`, `broken_links` and `wasted_rank` for each page that links to one.
    """
    fetches = Crawl(spark, folder).fetches
    return rank_flows.compute_broken_link_loss(
        *_load_and_rank_graph(spark, folder), fetches
    )


def anchor_text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each page's incoming anchor texts, weighted by source page rank.

    Anchor text often describes a page better than its own content. Case and whitespace are
    normalized, and each source counts once per `anchor`.
    """
    crawl = Crawl(spark, folder)
    return rank_flows.compute_anchor_scores(
        _ranks(spark, folder), crawl.fetches, crawl.catalog
    )
