"""Profiling of a link table before ranking: size, data quality, degree distribution and skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.operators.links import (
    select_complete_links,
    count_links_by_pair,
    has_both_endpoints,
    inlink_counts,
    is_self_link,
    link_counts,
    explode_endpoints,
    get_page_sites,
    to_simple_links,
    sum_incoming,
    sum_outgoing,
)
from linkloom.plans.lineage import measure
from linkloom.plans.skew import lookup

TAIL_STARTS = (5, 10, 20, 50)
# Enough hash buckets per potential heavy key that few light keys collide with a heavy one.
BUCKETS_PER_HEAVY_KEY = 16


def degrees(links: DataFrame) -> DataFrame:
    """Return each page's out-degree, in-degree and counts of distinct targets and sources."""
    copies, one = F.col("copies"), F.lit(1)
    return (
        explode_endpoints(count_links_by_pair(links))
        .groupBy("page_id")
        .agg(
            sum_outgoing(copies).alias("out_links"),
            sum_incoming(copies).alias("in_links"),
            sum_outgoing(one).alias("distinct_targets"),
            sum_incoming(one).alias("distinct_sources"),
        )
    )


def profile_link_table(links: DataFrame) -> DataFrame:
    """Summarize the table's key range, size, data quality issues and dangling pages in one row."""
    row_stats = links.agg(
        F.min("from_page").alias("min_page"),
        F.max("from_page").alias("max_page"),
        F.count("*").alias("total_rows"),
        F.count_if(~has_both_endpoints()).alias("null_end_rows"),
        F.count_if(has_both_endpoints()).alias("num_links"),
        F.lit(None).cast("long").alias("distinct_links"),
        F.count_if(is_self_link()).alias("self_links"),
    )
    page_stats = degrees(links).agg(
        F.coalesce(F.sum("distinct_targets"), F.lit(0)).alias("distinct_links"),
        F.count("*").alias("num_pages"),
        F.count_if(F.col("distinct_targets") == 0).alias("dangling_pages"),
        F.count_if(F.col("distinct_sources") == 0).alias("unlinked_pages"),
    )
    stats = row_stats.unionByName(page_stats, allowMissingColumns=True)
    return stats.agg(*[F.max(name).alias(name) for name in stats.columns])


def _degree_ccdf(group_column: str) -> Column:
    """Return the fraction of a group's pages with at least this degree, given a degree histogram.

    A table of n links has at most sqrt(2n) distinct degrees, which bounds the window size.
    """
    window = Window.partitionBy(group_column)
    return F.sum("num_pages").over(window.orderBy(F.desc("degree"))) / F.sum(
        "num_pages"
    ).over(window)


def compute_degree_histogram(links: DataFrame) -> DataFrame:
    """Count pages per direction and degree, along with the share having at least that degree."""
    return (
        link_counts(links)
        .select(F.col("in_links").alias("in"), F.col("out_links").alias("out"))
        .unpivot([], ["in", "out"], "direction", "degree")
        .groupBy("direction", "degree")
        .agg(F.count("*").alias("num_pages"))
        .withColumn("share_at_least", _degree_ccdf("direction"))
    )


def fit_power_law(
    links: DataFrame, tail_cutoffs: Sequence[int] = TAIL_STARTS
) -> DataFrame:
    """Fit a power law to the distinct in-link counts, once for each lower cutoff of the tail.

    `alpha` is the approximate maximum-likelihood exponent for discrete data, and `max_gap` the
    Kolmogorov-Smirnov distance between the tail and the fit (Clauset, Shalizi and Newman, 2009).
    """
    histogram = (
        inlink_counts(to_simple_links(links))
        .groupBy(F.col("in_links").alias("degree"))
        .agg(F.count("*").alias("num_pages"))
    )
    degree = F.col("degree")
    lower_bound = F.col("min_links") - 0.5
    tail_window = Window.partitionBy("min_links")
    log_ratio_sum = F.sum(F.col("num_pages") * F.log(degree / lower_bound)).over(
        tail_window
    )
    fitted_ccdf = F.pow((degree - 0.5) / lower_bound, 1 - F.col("alpha"))
    return (
        histogram.withColumn("min_links", F.explode(F.lit(list(tail_cutoffs))))
        .where(degree >= F.col("min_links"))
        .withColumn("alpha", 1 + F.sum("num_pages").over(tail_window) / log_ratio_sum)
        .withColumn("seen", _degree_ccdf("min_links"))
        .groupBy("min_links")
        .agg(
            F.sum("num_pages").alias("tail_pages"),
            F.max("alpha").alias("alpha"),
            F.max(F.abs(F.col("seen") - fitted_ccdf)).alias("max_gap"),
        )
    )


def compute_catalog_coverage(links: DataFrame, catalog: DataFrame) -> DataFrame:
    """Assign a `status` to every page that appears in the links or the catalog.

    One of 'unregistered', 'unranked' (in no link), 'orphan' (no other page links to it) or 'linked'.
    """
    has_inlinks = F.bool_or(~F.col("is_source") & ~is_self_link()).alias("cited")
    pages = (
        explode_endpoints(select_complete_links(links))
        .groupBy("page_id")
        .agg(has_inlinks)
    )
    catalog_pages = catalog.select(
        "page_id", "site_id", F.lit(True).alias("registered")
    )
    status = (
        F.when(F.col("registered").isNull(), "unregistered")
        .when(F.col("cited").isNull(), "unranked")
        .when(~F.col("cited"), "orphan")
        .otherwise("linked")
    )
    all_pages = pages.join(catalog_pages, "page_id", "full")
    return all_pages.select("page_id", "site_id", status.alias("status"))


def find_heavy_keys(links: DataFrame, one_in: int = 1_000) -> DataFrame:
    """Find sources and targets with at least `1 / one_in` of all links: `side`, `page_id`, `links`.

    The first pass counts links in a fixed number of hash buckets. A heavy key makes its bucket
    heavy, so the second pass counts only keys in heavy buckets and most links are never shuffled.
    """
    bucket = F.pmod(F.hash("page_id"), F.lit(BUCKETS_PER_HEAVY_KEY * one_in))
    endpoints = explode_endpoints(select_complete_links(links)).withColumn(
        "bucket", bucket
    )
    link_count = F.count("*").alias("links")
    buckets, totals = measure(
        endpoints.groupBy("is_source", "bucket").agg(link_count),
        links=sum_outgoing(F.col("links")),
    )
    is_heavy = F.col("links") * one_in >= (totals["links"] or 0)
    side = F.when(F.col("is_source"), "source").otherwise("target").alias("side")
    # Safe to broadcast: at most `one_in` buckets per side can be heavy.
    return (
        endpoints.join(
            F.broadcast(buckets.where(is_heavy)), ["is_source", "bucket"], "left_semi"
        )
        .groupBy("is_source", "page_id")
        .agg(link_count)
        .where(is_heavy)
        .select(side, "page_id", "links")
    )


def estimate_referrers(
    links: DataFrame, catalog: DataFrame, precision: int = 11
) -> DataFrame:
    """Estimate the distinct referring pages and sites per target page, excluding self-links.

    The counts come from HyperLogLog sketches of `2 ** precision` registers. These are exact for
    small sets, ignore duplicates, and are merged within each task before the single shuffle.
    """
    non_self_links = select_complete_links(links).where(~is_self_link())
    links_with_site = lookup(
        non_self_links,
        get_page_sites(catalog).toDF("from_page", "site"),
        "from_page",
        "left",
    )
    return links_with_site.groupBy(F.col("to_page").alias("page_id")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("from_page", precision)).alias(
            "approx_pages"
        ),
        F.hll_sketch_estimate(F.hll_sketch_agg("site", precision)).alias(
            "approx_sites"
        ),
    )
