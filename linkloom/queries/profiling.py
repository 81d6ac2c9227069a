"""Queries that profile a link table's size, data quality and skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import profile, range_plans
from linkloom.sources.crawl import Crawl


def link_table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the link table's key range, size, data quality and dangling pages in one row.

    A cheap check before an expensive run: null endpoints and duplicates suggest a faulty load, and
    `dangling_pages` indicates how much rank will leak.
    """
    return profile.profile_link_table(Crawl(spark, folder).links)


def link_range_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return equal-width source key ranges for a partitioned read, with their row counts.

    Shows in advance whether the read would be skewed across its readers (at most ten). Empty
    ranges are included.
    """
    return range_plans.plan_equal_width_ranges(Crawl(spark, folder).links, "from_page")


def balanced_key_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return source key ranges with approximately equal row counts.

    Use this when `link_range_plan` is skewed. Returns the same columns, with up to ten non-empty
    ranges.
    """
    return range_plans.plan_balanced_ranges(Crawl(spark, folder).links, "from_page")


def page_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's out-degree and in-degree.

    `out_links` and `in_links` count rows, while `distinct_targets` and `distinct_sources` count
    pages. A large gap between the two suggests template links or a batch loaded twice.
    """
    return profile.degrees(Crawl(spark, folder).links)


def degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the in-degree and out-degree distributions.

    Summarizes the graph's skew. For each `direction` and `degree`, `share_at_least` is the fraction
    of pages with at least that many links.
    """
    return profile.compute_degree_histogram(Crawl(spark, folder).links)


def inlink_power_law_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a power law to the in-degree distribution, returning the exponent and goodness of fit.

    Useful for checking that a synthetic graph has realistic skew. Returns one row per tail cutoff
    `min_links`; a small `max_gap` means that `alpha` fits well.
    """
    return profile.fit_power_law(Crawl(spark, folder).links)


def catalog_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the link graph with the page catalog.

    Explains why a catalog page has no rank or only the minimum, and finds linked pages missing from
    the catalog. Returns `page_id`, `site_id` and `status` ('unregistered', 'unranked', 'orphan' or
    'linked').
    """
    crawl = Crawl(spark, folder)
    return profile.compute_catalog_coverage(crawl.links, crawl.catalog)


def heavy_link_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find the source and target keys that each account for at least 0.1% of all links.

    These hot keys would overload a task in a naive join. Returns `side`, `page_id` and
    `approx_links`, which is exact in the current implementation.
    """
    return profile.find_heavy_keys(Crawl(spark, folder).links).withColumnRenamed(
        "links", "approx_links"
    )


def approx_referring_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct pages and sites that link to each page.

    Distinct referring sites are harder to fake than raw link counts. Returns `approx_pages` and
    `approx_sites` for each page with an in-link from another page.
    """
    crawl = Crawl(spark, folder)
    return profile.estimate_referrers(crawl.links, crawl.catalog)
