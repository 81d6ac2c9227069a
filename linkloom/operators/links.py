"""Views of a link table, which has one `(from_page, to_page)` row per link found."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.plans.skew import LookupTable, lookup

ENDPOINT_COLUMNS = ["from_page", "to_page"]


def has_both_endpoints() -> Column:
    """Return a predicate that is true when both endpoints are non-null."""
    return F.col("from_page").isNotNull() & F.col("to_page").isNotNull()


def is_self_link() -> Column:
    """Return a predicate that is true when the source and target are the same page."""
    return F.col("from_page") == F.col("to_page")


def select_complete_links(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select rows with both endpoints, casting ids to long. Keeps duplicates and self-links."""
    return df.select(
        *[F.col(endpoint).cast("long") for endpoint in ENDPOINT_COLUMNS], *extra_columns
    ).where(has_both_endpoints())


def count_links_by_pair(df: DataFrame) -> DataFrame:
    """Return one row per linked pair, with its link count in `copies`."""
    return (
        select_complete_links(df)
        .groupBy(*ENDPOINT_COLUMNS)
        .agg(F.count("*").alias("copies"))
    )


def to_simple_links(df: DataFrame) -> DataFrame:
    """Deduplicate links and drop self-links."""
    return select_complete_links(df).where(~is_self_link()).distinct()


def to_undirected_links(df: DataFrame) -> DataFrame:
    """Return distinct undirected links with the smaller id first, excluding self-links."""
    links = select_complete_links(df).where(~is_self_link())
    return links.select(
        F.least(*ENDPOINT_COLUMNS).alias("from_page"),
        F.greatest(*ENDPOINT_COLUMNS).alias("to_page"),
    ).distinct()


def reverse_links(links: DataFrame) -> DataFrame:
    """Swap the source and target of each link."""
    return links.withColumns(
        {"from_page": F.col("to_page"), "to_page": F.col("from_page")}
    )


def with_reversed_links(links: DataFrame) -> DataFrame:
    """Emit each link in both directions in a single pass, flagging reversed rows with `turned`."""
    source = F.col("from_page")
    target = F.col("to_page")
    is_reversed = F.col("turned")
    return links.withColumn("turned", F.explode(F.lit([False, True]))).withColumns(
        {
            "from_page": F.when(is_reversed, target).otherwise(source),
            "to_page": F.when(is_reversed, source).otherwise(target),
        }
    )


def explode_endpoints(links: DataFrame) -> DataFrame:
    """Explode each link into one row per endpoint, adding `page_id` and an `is_source` flag."""
    endpoints = links.select(
        "*", F.posexplode(F.array(*ENDPOINT_COLUMNS)).alias("_end", "page_id")
    )
    return endpoints.withColumn("is_source", F.col("_end") == 0).drop("_end")


def sum_outgoing(value: Column) -> Column:
    """Sum `value` over a page's out-links. Use on the output of `explode_endpoints`."""
    return F.sum(F.when(F.col("is_source"), value).otherwise(0))


def sum_incoming(value: Column) -> Column:
    """Sum `value` over a page's in-links. Use on the output of `explode_endpoints`."""
    return F.sum(F.when(~F.col("is_source"), value).otherwise(0))


def get_linked_pages(df: DataFrame) -> DataFrame:
    """Return each distinct `page_id` that appears as a link source or target."""
    return explode_endpoints(select_complete_links(df)).select("page_id").distinct()


def link_counts(df: DataFrame) -> DataFrame:
    """Count `out_links` and `in_links` per `page_id`. A self-link counts in both."""
    return (
        explode_endpoints(select_complete_links(df))
        .groupBy("page_id")
        .agg(
            sum_outgoing(F.lit(1)).alias("out_links"),
            sum_incoming(F.lit(1)).alias("in_links"),
        )
    )


def inlink_counts(df: DataFrame) -> DataFrame:
    """Count `in_links` per `page_id`, for pages with at least one in-link."""
    by_target = select_complete_links(df).groupBy(F.col("to_page").alias("page_id"))
    return by_target.agg(F.count("*").alias("in_links"))


def rename_for_endpoint(pages: DataFrame, side: str) -> DataFrame:
    """Prefix a per-page table's columns for one endpoint, e.g. `to_page` and `to_site`."""
    return pages.toDF(
        *[f"{side}_{name.replace('page_id', 'page')}" for name in pages.columns]
    )


def join_endpoint_attributes(
    links: DataFrame, pages: DataFrame | LookupTable, how: str = "inner"
) -> DataFrame:
    """Join a per-page table on both endpoints, adding `from_<column>` and `to_<column>`."""
    page_lookup = pages if isinstance(pages, LookupTable) else LookupTable.of(pages)
    enriched = links
    for side in ("from", "to"):
        endpoint_lookup = LookupTable(
            rename_for_endpoint(page_lookup.rows, side), page_lookup.num_bytes
        )
        enriched = lookup(enriched, endpoint_lookup, f"{side}_page", how, skew_of=links)
    return enriched


def get_page_sites(catalog: DataFrame) -> DataFrame:
    """Return `page_id` and `site` for the catalog pages that belong to a site."""
    return catalog.select("page_id", F.col("site_id").alias("site")).dropna()
