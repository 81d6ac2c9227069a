"""Derive links, redirects, outages and dead pages from the crawler's fetch log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.text import strip_fragment
from linkloom.operators.links import (
    ENDPOINT_COLUMNS,
    select_complete_links,
    count_links_by_pair,
    join_endpoint_attributes,
)
from linkloom.plans.lineage import (
    materialize,
    attach_observation,
    materialize_to_parquet,
)
from linkloom.plans.ordering import with_running_totals
from linkloom.plans.skew import latest_per_key, lookup

# HTTP status codes used to classify fetches.
HTTP_OK = 200
REDIRECT_STATUSES = (301, 302, 307, 308)
GONE_STATUSES = (404, 410)
MIN_ERROR_STATUS = 400

FETCH_ORDER = ["fetched_at", "fetch_id"]


def get_latest_fetches(fetches: DataFrame, *columns: str) -> DataFrame:
    """Return `page_id` and the given columns from each page's latest fetch."""
    projected = fetches.select("page_id", *FETCH_ORDER, *columns)
    return latest_per_key(projected, ["page_id"], FETCH_ORDER).drop(*FETCH_ORDER)


def find_dead_pages(fetches: DataFrame) -> DataFrame:
    """Return the pages whose latest fetch has status 404 or 410."""
    latest = get_latest_fetches(fetches, "http_status")
    return latest.where(F.col("http_status").isin(*GONE_STATUSES)).select("page_id")


def outages(fetches: DataFrame) -> DataFrame:
    """Return one row per maximal run of a page's consecutive failed fetches.

    A fetch fails if it gets no response or an error status. `fetches` must be deduplicated.
    `recovered_at` is the time of the page's next fetch after the run, or null if there is none.
    """
    is_failure = F.coalesce(F.col("http_status") >= MIN_ERROR_STATUS, F.lit(True))
    success_flag = (~is_failure).cast("long")
    # Gaps and islands: a run of failures and the success ending it share a count of prior successes.
    with_success_counts = with_running_totals(
        fetches, FETCH_ORDER, ["page_id"], successes=success_flag
    )
    return (
        with_success_counts.groupBy(
            "page_id", (F.col("successes") - success_flag).alias("run")
        )
        .agg(
            F.min_by("fetch_id", F.struct(*FETCH_ORDER)).alias("first_fetch_id"),
            F.min("fetched_at").alias("started_at"),
            F.count_if(is_failure).alias("failed_fetches"),
            F.max(F.when(~is_failure, F.col("fetched_at"))).alias("recovered_at"),
        )
        .where("failed_fetches > 0")
        .drop("run")
    )


def resolve_hrefs(links: DataFrame, catalog: DataFrame, how: str = "left") -> DataFrame:
    """Resolve `href` to `to_page`, the lowest page id in the catalog with exactly that URL.

    The fragment is stripped; nothing else is normalised.
    """
    url_lookup = (
        catalog.dropna(subset="url")
        .groupBy("url")
        .agg(F.min("page_id").alias("to_page"))
    )
    links_with_url = links.withColumn("url", strip_fragment(F.col("href"))).drop("href")
    return lookup(links_with_url, url_lookup, "url", how).drop("url")


def extract_fetched_links(fetches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per link in each successful fetch. `to_page` is null for unknown URLs."""
    raw_links = fetches.where(F.col("http_status") == HTTP_OK).select(
        "fetch_id",
        F.col("page_id").alias("from_page"),
        F.posexplode("out_links.href").alias("link_index", "href"),
    )
    resolved_links = resolve_hrefs(raw_links, catalog)
    return resolved_links.select("fetch_id", "link_index", *ENDPOINT_COLUMNS).distinct()


def apply_recrawl(
    link_counts: DataFrame, fetches: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Replace each recrawled page's out-links in a table of pairs and their `copies`.

    A fetch is used only if the page was gone or was parsed successfully. Nofollow links and links
    to unknown URLs are dropped.
    """
    status = F.col("http_status")
    is_conclusive = status.isin(*GONE_STATUSES) | (
        (status == HTTP_OK) & F.col("out_links").isNotNull()
    )
    recrawled = materialize(
        get_latest_fetches(fetches.where(is_conclusive), "http_status", "out_links")
    )
    recrawled = recrawled.withColumnRenamed("page_id", "from_page")
    followable_links = (
        recrawled.where(status == HTTP_OK)
        .select("from_page", F.inline("out_links"))
        .where(~F.col("nofollow").eqNullSafe(True))
        .select("from_page", "href")
    )
    unchanged_counts = lookup(
        link_counts, recrawled.select("from_page"), "from_page", "left_anti"
    )
    return unchanged_counts.unionByName(
        count_links_by_pair(resolve_hrefs(followable_links, catalog, "inner"))
    )


def resolve_redirect_chains(fetches: DataFrame) -> DataFrame:
    """Return each redirecting page's `final_page` and the number of `hops` to reach it.

    If the chain runs into a loop, both are null and `in_loop` is true.

    Uses pointer jumping, so a chain of length n takes about log2(n) iterations. While any
    terminating chain is unresolved, every iteration resolves at least one page. The pages left
    after an iteration without progress are therefore exactly those that lead into loops.
    """
    chains = (
        get_latest_fetches(fetches, "http_status", "redirect_to")
        .where(
            F.col("http_status").isin(*REDIRECT_STATUSES)
            & F.col("redirect_to").isNotNull()
        )
        .select("page_id", F.col("redirect_to").alias("target"))
        .withColumns({"hops": F.lit(1).cast("long"), "arrived": F.lit(False)})
    )
    chains = materialize_to_parquet(chains)
    num_resolved = 0
    while True:
        next_targets = chains.toDF("target", "next_target", "next_hops", "next_arrived")
        updated_chains = lookup(chains, next_targets, "target", "left").select(
            "page_id",
            F.coalesce("next_target", "target").alias("target"),
            (F.col("hops") + F.coalesce("next_hops", F.lit(0))).alias("hops"),
            F.coalesce("next_arrived", F.lit(True)).alias("arrived"),
        )
        updated_chains, observation = attach_observation(
            updated_chains, arrived=F.count_if("arrived"), pages=F.count("*")
        )
        chains = materialize_to_parquet(updated_chains)
        previous_num_resolved = num_resolved
        num_resolved = observation.get["arrived"]
        if num_resolved in (previous_num_resolved, observation.get["pages"]):
            break
    return chains.select(
        "page_id",
        F.when(F.col("arrived"), F.col("target")).alias("final_page"),
        F.when(F.col("arrived"), F.col("hops")).cast("int").alias("hops"),
        (~F.col("arrived")).alias("in_loop"),
    )


def follow_redirects(links: DataFrame, fetches: DataFrame) -> DataFrame:
    """Replace each link's target with the final page of its redirect chain.

    Links from redirecting pages and links into a redirect loop are dropped.
    """
    destinations = resolve_redirect_chains(fetches).select(
        "page_id", "final_page", "in_loop"
    )
    return (
        join_endpoint_attributes(select_complete_links(links), destinations, "left")
        .where(F.col("from_in_loop").isNull() & ~F.col("to_in_loop").eqNullSafe(True))
        .select("from_page", F.coalesce("to_final_page", "to_page").alias("to_page"))
    )
