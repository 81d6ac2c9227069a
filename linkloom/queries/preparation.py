"""Queries that load, clean, merge and shard link tables, and plan the next crawl."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from linkloom.jobs import crawling, loading, maintenance
from linkloom.operators.fetches import extract_fetched_links, resolve_redirect_chains
from linkloom.operators.pagerank import pagerank
from linkloom.sources import schemas
from linkloom.sources.crawl import Crawl
from linkloom.sources.locations import Workspace
from linkloom.sources.tables import publish

PLANNING_DATE = date(2025, 3, 31)


def load_link_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Load text edge lists into a link table and return the load status of each line.

    A malformed line must not fail the load or be dropped silently. Each line gets a `status`, and
    rejected lines are quarantined with their file name and raw text.
    """
    source = Crawl(spark, folder).line_table
    workspace = Workspace(spark, "lines")
    return loading.load_lines(
        source, workspace.table("links"), workspace.table("quarantine")
    )


def clean_links(spark: SparkSession, folder: str) -> DataFrame:
    """Write deduplicated links, excluding null endpoints and self-links.

    Produces a simple graph for downstream tools, with the duplicate count kept in `copies` as a
    weight. Rejected rows are quarantined with a reason.
    """
    source = Crawl(spark, folder).link_table
    workspace = Workspace(spark, "clean")
    loading.store_clean_links(
        source, workspace.table("links"), workspace.table("quarantine")
    )
    return workspace.table("links").read(schemas.COUNTED_LINKS_SCHEMA)


def export_links_int32(spark: SparkSession, folder: str) -> DataFrame:
    """Write the links with 32-bit ids, quarantining rows that are out of range.

    For consumers whose schema requires 32-bit ids. Integer overflow would link the wrong pages, so
    such rows are quarantined instead. Nulls and duplicates are preserved.
    """
    source = Crawl(spark, folder).link_table
    workspace = Workspace(spark, "int32")
    loading.store_as_int32(
        source, workspace.table("links"), workspace.table("quarantine")
    )
    return workspace.table("links").read(schemas.LINKS_INT32)


def renumber_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the links with dense, zero-based page indexes alongside the original ids.

    Matrix and array tools need contiguous ids. The indexes preserve id order, and the mapping is
    also written so that results can be mapped back.
    """
    source = Crawl(spark, folder).link_table
    workspace = Workspace(spark, "renumbered")
    loading.store_renumbered(
        source, workspace.table("links"), workspace.table("indexes")
    )
    return workspace.table("links").read(schemas.RENUMBERED_LINKS_SCHEMA)


def resolve_fetched_links(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the URLs found on fetched pages to links between page ids.

    Maps the fetch log to the link table's format. Returns one row per `fetch_id` and `link_index`;
    `to_page` is null if the URL is not in the catalog.
    """
    crawl = Crawl(spark, folder)
    return extract_fetched_links(crawl.fetches, crawl.catalog)


def resolve_redirects(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each redirect chain to its final page, or flag it as a loop.

    Allows links to point directly to `final_page`, regardless of the number of `hops`. Only a
    page's latest fetch determines whether it redirects.
    """
    return resolve_redirect_chains(Crawl(spark, folder).fetches)


def merge_link_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge link additions and removals into a stored copy of the link table.

    The latest change per pair takes precedence, so merging a batch is idempotent. Invalid changes
    are quarantined. Returns the stored pairs with their `copies`.
    """
    crawl = Crawl(spark, folder)
    workspace = Workspace(spark, "merged")
    target = workspace.versioned("links")
    maintenance.store_links(crawl.link_table, target)
    maintenance.merge_changes(target, crawl.change_table, workspace.table("quarantine"))
    return target.read(schemas.COUNTED_LINKS_SCHEMA)


def merge_recrawled_links(spark: SparkSession, folder: str) -> DataFrame:
    """Replace recrawled pages' out-links with the latest fetched ones, in a copy of the link table.

    A fetch is a full snapshot of a page's links, so it also reveals deletions. A page that no
    longer exists loses all its out-links. Returns the stored pairs with their `copies`.
    """
    crawl = Crawl(spark, folder)
    target = Workspace(spark, "recrawled").versioned("links")
    maintenance.store_links(crawl.link_table, target)
    maintenance.merge_recrawl(target, crawl.fetch_table, crawl.catalog_table)
    return target.read(schemas.COUNTED_LINKS_SCHEMA)


def link_validity_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write each link's validity periods as an SCD Type 2 history table.

    Filter on `valid_from` and `valid_to` for a point-in-time view of the graph. A null start means
    that the link predates the change feed, and a null end means that it still exists.
    """
    crawl = Crawl(spark, folder)
    history = Workspace(spark, "periods").table("link_history")
    maintenance.store_link_history(crawl.link_table, crawl.change_table, history)
    return history.read(schemas.LINK_PERIODS_SCHEMA)


def merge_duplicate_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate catalog pages by normalized URL and write their merged links.

    A page with several ids has its rank split among them. Returns the stored pairs with their
    `copies` and `moved_links`, the number of copies with a remapped endpoint.
    """
    crawl = Crawl(spark, folder)
    workspace = Workspace(spark, "merged-pages")
    outputs = [workspace.table(name) for name in ("links", "catalog", "mapping")]
    loading.merge_pages(crawl.link_table, crawl.catalog_table, *outputs)
    return workspace.table("links").read(schemas.MERGED_LINKS_SCHEMA)


def shard_link_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Write the links to ten balanced shards that co-locate linked pages.

    Propagating rank over a cross-shard link requires network transfer. Returns each page's
    `shard_id`, its `out_links`, and how many of those cross shards (`cut_links`).
    """
    crawl = Crawl(spark, folder)
    workspace = Workspace(spark, "shards")
    outputs = workspace.table("links"), workspace.table("mapping")
    return loading.store_shards(crawl.link_table, crawl.catalog_table, *outputs)


def diff_link_crawls(spark: SparkSession, folder: str) -> DataFrame:
    """Diff the links against a second, partial crawl and write the changes.

    A missing link is 'removed' only if the new crawl saw its source; otherwise it is 'unvisited'.
    Returns every pair with its `old_copies`, `new_copies` and `status`.
    """
    crawl = Crawl(spark, folder)
    changes = Workspace(spark, "diff").table("changes")
    return crawling.diff_crawls(crawl.link_table, crawl.line_table, changes)


def plan_next_crawl(
    spark: SparkSession, folder: str, today: date = PLANNING_DATE
) -> DataFrame:
    """Write the next crawl queue, prioritizing pages by rank and staleness.

    A page's `priority` is its rank times its `age_days`. Each site is limited to ten pages per
    `crawl_round`, and `place` gives the fetch order.
    """
    crawl = Crawl(spark, folder)
    workspace = Workspace(spark, "queue")
    rank_table = workspace.table("ranks")
    queue_table = workspace.table("queue")
    publish(pagerank(crawl.links), rank_table, schemas.RANKS_SCHEMA)
    crawling.plan_crawl(
        rank_table, crawl.catalog_table, crawl.fetch_table, queue_table, today
    )
    return queue_table.read(schemas.CRAWL_QUEUE_SCHEMA)
