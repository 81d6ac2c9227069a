"""Queries that run the streaming jobs until all available crawl data is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.plans.lineage import new_work_folder
from linkloom.sources.crawl import Crawl
from linkloom.streaming.ingest import ChangeIngest
from linkloom.streaming.live_graph import LiveInlinkCounts, LiveLinks, LiveRanks
from linkloom.streaming.monitors import DeadLinkAlerts, HourlyChurn, LinkBursts
from linkloom.streaming.outages import PageOutages


def stream_ingest_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each valid change exactly once and flag late arrivals.

    Filters out the feed's duplicate and invalid rows so downstream readers don't have to.
    `is_late` is true if a change took more than a day to arrive.
    """
    job = ChangeIngest(spark, new_work_folder(spark, "ingest"))
    return job.run(Crawl(spark, folder).change_stream)


def stream_hourly_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Count link additions, removals and changed pages per hour.

    A spike indicates that the published ranks are going stale. Changes that arrive more than a day
    late are excluded from the counts and written to a separate table.
    """
    job = HourlyChurn(spark, new_work_folder(spark, "churn"))
    return job.run(Crawl(spark, folder).change_stream)


def stream_link_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Alert on pages that gain links from ten or more pages within an hour.

    Such bursts are an early sign of a spam campaign. The window slides every 15 minutes, and
    each alert contains `window_start`, `page_id` and `num_sources`.
    """
    job = LinkBursts(spark, new_work_folder(spark, "bursts"))
    return job.run(Crawl(spark, folder).change_stream)


def stream_dead_link_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alert on new links to pages that were found dead in the preceding week.

    A broken link is cheapest to fix right after it is added. Emits one alert for each pair of an
    on-time addition and a fetch of its target that returned 404 or 410.
    """
    crawl = Crawl(spark, folder)
    job = DeadLinkAlerts(spark, new_work_folder(spark, "dead-links"))
    return job.run(crawl.change_stream, crawl.fetch_stream)


def stream_page_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a table of page outages, regardless of how late fetch records arrive.

    Distinguishes transient failures from removed pages. An outage is a series of consecutive
    `failed_fetches` (no response or an HTTP error); `recovered_at` is null while it is ongoing.
    """
    job = PageOutages(spark, new_work_folder(spark, "outages"))
    return job.run(Crawl(spark, folder).fetch_stream)


def stream_link_table(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a table of current links, handling out-of-order changes.

    Readers get the current state without replaying the feed. Each pair has a `last_change_id` and
    `last_changed_at`, which are null if it has never changed.
    """
    crawl = Crawl(spark, folder)
    job = LiveLinks(spark, new_work_folder(spark, "live-links"), crawl.links)
    return job.run(crawl.change_stream)


def stream_inlink_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a count of distinct source pages for each changed target.

    The count is a cheap proxy for rank between full runs. Returns `sources_before` and
    `sources_now`; adding a duplicate link changes neither.
    """
    crawl = Crawl(spark, folder)
    job = LiveInlinkCounts(spark, new_work_folder(spark, "live-counts"), crawl.links)
    return job.run(crawl.change_stream)


def stream_rank_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each micro-batch of changes, then recompute and publish the ranks.

    Intended for consumers that cannot wait for a scheduled run. Returns the last published
    `page_id` and `rank`, which are independent of micro-batch boundaries.
    """
    crawl = Crawl(spark, folder)
    job = LiveRanks(spark, new_work_folder(spark, "live-ranks"), crawl.links)
    return job.run(crawl.change_stream)
