"""Streaming jobs that read a feed's Parquet files from a landing directory.

Without `every`, a job processes all available files and exits, which suits scheduled runs. With a
trigger interval such as '1 minute', it keeps running. In both modes it resumes from the checkpoint
in `folder` and processes any backlog in micro-batches of up to `files_per_batch` files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from linkloom.sources.schemas import CHANGES_SCHEMA, FETCHES_SCHEMA, LINKS
from linkloom.sources.tables import FILES_PER_BATCH, ParquetTable, Table
from linkloom.streaming.ingest import ChangeIngest
from linkloom.streaming.live_graph import LiveInlinkCounts, LiveLinks, LiveRanks
from linkloom.streaming.monitors import (
    MIN_SOURCES,
    LOOKBACK_DAYS,
    DeadLinkAlerts,
    HourlyChurn,
    LinkBursts,
)
from linkloom.streaming.outages import PageOutages


def ingest_changes(
    changes: ParquetTable,
    folder: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest the change feed into a table with exactly-once semantics."""
    job = ChangeIngest(changes.spark, folder)
    return job.run(changes.stream(CHANGES_SCHEMA, files_per_batch), every=every)


def watch_churn(
    changes: ParquetTable,
    folder: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count link additions and removals per hour."""
    job = HourlyChurn(changes.spark, folder)
    return job.run(changes.stream(CHANGES_SCHEMA, files_per_batch), every=every)


def watch_bursts(
    changes: ParquetTable,
    folder: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    least_sources: int = MIN_SOURCES,
) -> DataFrame:
    """Alert on pages that gain links from many source pages within an hour."""
    job = LinkBursts(changes.spark, folder, least_sources)
    return job.run(changes.stream(CHANGES_SCHEMA, files_per_batch), every=every)


def watch_dead_links(
    changes: ParquetTable,
    fetches: ParquetTable,
    folder: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Alert on new links to pages that were recently detected as dead."""
    streams = changes.stream(CHANGES_SCHEMA, files_per_batch), fetches.stream(
        FETCHES_SCHEMA, files_per_batch
    )
    return DeadLinkAlerts(changes.spark, folder, lookback_days).run(
        *streams, every=every
    )


def watch_outages(
    fetches: ParquetTable,
    folder: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain a table of outage intervals per page."""
    job = PageOutages(fetches.spark, folder)
    return job.run(fetches.stream(FETCHES_SCHEMA, files_per_batch), every=every)


def follow_links(
    links: Table,
    changes: ParquetTable,
    folder: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain a table of the current links."""
    job = LiveLinks(changes.spark, folder, links.read(LINKS))
    return job.run(changes.stream(CHANGES_SCHEMA, files_per_batch), every=every)


def follow_inlinks(
    links: Table,
    changes: ParquetTable,
    folder: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the current links and the number of pages linking to each page."""
    job = LiveInlinkCounts(changes.spark, folder, links.read(LINKS))
    return job.run(changes.stream(CHANGES_SCHEMA, files_per_batch), every=every)


def follow_ranks(
    links: Table,
    changes: ParquetTable,
    folder: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the current links and publish updated ranks after each micro-batch."""
    job = LiveRanks(changes.spark, folder, links.read(LINKS))
    return job.run(changes.stream(CHANGES_SCHEMA, files_per_batch), every=every)
