"""Jobs that keep stored links and published ranks up to date.

Links are stored in a versioned table with one row per page pair and a `copies` count. A merge
reads the current version and commits the next, so a failed merge leaves the table unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.jobs.loading import SplitReport
from linkloom.operators.changes import apply_changes, invalid_changes, validity_periods
from linkloom.operators.fetches import apply_recrawl
from linkloom.operators.links import select_complete_links, count_links_by_pair
from linkloom.operators.matrix import LinkMatrix
from linkloom.operators.pagerank import validate_parameters, rank_graph
from linkloom.operators.rank_updates import (
    WARM_START_ITERATIONS,
    warm_start_ranks,
    compute_ranks_as_of,
    measure_staleness,
)
from linkloom.sources import schemas
from linkloom.sources.tables import ParquetTable, Table, validate_tables, publish
from linkloom.sources.versioned import VersionedTable


def store_links(source: Table, stored: VersionedTable) -> int:
    """Initialize the versioned link table from a raw link table."""
    validate_tables(source=source, stored=stored)
    return publish(
        count_links_by_pair(source.read(schemas.LINKS)),
        stored,
        schemas.COUNTED_LINKS_SCHEMA,
    )


def merge_changes(
    stored: VersionedTable, changes: Table, quarantine: Table
) -> SplitReport:
    """Idempotently merge a batch of inserts, updates and deletes into the stored links."""
    validate_tables(stored=stored, changes=changes, quarantine=quarantine)
    batch = changes.read(schemas.CHANGES_SCHEMA)
    quarantined_rows = publish(
        invalid_changes(batch), quarantine, schemas.REJECTED_CHANGES_SCHEMA
    )
    merged = apply_changes(stored.read(schemas.COUNTED_LINKS_SCHEMA), batch)
    return SplitReport(
        publish(merged, stored, schemas.COUNTED_LINKS_SCHEMA), quarantined_rows
    )


def merge_recrawl(stored: VersionedTable, fetches: Table, catalog: Table) -> int:
    """Idempotently replace the stored outlinks of each recrawled page."""
    validate_tables(stored=stored, fetches=fetches, catalog=catalog)
    merged = apply_recrawl(
        stored.read(schemas.COUNTED_LINKS_SCHEMA),
        fetches.read(schemas.FETCHES_SCHEMA),
        catalog.read(schemas.CATALOG_SCHEMA),
    )
    return publish(merged, stored, schemas.COUNTED_LINKS_SCHEMA)


def rank_stored_links(stored: VersionedTable, published: Table) -> int:
    """Run PageRank on the latest version of the stored links and publish the ranks."""
    validate_tables(stored=stored, published=published)
    graph = LinkMatrix.of_counted(stored.read(schemas.COUNTED_LINKS_SCHEMA))
    return publish(rank_graph(graph), published, schemas.RANKS_SCHEMA)


def check_ranks(source: Table, changes: Table, published: Table) -> DataFrame:
    """Measure the staleness of the published ranks after the changes, using a single iteration."""
    return measure_staleness(
        _build_updated_graph(source, changes), published.read(schemas.RANKS_SCHEMA)
    )


def refresh_ranks(
    source: Table, changes: Table, published: VersionedTable
) -> DataFrame:
    """Recompute and publish ranks after the changes. Return `old_rank` and `new_rank` per page."""
    validate_tables(source=source, changes=changes, published=published)
    old_ranks = published.read(schemas.RANKS_SCHEMA).withColumnRenamed(
        "rank", "old_rank"
    )
    publish(
        rank_graph(_build_updated_graph(source, changes)),
        published,
        schemas.RANKS_SCHEMA,
    )
    new_ranks = published.read(schemas.RANKS_SCHEMA).withColumnRenamed(
        "rank", "new_rank"
    )
    return old_ranks.join(new_ranks, "page_id", "full")


def update_ranks(
    source: Table,
    changes: Table,
    published: VersionedTable,
    iterations: int = WARM_START_ITERATIONS,
) -> int:
    """Warm-start PageRank on the updated links from the published ranks, and republish.

    Existing pages are updated, new pages are inserted with `is_new` set, and removed pages deleted.
    """
    validate_parameters(iterations)
    validate_tables(source=source, changes=changes, published=published)
    previous_ranks = published.read(schemas.RANKS_SCHEMA)
    ranks = warm_start_ranks(
        _build_updated_graph(source, changes), previous_ranks, iterations
    )
    return publish(ranks, published, schemas.WARM_START_RANKS_SCHEMA)


def _build_updated_graph(source: Table, changes: Table) -> LinkMatrix:
    links = select_complete_links(source.read(schemas.LINKS))
    return LinkMatrix.build(apply_changes(links, changes.read(schemas.CHANGES_SCHEMA)))


def store_link_history(source: Table, changes: Table, destination: Table) -> int:
    """Write each link's validity periods, for point-in-time queries with `links_as_of`."""
    validate_tables(source=source, changes=changes, destination=destination)
    periods = validity_periods(
        source.read(schemas.LINKS), changes.read(schemas.CHANGES_SCHEMA)
    )
    return publish(periods, destination, schemas.LINK_PERIODS_SCHEMA)


def backfill_ranks(
    source: Table, changes: Table, history: ParquetTable, dates: Sequence[date]
) -> dict[date, int]:
    """Backfill the ranks as of each date, overwriting only the partitions for those dates."""
    validate_tables(source=source, changes=changes, history=history)
    ranks = compute_ranks_as_of(
        source.read(schemas.LINKS), changes.read(schemas.CHANGES_SCHEMA), dates
    )
    stored_rows = {}
    for day in dates:
        daily_ranks = ranks.where(F.col("as_of") == day.isoformat())
        stored_rows[day] = publish(
            daily_ranks, history.partition("as_of", day), schemas.RANKS_SCHEMA
        )
    return stored_rows
