"""Jobs that schedule crawls and ingest their results."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from linkloom.operators.cleaning import parse_lines
from linkloom.operators.recrawling import (
    REQUESTS_PER_ROUND,
    derive_link_changes,
    compare_crawls,
    build_crawl_queue,
)
from linkloom.plans.lineage import materialize_to_parquet
from linkloom.sources import schemas
from linkloom.sources.tables import Table, validate_tables, publish


def plan_crawl(
    ranks: Table,
    catalog: Table,
    fetches: Table,
    queue: Table,
    today: date,
    requests_per_round: int = REQUESTS_PER_ROUND,
) -> int:
    """Overwrite the crawl queue, sorted by `place` across files in filename order."""
    validate_tables(ranks=ranks, catalog=catalog, fetches=fetches, queue=queue)
    queue_df = build_crawl_queue(
        ranks.read(schemas.RANKS_SCHEMA),
        catalog.read(schemas.CATALOG_SCHEMA),
        fetches.read(schemas.FETCHES_SCHEMA),
        today,
        requests_per_round,
    )
    return publish(
        queue_df.sortWithinPartitions("place"), queue, schemas.CRAWL_QUEUE_SCHEMA
    )


def diff_crawls(links: Table, lines: Table, changes: Table) -> DataFrame:
    """Diff the link table against a partial crawl's text lines and write the link changes."""
    validate_tables(links=links, lines=lines, changes=changes)
    crawled_links = materialize_to_parquet(
        parse_lines(lines.read(schemas.LINES_SCHEMA)).select(schemas.LINKS.names)
    )
    crawl_diff = materialize_to_parquet(
        compare_crawls(links.read(schemas.LINKS), crawled_links)
    )
    publish(derive_link_changes(crawl_diff), changes, schemas.LINK_EDITS_SCHEMA)
    return crawl_diff
