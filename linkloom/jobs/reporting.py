"""Reporting jobs over stored link and rank tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from linkloom.jobs.ranking import LINK_TABLE, RANK_TABLE
from linkloom.operators import rank_reports
from linkloom.operators.rank_reports import TOP_PAGES
from linkloom.sources.schemas import LINKS, RANKING_SCHEMA, RANKS_SCHEMA
from linkloom.sources.tables import Table, validate_tables, publish

PREVIEW_ROWS = 10


def preview_links(links: Table, count: int = PREVIEW_ROWS) -> DataFrame:
    """Preview up to `count` arbitrary rows of a link table."""
    return links.read(LINKS).limit(count)


def report_top_pages(ranks: Table, count: int = TOP_PAGES) -> DataFrame:
    """Report the top pages by published rank."""
    return rank_reports.get_top_pages(ranks.read(RANKS_SCHEMA), count)


def report_inlinks(ranks: Table, links: Table, count: int = TOP_PAGES) -> DataFrame:
    """Report the top pages by published rank, with their inlink counts."""
    return rank_reports.get_top_pages_with_inlinks(
        _read_ranks_with_inlinks(ranks, links), count
    )


def report_average_ranks(ranks: Table, links: Table) -> DataFrame:
    """Report the average published rank by inlink count."""
    return rank_reports.average_rank_by_inlinks(_read_ranks_with_inlinks(ranks, links))


def report_sql(ranks: Table, links: Table, statement: str) -> DataFrame:
    """Run a custom Spark SQL statement against the `pagerank_results` and `page_links` views."""
    ranks_df = ranks.read(RANKS_SCHEMA)
    ranks_df.createOrReplaceTempView(RANK_TABLE)
    links.read(LINKS).createOrReplaceTempView(LINK_TABLE)
    return ranks_df.sparkSession.sql(statement)


def export_ranking(ranks: Table, destination: Table) -> int:
    """Export all published ranks in sorted order, with their positions and cumulative shares."""
    validate_tables(ranks=ranks, destination=destination)
    return write_ranking(ranks.read(RANKS_SCHEMA), destination)


def write_ranking(ranks: DataFrame, destination: Table) -> int:
    """Write all pages, sorted by `place` across files in filename order."""
    return publish(
        rank_reports.ranking(ranks).sortWithinPartitions("place"),
        destination,
        RANKING_SCHEMA,
    )


def _read_ranks_with_inlinks(ranks: Table, links: Table) -> DataFrame:
    return rank_reports.with_inlinks(ranks.read(RANKS_SCHEMA), links.read(LINKS))
