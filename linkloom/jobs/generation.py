"""Jobs that generate synthetic link tables of any size and run end-to-end load tests."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from linkloom.errors import SettingsError
from linkloom.functions.draws import DEFAULT_SEED
from linkloom.jobs.reporting import preview_links, report_average_ranks
from linkloom.operators.generator import (
    MIN_LINKS,
    MAX_LINKS,
    NUM_PAGES,
    generate_power_law_links,
)
from linkloom.operators.pagerank import pagerank
from linkloom.sources.schemas import LINKS, RANKS_SCHEMA, with_id_bits
from linkloom.sources.tables import Table, validate_tables, publish

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Row count and preview rows read back from the destination table."""

    stored_rows: int
    preview: list[Row]


def load_generated_links(
    spark: SparkSession,
    destination: Table,
    num_pages: int = NUM_PAGES,
    least_links: int = MIN_LINKS,
    most_links: int = MAX_LINKS,
    seed: int = DEFAULT_SEED,
    id_bits: int = 32,
) -> LoadReport:
    """Overwrite a link table with a synthetic power-law graph using 32- or 64-bit ids."""
    schema = with_id_bits(LINKS, id_bits)
    if num_pages > 2 ** (id_bits - 1):
        raise SettingsError(f"the ids of {num_pages} pages do not fit {id_bits} bits")
    validate_tables(destination=destination)
    links = generate_power_law_links(spark, num_pages, least_links, most_links, seed)
    stored_rows = publish(links, destination, schema)
    preview = preview_links(destination).collect()
    log.info("some of the stored links: %s", [tuple(link) for link in preview])
    return LoadReport(stored_rows, preview)


def run_load_test(
    spark: SparkSession,
    link_table: Table,
    rank_table: Table,
    num_pages: int = NUM_PAGES,
    seed: int = DEFAULT_SEED,
    id_bits: int = 32,
) -> DataFrame:
    """Write synthetic links and their ranks, then report their average rank by inlink count."""
    validate_tables(links=link_table, ranks=rank_table)
    load_generated_links(spark, link_table, num_pages, seed=seed, id_bits=id_bits)
    publish(pagerank(link_table.read(LINKS)), rank_table, RANKS_SCHEMA)
    return report_average_ranks(rank_table, link_table)
