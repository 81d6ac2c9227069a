"""Jobs that prepare link tables. Invalid rows are quarantined, never dropped."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.draws import DEFAULT_SEED
from linkloom.operators.cleaning import (
    LOADED,
    SKIPPED,
    assign_dense_indexes,
    find_duplicate_pages,
    fits_int32,
    remap_links_to_survivors,
    parse_lines,
    find_invalid_links,
    with_indexes,
)
from linkloom.operators.links import ENDPOINT_COLUMNS, count_links_by_pair, is_self_link
from linkloom.operators.matrix import LinkMatrix
from linkloom.operators.shards import (
    NUM_SHARDS,
    assign_shards,
    count_cut_links_by_page,
    with_shard_ids,
    build_affinity_matrix,
)
from linkloom.plans.lineage import materialize_to_parquet
from linkloom.sources import schemas
from linkloom.sources.tables import (
    ParquetTable,
    Table,
    validate_tables,
    publish,
    verify_count,
)


@dataclass(frozen=True)
class SplitReport:
    """Row counts written to the destination and quarantine tables."""

    stored_rows: int
    quarantined_rows: int


def load_lines(source: Table, destination: Table, quarantine: Table) -> DataFrame:
    """Load text lines into a link table and return every line with its `status`.

    The source is a table of lines or a `TextFolder`.
    """
    validate_tables(source=source, destination=destination, quarantine=quarantine)
    parsed = materialize_to_parquet(parse_lines(source.read(schemas.LINES_SCHEMA)))
    status = F.col("status")
    publish(
        parsed.where(~status.isin(LOADED, SKIPPED)),
        quarantine,
        schemas.REJECTED_LINES_SCHEMA,
    )
    publish(parsed.where(status == LOADED), destination, schemas.LINKS)
    return parsed.drop("raw_line")


def store_clean_links(
    source: Table, destination: Table, quarantine: Table
) -> SplitReport:
    """Write deduplicated links with their `copies` counts, excluding self-links."""
    validate_tables(source=source, destination=destination, quarantine=quarantine)
    links = source.read(schemas.LINKS)
    quarantined_rows = publish(
        find_invalid_links(links), quarantine, schemas.REJECTED_LINKS_SCHEMA
    )
    stored_rows = publish(
        count_links_by_pair(links.where(~is_self_link())),
        destination,
        schemas.COUNTED_LINKS_SCHEMA,
    )
    total_copies = (
        destination.read(schemas.COUNTED_LINKS_SCHEMA).agg(F.sum("copies")).first()[0]
        or 0
    )
    verify_count(
        "clean and quarantined links",
        total_copies + quarantined_rows,
        source.count(schemas.LINKS),
    )
    return SplitReport(stored_rows, quarantined_rows)


def store_as_int32(source: Table, destination: Table, quarantine: Table) -> SplitReport:
    """Write links with 32-bit ids. Rows that do not fit are quarantined with their original ids."""
    validate_tables(source=source, destination=destination, quarantine=quarantine)
    links = source.read(schemas.LINKS)
    quarantined_rows = publish(
        links.where(~fits_int32(*ENDPOINT_COLUMNS)), quarantine, schemas.LINKS
    )
    stored_rows = publish(
        links.where(fits_int32(*ENDPOINT_COLUMNS)), destination, schemas.LINKS_INT32
    )
    verify_count(
        "stored and quarantined links",
        stored_rows + quarantined_rows,
        source.count(schemas.LINKS),
    )
    return SplitReport(stored_rows, quarantined_rows)


def store_renumbered(source: Table, destination: Table, mapping: Table) -> int:
    """Assign dense zero-based page indexes, and write the mapping and the links with both ids."""
    validate_tables(source=source, destination=destination, mapping=mapping)
    links = LinkMatrix.build(source.read(schemas.LINKS))
    publish(assign_dense_indexes(links), mapping, schemas.PAGE_INDEXES_SCHEMA)
    renumbered = with_indexes(links, mapping.read(schemas.PAGE_INDEXES_SCHEMA))
    return publish(renumbered, destination, schemas.RENUMBERED_LINKS_SCHEMA)


def merge_pages(
    links: Table,
    catalog: Table,
    merged_links: Table,
    merged_catalog: Table,
    mapping: Table,
) -> int:
    """Deduplicate pages by URL and write the id mapping, merged catalog and remapped links."""
    outputs = {
        "merged_links": merged_links,
        "merged_catalog": merged_catalog,
        "mapping": mapping,
    }
    validate_tables(links=links, catalog=catalog, **outputs)
    catalog_df = catalog.read(schemas.CATALOG_SCHEMA)
    publish(find_duplicate_pages(catalog_df), mapping, schemas.MERGED_PAGES_SCHEMA)
    duplicates = mapping.read(schemas.MERGED_PAGES_SCHEMA)
    publish(
        catalog_df.join(duplicates, "page_id", "anti"),
        merged_catalog,
        schemas.CATALOG_SCHEMA,
    )
    remapped_links = remap_links_to_survivors(links.read(schemas.LINKS), duplicates)
    return publish(remapped_links, merged_links, schemas.MERGED_LINKS_SCHEMA)


def store_shards(
    links: Table,
    catalog: Table,
    destination: ParquetTable,
    mapping: Table,
    num_shards: int = NUM_SHARDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write the page-to-shard mapping and the links partitioned by source page shard.

    Returns each page with its shard and its number of outgoing cross-shard links.
    """
    validate_tables(
        links=links, catalog=catalog, destination=destination, mapping=mapping
    )
    affinity_matrix = build_affinity_matrix(links.read(schemas.LINKS))
    assignments = assign_shards(
        affinity_matrix, catalog.read(schemas.CATALOG_SCHEMA), num_shards, seed=seed
    )
    publish(assignments, mapping, schemas.PAGE_SHARDS_SCHEMA)
    shards = mapping.read(schemas.PAGE_SHARDS_SCHEMA)
    destination = replace(destination, partitioned_by=("shard_id",))
    publish(
        with_shard_ids(affinity_matrix, shards),
        destination,
        schemas.SHARDED_LINKS_SCHEMA,
    )
    return count_cut_links_by_page(
        destination.read(schemas.SHARDED_LINKS_SCHEMA), shards
    )
