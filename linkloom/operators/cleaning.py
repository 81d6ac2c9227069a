"""Build link tables from raw input: parsing, validation, deduplication and reindexing."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.text import is_integer, normalize_url, strip_padding
from linkloom.operators.end_details import enrich_links
from linkloom.operators.links import (
    ENDPOINT_COLUMNS,
    select_complete_links,
    join_endpoint_attributes,
    has_both_endpoints,
    is_self_link,
)
from linkloom.operators.matrix import LinkMatrix
from linkloom.plans.ordering import with_running_totals
from linkloom.plans.skew import lookup

HEADER = "from_page,to_page"
LOADED, SKIPPED = "loaded", "skipped"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse `raw_line`, adding `status` and, for loaded lines, `from_page` and `to_page`.

    Blank lines, comments and headers are 'skipped'. Invalid lines are rejected as 'field_count',
    'not_integer' or 'out_of_range' (overflows 64 bits). All other lines are 'loaded'.
    """
    line = F.col("_line")
    fields = {
        f"_{endpoint}": strip_padding(F.get("_fields", index))
        for index, endpoint in enumerate(ENDPOINT_COLUMNS)
    }
    source, target = (F.col(name) for name in fields)
    status = (
        F.when(line.isNull() | line.isin("", HEADER) | line.startswith("#"), SKIPPED)
        .when(F.size("_fields") != 2, "field_count")
        .when(~(is_integer(source) & is_integer(target)), "not_integer")
        .when(
            source.try_cast("long").isNull() | target.try_cast("long").isNull(),
            "out_of_range",
        )
        .otherwise(LOADED)
    )
    is_loaded = F.col("status") == LOADED
    return (
        lines.withColumn("_line", strip_padding(F.col("raw_line")))
        .withColumn("_fields", F.split(line, ",", 3))
        .withColumns(fields)
        .withColumn("status", status)
        .withColumns(
            {
                endpoint: F.when(is_loaded, F.col(f"_{endpoint}").try_cast("long"))
                for endpoint in ENDPOINT_COLUMNS
            }
        )
        .drop("_line", "_fields", *fields)
    )


def find_invalid_links(links: DataFrame) -> DataFrame:
    """Return self-links and links with a null endpoint, each with a rejection `reason`."""
    reason = F.when(~has_both_endpoints(), "null_end").when(is_self_link(), "self_link")
    return links.withColumn("reason", reason).dropna(subset="reason")


def fits_int32(*columns: str) -> Column:
    """Check that every given column is null or within the 32-bit integer range."""
    return reduce(
        and_,
        [
            F.coalesce(column, F.lit(0)).between(-(2**31), 2**31 - 1)
            for column in columns
        ],
    )


def find_duplicate_pages(catalog: DataFrame) -> DataFrame:
    """Map each duplicate `page_id` to its `survivor`, the lowest id with the same normalized URL."""
    pages = catalog.select("page_id", normalize_url(F.col("url")).alias("address"))
    pages = pages.where(F.col("address") != "")
    duplicate_urls = (
        pages.groupBy("address")
        .agg(F.min("page_id").alias("survivor"), F.count("*").alias("pages"))
        .where(F.col("pages") > 1)
    )
    duplicates = lookup(pages, duplicate_urls, "address").where(
        F.col("page_id") != F.col("survivor")
    )
    return duplicates.select("page_id", "survivor")


def remap_links_to_survivors(links: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Remap both endpoints to their survivors, counting `copies` and `moved_links` per pair."""
    is_remapped = F.coalesce("from_survivor", "to_survivor").isNotNull()
    return (
        join_endpoint_attributes(select_complete_links(links), duplicates, "left")
        .groupBy(
            F.coalesce("from_survivor", "from_page").alias("from_page"),
            F.coalesce("to_survivor", "to_page").alias("to_page"),
        )
        .agg(F.count("*").alias("copies"), F.count_if(is_remapped).alias("moved_links"))
    )


def assign_dense_indexes(links: DataFrame | LinkMatrix) -> DataFrame:
    """Assign each page a consecutive zero-based `index` in `page_id` order."""
    indexed_pages = with_running_totals(
        _as_link_matrix(links).page_ids, ["page_id"], index=F.lit(1)
    )
    return indexed_pages.withColumn("index", F.col("index") - 1)


def with_indexes(links: DataFrame | LinkMatrix, indexes: DataFrame) -> DataFrame:
    """Add `from_index` and `to_index` to the links, preserving duplicates."""
    enriched_links = enrich_links(
        _as_link_matrix(links), indexes.select("page_id", "index")
    )
    return enriched_links.select(*ENDPOINT_COLUMNS, "from_index", "to_index").dropna()


def _as_link_matrix(links: DataFrame | LinkMatrix) -> LinkMatrix:
    return links if isinstance(links, LinkMatrix) else LinkMatrix.build(links)
