"""Shortcut links that speed up traversal of long page chains, such as archives and calendars.

A traversal advances one link per iteration, and each iteration scans the graph. Pointer jumping uses
a logarithmic number of small joins to add shortcuts to each page in a chain from the pages 16, 32,
64, etc. links upstream. A traversal can then cross any chain in a few dozen iterations. Every
shortcut represents an existing path, so reachability and distances are preserved.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.operators.links import (
    ENDPOINT_COLUMNS,
    with_reversed_links,
    select_complete_links,
    is_self_link,
)
from linkloom.plans.lineage import attach_observation, materialize_to_parquet
from linkloom.plans.skew import LookupTable, lookup

MIN_SHORTCUT_LENGTH = 16
# Maximum number of in-link rows for a page with two sources to be part of a chain.
SMALL_ROW_COUNT = 6


def build_shortcuts(links: DataFrame, *, two_way: bool = False) -> DataFrame | None:
    """Return shortcuts as `from_page`, `to_page` and `length`, or None if no chain is long enough.

    A chain is a sequence of pages that each have one source, excluding the next page in the chain.
    Their out-links are unrestricted. With `two_way`, sequences of pages with one target also count.
    """
    links = select_complete_links(links).where(~is_self_link())
    paths = _pair_consecutive_links(
        with_reversed_links(links)
        if two_way
        else links.withColumn("turned", F.lit(False))
    )
    shortcuts, length = [], 1
    while True:
        paths, observation = attach_observation(paths, count=F.count("*"))
        paths = materialize_to_parquet(paths)
        if not observation.get["count"]:
            return reduce(DataFrame.union, shortcuts).distinct() if shortcuts else None
        if length >= MIN_SHORTCUT_LENGTH:
            shortcuts.append(
                _select_endpoints(paths).withColumn("length", F.lit(length))
            )
        # Drop paths that wrap around a cycle: halves with the same minimum `mark` share a link.
        paths = (
            lookup(
                paths,
                LookupTable.of_stored(paths.toDF("first", "earlier", "other_mark")),
                "first",
            )
            .where(F.col("mark") != F.col("other_mark"))
            .selectExpr("last", "earlier AS first", "least(mark, other_mark) AS mark")
        )
        length *= 2


def with_shortcuts(links: DataFrame) -> DataFrame:
    """Add shortcuts that preserve reachability, or return `links` unchanged if there are none."""
    shortcuts = build_shortcuts(links, two_way=True)
    return (
        links
        if shortcuts is None
        else select_complete_links(links).union(
            materialize_to_parquet(shortcuts.select(ENDPOINT_COLUMNS))
        )
    )


def _pair_consecutive_links(links: DataFrame) -> DataFrame:
    """Return each chain link (`last`) with its predecessor (`first`) and its hash (`mark`)."""
    sources = F.array_distinct(F.array(F.min("from_page"), F.max("from_page")))
    low_degree_pages = LookupTable.of(
        links.groupBy("turned", "to_page")
        .agg(sources.alias("sources"), F.count("*").alias("rows"))
        .where((F.size("sources") == 1) | (F.col("rows") <= SMALL_ROW_COUNT))
        .drop("rows")
    )
    in_links = low_degree_pages.rows.select(
        "turned", F.explode("sources").alias("from_page"), "to_page"
    )
    predecessors = F.array_remove("sources", F.col("to_page"))
    last_link = _link(F.col("from_page"), "to_page")
    first_link = _link(F.get(predecessors, 0), "from_page")
    return (
        lookup(
            in_links,
            low_degree_pages.select("turned", "sources", from_page="to_page"),
            ["turned", ENDPOINT_COLUMNS[0]],
        )
        .where(F.size(predecessors) == 1)
        .select(
            last_link.alias("last"),
            first_link.alias("first"),
            F.xxhash64(last_link).alias("mark"),
        )
    )


def _link(source: Column, target: str) -> Column:
    return F.struct("turned", source.alias("source"), F.col(target).alias("target"))


def _select_endpoints(paths: DataFrame) -> DataFrame:
    """Select the endpoints of each path in the original link direction."""
    return paths.selectExpr(
        "if(last.turned, last.target, first.target) AS from_page",
        "if(last.turned, first.target, last.target) AS to_page",
    )
