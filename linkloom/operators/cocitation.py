"""Exact co-citation counts: pairs of pages that are linked from many of the same sources.

Target pairs of low-degree sources are generated and counted within the blocks of a `LinkMatrix`. A
block emits only pairs that could reach the threshold once wide (high out-degree) sources are added.

Prefix filtering avoids the quadratic cost of pairing all targets of a directory page. Wide sources
are globally ordered by out-degree, and each page defers its top few. If it defers fewer than the
threshold, every qualifying pair still has a common source that neither page deferred. Only those
sources generate candidates; deferred sources are looked up for the pairs that could still qualify.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.errors import SettingsError
from linkloom.functions.arrays import argsort_rows, find_runs
from linkloom.functions.draws import uniform
from linkloom.operators.blocks import Block
from linkloom.operators.links import join_endpoint_attributes
from linkloom.operators.matrix import LinkMatrix
from linkloom.operators.wedges import WedgePass, count_wedges
from linkloom.plans.lineage import delete_checkpoints, materialize_to_parquet
from linkloom.plans.skew import LookupTable, lookup, tiled_join, top_per_group

# Out-degree above which a source is wide: enumerating all of its target pairs is too expensive.
WIDE_SOURCE = 256
PAIR = ["page", "other"]


def find_cocitations(links: DataFrame, min_sources: int = 5) -> DataFrame:
    """Return pairs with at least `min_sources` common sources, and their Jaccard `similarity`."""
    if min_sources < 1:
        raise SettingsError(
            f"a pair needs at least one common source, not {min_sources}"
        )
    matrix = LinkMatrix.build(links, simple=True)
    steps = _CocitationSteps(min_sources, WIDE_SOURCE)
    target_stats, _ = matrix.run([], steps.show)
    endpoint_schema = {"from_page": "long", "to_page": "long"}
    citations = materialize_to_parquet(
        matrix.rows([target_stats], steps.emit_wide, **endpoint_schema, width="long")
    )
    citations = citations.withColumn("order", F.col("width") + uniform(0, "from_page"))
    pages = LookupTable.of(_find_cited_pages(matrix, citations, min_sources))
    pass_results = [
        matrix.run(
            [],
            partial(steps.send, wedge_pass),
            partial(steps.count, wedge_pass),
            fixed=[target_stats],
        )[0]
        for wedge_pass in WedgePass.enough_for(
            matrix, matrix.run([target_stats], steps.measure)[1]
        )
    ]
    emit = partial(Block.carry_over, name="rows")
    low_degree_counts = materialize_to_parquet(
        matrix.rows(pass_results, emit, **endpoint_schema, proposed="long")
    )
    delete_checkpoints(matrix.blocks, target_stats, *pass_results)

    candidates = materialize_to_parquet(
        _generate_candidate_pairs(low_degree_counts, citations, pages, min_sources)
    )
    common_sources = F.col("common_sources")
    pairs = _add_deferred_sources(candidates, pages, citations)
    pairs = materialize_to_parquet(pairs.where(common_sources >= min_sources))
    pairs = lookup(
        pairs, pages.select(other="to_page", other_sources="sources"), "other"
    )
    return pairs.select(
        F.least(*PAIR).alias("page_a"),
        F.greatest(*PAIR).alias("page_b"),
        common_sources,
        (
            common_sources
            / (F.col("sources") + F.col("other_sources") - common_sources)
        ).alias("similarity"),
    )


@dataclass(frozen=True)
class _CocitationSteps:
    """Per-block co-citation steps. Targets with fewer than `least_sources` sources are skipped."""

    least_sources: int
    wide_source: int

    def show(self, block: Block) -> None:
        in_degrees = block.sums("in")[0].astype(np.int64)
        block.show_to_sources(
            "cited", block.pages, in_degrees * (in_degrees >= self.least_sources)
        )
        block.send_sums("wide", self._is_wide(block)[None])

    def emit_wide(self, block: Block) -> None:
        is_wide = self._is_wide(block)
        out_degrees = block.out_totals()[0].astype(np.int64)
        for tile in block.tiles():
            (pages, in_degrees), targets = (
                block.kept("cited", tile.address),
                tile.targets(),
            )
            mask = is_wide[tile.sources] & (in_degrees[targets] > 0)
            rows = tile.sources[mask]
            block.emit(block.pages[rows], pages[targets[mask]], out_degrees[rows])

    def measure(self, block: Block) -> None:
        lengths = np.zeros_like(block.pages)
        for tile in block.tiles():
            _, in_degrees = block.kept("cited", tile.address)
            np.add.at(lengths, tile.sources[in_degrees[tile.targets()] > 0], 1)
        block.report(count_wedges(lengths[~self._is_wide(block)]))

    def send(self, turn: WedgePass, block: Block) -> None:
        """Send adjacency lists with the most cited pages last, so few wedges start at them."""
        (pages, in_degrees), is_wide = block.seen("cited", 2), self._is_wide(block)
        ranks = np.argsort(argsort_rows(in_degrees, pages))
        for strip in block.strips():
            mask = ~is_wide[strip.sources] & (in_degrees[strip.targets] > 0)
            rows = strip.sources[mask]
            targets = strip.targets[mask]
            order = argsort_rows(rows, ranks[targets])
            turn.send(block, rows[order], pages[targets[order]])

    def count(self, turn: WedgePass, block: Block) -> None:
        (_, lengths, targets), (wide_counts,) = turn.lists(block), block.sums("wide")
        pages, codes = np.unique(targets, return_inverse=True)
        for first, second in turn.wedges(block, lengths, targets):
            pair_keys = np.sort(codes[first] * len(pages) + codes[second])
            starts, counts = find_runs(pair_keys)
            left, right = np.divmod(pair_keys[starts], len(pages))
            mask = (
                counts + wide_counts[block.pages.searchsorted(pages[left])]
                >= self.least_sources
            )
            block.emit(pages[left[mask]], pages[right[mask]], counts[mask])

    def _is_wide(self, block: Block) -> np.ndarray:
        """Return a mask of wide sources. Hubs are included, as no block holds all their links."""
        return (block.out_totals()[0] > self.wide_source) | block.is_hub


def _find_cited_pages(
    matrix: LinkMatrix, citations: DataFrame, min_sources: int
) -> DataFrame:
    """Return pages with enough `sources`. `aside` lists the deferred wide sources above `cut`."""
    cutoffs = (
        top_per_group(citations, "to_page", [F.desc("order")], min_sources)
        .groupBy("to_page")
        .agg(
            F.max(F.when(F.col("place") == min_sources, F.col("order"))).alias("cut"),
            F.collect_list(F.struct("order", "from_page")).alias("widest"),
        )
    )
    deferred_sources = F.filter("widest", lambda source: source["order"] > F.col("cut"))
    return (
        matrix.pages.selectExpr("page_id AS to_page", "in_links AS sources")
        .where(F.col("sources") >= min_sources)
        .join(cutoffs, "to_page", "left")
        .fillna(0.0, ["cut"])
        .select(
            "to_page", "sources", "cut", deferred_sources["from_page"].alias("aside")
        )
        .withColumn("unseen", F.coalesce(F.array_size("aside"), F.lit(0)))
    )


def _generate_candidate_pairs(
    low_degree_counts: DataFrame,
    citations: DataFrame,
    pages: LookupTable,
    min_sources: int,
) -> DataFrame:
    """Return candidate pairs with their count of non-deferred common sources (`proposed`).

    `page` has the lower cutoff, so its deferred sources include every uncounted common source.
    """
    cutoffs = pages.select("cut", "unseen", page_id="to_page")
    cutoffs = LookupTable.of(cutoffs.rows.where("cut > 0 OR unseen > 0"))
    prefix_links = materialize_to_parquet(
        lookup(citations, cutoffs.select("cut", "unseen", to_page="page_id"), "to_page")
        .where("order <= cut")
        .select("from_page", F.col("to_page").alias("page"), "cut", "unseen")
    )
    other_links = prefix_links.selectExpr(
        "from_page", "page AS other", "cut AS other_cut"
    )
    wide_source_pairs = tiled_join(prefix_links, other_links, "from_page")
    wide_source_pairs = wide_source_pairs.where(
        "cut < other_cut OR (cut = other_cut AND page < other)"
    )
    is_ordered = "from_cut < to_cut OR (from_cut = to_cut AND from_page < to_page)"
    return (
        join_endpoint_attributes(low_degree_counts, cutoffs, "left")
        .fillna(0)
        .selectExpr(
            f"if({is_ordered}, from_page, to_page) AS page",
            f"if({is_ordered}, to_page, from_page) AS other",
            f"if({is_ordered}, from_unseen, to_unseen) AS unseen",
            "proposed",
        )
        .union(wide_source_pairs.select(*PAIR, "unseen", F.lit(1)))
        .groupBy(*PAIR, "unseen")
        .agg(F.sum("proposed").alias("proposed"))
        .where(F.col("proposed") + F.col("unseen") >= min_sources)
        .drop("unseen")
    )


def _add_deferred_sources(
    pairs: DataFrame, pages: LookupTable, links: DataFrame
) -> DataFrame:
    """Complete each pair's count by adding the deferred sources of `page` that link to `other`."""
    probes = lookup(
        pairs, pages.select("sources", "aside", page="to_page"), "page"
    ).select(*PAIR, "proposed", "sources", F.explode_outer("aside").alias("from_page"))
    existing_links = LookupTable.of_stored(
        links.selectExpr("from_page", "to_page AS other", "1 AS found")
    )
    return (
        lookup(probes, existing_links, ["from_page", "other"], "left")
        .groupBy(*PAIR, "sources")
        .agg((F.max("proposed") + F.count("found")).alias("common_sources"))
    )
