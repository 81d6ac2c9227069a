"""Detect mirrors: pages with identical or similar target sets, which inflate those targets' ranks."""

from __future__ import annotations

from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.errors import SettingsError
from linkloom.functions.draws import scramble
from linkloom.operators.links import (
    ENDPOINT_COLUMNS,
    join_endpoint_attributes,
    link_counts,
    to_simple_links,
)
from linkloom.plans.lineage import materialize, materialize_to_parquet, tally
from linkloom.plans.ordering import with_running_totals
from linkloom.plans.skew import LookupTable, explode_range, lookup, tiled_join

TARGETS_PER_SLICE = 4_000


def find_mirror_groups(links: DataFrame) -> DataFrame:
    """Return the pages whose target set is identical to another page's, with their groups.

    Pages are grouped by a fingerprint of their targets, so no set is ever collected into one row.
    The groups are then verified: sets of the same size are equal if their union also has that size.
    On a fingerprint collision, the grouping is retried with a different hash seed.
    """
    return _find_verified_groups(materialize_to_parquet(to_simple_links(links))).rows


def _find_verified_groups(links: DataFrame) -> LookupTable:
    for seed in count():
        members = _group_by_fingerprint(links, seed)
        union_sizes = (
            lookup(links.withColumnRenamed("from_page", "page_id"), members, "page_id")
            .groupBy("group_id", "num_targets")
            .agg(F.count_distinct("to_page").alias("union_size"))
        )
        collision_counts = tally(
            union_sizes, mixed=F.count_if(F.col("union_size") != F.col("num_targets"))
        )
        if not collision_counts["mixed"]:
            break
    return members


def _group_by_fingerprint(links: DataFrame, seed: int) -> LookupTable:
    group_keys = ["fingerprint", "num_targets"]
    fingerprints = materialize(
        links.groupBy(F.col("from_page").alias("page_id")).agg(
            F.bit_xor(scramble(seed, "to_page")).alias("fingerprint"),
            F.count("*").alias("num_targets"),
        )
    )
    groups = (
        fingerprints.groupBy(*group_keys)
        .agg(F.min("page_id").alias("group_id"), F.count("*").alias("group_size"))
        .where(F.col("group_size") > 1)
    )
    members = lookup(fingerprints, groups, group_keys)
    return LookupTable.of(
        members.select("page_id", "group_id", "group_size", "num_targets")
    )


def find_near_mirrors(
    links: DataFrame, min_similarity: Fraction = Fraction(4, 5), min_targets: int = 5
) -> DataFrame:
    """Return every page pair whose target sets have a Jaccard similarity of at least `min_similarity`.

    Exact mirrors are first deduplicated to one representative. With each page's targets sorted by
    ascending in-degree, two similar pages must share one of their first few (prefix filtering;
    Xiao, Wang, Lin and Yu, 2008). Candidates are therefore found by joining on rare targets, with
    no false negatives, and then compared on all of their targets. Only the pairs that meet the
    threshold are expanded to include their exact mirrors.
    """
    threshold = Fraction(min_similarity).limit_denominator(1000)
    if not 0 < threshold <= 1:
        raise SettingsError(
            f"similarity must be above 0 and at most 1, not {min_similarity}"
        )
    links = materialize_to_parquet(to_simple_links(links))
    exact_mirrors = _find_verified_groups(links).where(
        F.col("num_targets") >= min_targets
    )
    is_representative = F.col("page_id") == F.col("group_id")
    duplicate_pages = exact_mirrors.where(~is_representative).select(
        from_page="page_id"
    )
    links = materialize_to_parquet(
        lookup(links, duplicate_pages, "from_page", "left_anti")
    )

    overlap = F.col("shared_targets")
    combined_size = F.col("sizes")
    candidates = _with_overlaps(
        _find_candidate_pairs(links, threshold, min_targets), links
    )
    self_pairs = exact_mirrors.rows.where(is_representative).selectExpr(
        "page_id",
        "page_id AS other",
        "2 * num_targets AS sizes",
        "num_targets AS shared_targets",
    )
    pairs = candidates.where(
        _meets_similarity_threshold(overlap, combined_size, threshold)
    ).unionByName(self_pairs)
    pairs = pairs.withColumn("is_within", F.col("page_id") == F.col("other"))
    for side in ("page_id", "other"):
        pairs = _expand_mirror_pairs(
            materialize_to_parquet(pairs),
            side,
            exact_mirrors.rows.where(~is_representative),
        )
    return pairs.where(
        ~F.col("is_within") | (F.col("page_id") < F.col("other"))
    ).select(
        F.least("page_id", "other").alias("page_a"),
        F.greatest("page_id", "other").alias("page_b"),
        overlap,
        (overlap / (combined_size - overlap)).alias("similarity"),
    )


def _expand_mirror_pairs(pairs: DataFrame, side: str, mirrors: DataFrame) -> DataFrame:
    """Return the pairs plus a copy of each for every mirror of the page in column `side`."""
    mirrors = mirrors.select(
        F.col("group_id").alias(side), F.col("page_id").alias("mirror")
    )
    mirror_pairs = tiled_join(pairs, mirrors, side).withColumn(side, F.col("mirror"))
    return pairs.union(mirror_pairs.select(pairs.columns))


def _with_overlaps(candidates: DataFrame, links: DataFrame) -> DataFrame:
    """Add `shared_targets`, the size of the intersection of the two pages' target lists.

    For pairs with very many targets, both lists are hash-partitioned into the same number of slices.
    """
    log2_slices = F.ceil(
        F.log2(F.greatest(F.col("sizes") / TARGETS_PER_SLICE, F.lit(1)))
    )
    pairs = candidates.withColumn("slices", F.pow(2, log2_slices).cast("int"))
    slice_counts = pairs.select(
        F.explode(F.array("page_id", "other")).alias("from_page"), "slices"
    )
    target_lists = LookupTable.of(
        lookup(links, slice_counts.distinct(), "from_page")
        .groupBy(
            "from_page", "slices", F.pmod(F.hash("to_page"), "slices").alias("slice")
        )
        .agg(F.collect_list("to_page").alias("targets"))
    )
    sliced_pairs = joined = pairs.withColumn("slice", explode_range(F.col("slices")))
    for side in ("page_id", "other"):
        side_targets = target_lists.select(
            "slices", "slice", **{side: "from_page", f"of_{side}": "targets"}
        )
        joined = lookup(
            joined, side_targets, [side, "slices", "slice"], skew_of=sliced_pairs
        )
    overlap = F.sum(F.size(F.array_intersect("of_page_id", "of_other")))
    return joined.groupBy(*candidates.columns).agg(overlap.alias("shared_targets"))


def _meets_similarity_threshold(
    overlap: Column, combined_size: Column, threshold: Fraction
) -> Column:
    """Return a predicate for Jaccard similarity >= `threshold`, using integer arithmetic."""
    return (
        overlap * threshold.denominator
        >= (combined_size - overlap) * threshold.numerator
    )


def _find_candidate_pairs(
    links: DataFrame, threshold: Fraction, min_targets: int
) -> DataFrame:
    """Return candidate `(page_id, other)` pairs with their combined target count in `sizes`.

    `other` has at least as many targets as `page_id`.
    """
    size, suffix_length = F.col("size"), F.col("left")
    links_with_degrees = (
        join_endpoint_attributes(links, link_counts(links))
        .select(*ENDPOINT_COLUMNS, F.col("from_out_links").alias("size"), "to_in_links")
        .where(size >= min_targets)
    )
    # `left` counts this target and all more popular ones: the maximum overlap if it matches first.
    most_popular_first = [F.desc("to_in_links"), F.desc("to_page")]
    prefixes = materialize(
        with_running_totals(
            links_with_degrees, most_popular_first, ["from_page"], left=F.lit(1)
        )
        .where(
            _meets_similarity_threshold(suffix_length, size + suffix_length, threshold)
            & (F.col("to_in_links") > 1)
        )
        .select("to_page", F.col("from_page").alias("page_id"), "size", "left")
    )
    smaller = prefixes.where(
        _meets_similarity_threshold(suffix_length, 2 * size, threshold)
    )
    larger = prefixes.toDF("to_page", "other", "other_size", "other_left")
    other_size = F.col("other_size")
    is_smaller = (size < other_size) | (
        (size == other_size) & (F.col("page_id") < F.col("other"))
    )
    return materialize(
        tiled_join(smaller, larger, "to_page")
        .where(
            is_smaller
            & _meets_similarity_threshold(
                F.least(suffix_length, "other_left"), size + other_size, threshold
            )
        )
        .select("page_id", "other", (size + other_size).alias("sizes"))
        .distinct()
    )
