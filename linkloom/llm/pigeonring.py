"""Hamming-distance similarity join on fingerprints, using pigeonring filtering (Qin and Xiao, 2018).

Split the 64 bits into a ring of m segments. If two fingerprints differ in at most t bits, there is
a starting segment from which every chain of j consecutive segments has at most j * t / m differing
bits. Only a few segments of such a chain can therefore differ, and the rest form a blocking key
that puts both fingerprints in the same bucket. Candidate pairs in a bucket are filtered by the
chain's bit budgets before the full Hamming distance check. There are no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.draws import scramble, uniform
from linkloom.llm.workers import offsets_of, ship_library, slabs
from linkloom.operators.components import find_weak_components
from linkloom.operators.links import ENDPOINT_COLUMNS
from linkloom.plans.lineage import materialize_to_parquet
from linkloom.plans.ordering import with_running_totals
from linkloom.plans.skew import LookupTable, explode_range, lookup

FINGERPRINT_BITS = 64
# Shorter keys would save few rows and cause more bucket collisions between unrelated fingerprints.
MIN_KEY_BITS = 18
# The number of keys grows rapidly with the number of wildcard segments.
MAX_WILDCARDS = 3
SAMPLES_PER_BLOCK = 32
# Each pass over a cell compares a row with every nth later row. The last pass is exhaustive.
STRIDES = (128, 16, 1)
PAIRS_PER_BATCH = 2**17


@dataclass(frozen=True)
class Ring:
    """A partition of the fingerprint bits into `segments`, keyed by chains of `chain` segments."""

    max_distance: int
    segments: int
    chain: int

    @classmethod
    def fitting(cls, max_distance: int, count: int) -> Ring:
        """Return the ring with the fewest keys that still gives `count` fingerprints a bucket each.

        Random collisions then grow linearly rather than quadratically. Any ring finds all links.
        """
        required_bits = max(MIN_KEY_BITS, math.log2(max(count, 1)))
        rings = [
            cls(max_distance, segments, chain)
            for segments in range(
                max_distance + 1, min(FINGERPRINT_BITS, 2 * max_distance + 2) + 1
            )
            for chain in range(1, segments + 1)
            if chain * max_distance // segments <= MAX_WILDCARDS
        ]
        return min(
            rings,
            key=lambda ring: (max(0, required_bits - ring.key_bits), len(ring.probes)),
        )

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of `length` segments."""
        return length * self.max_distance // self.segments

    def mask(self, start: int, offsets: Iterable[int]) -> int:
        """Return the bitmask of the segments at the given `offsets` from `start`."""
        bounds = [
            1 << (n * FINGERPRINT_BITS // self.segments)
            for n in range(self.segments + 1)
        ]
        selected = [(start + offset) % self.segments for offset in offsets]
        return sum(bounds[segment + 1] - bounds[segment] for segment in selected)

    @cached_property
    def probes(self) -> list[tuple[int, int]]:
        """All (start, mask) pairs for the segments that may match exactly in a chain within budget."""
        offsets = range(self.chain)
        matching_offsets = [
            [offset for offset in offsets if offset not in wildcards]
            for wildcards in combinations(offsets, self.budget(self.chain))
            if all(
                count <= self.budget(offset + 1)
                for count, offset in enumerate(wildcards, 1)
            )
        ]
        starts = range(self.segments)
        return [
            (start, self.mask(start, subset))
            for start in starts
            for subset in matching_offsets
        ]

    @property
    def key_bits(self) -> int:
        return min(mask.bit_count() for _, mask in self.probes)

    @cached_property
    def _chain_masks(self) -> dict[int, np.ndarray]:
        """The bitmasks of the longest chain for each budget, indexed by starting segment."""
        max_lengths = {
            self.budget(length): length for length in range(1, self.segments)
        }
        starts = range(self.segments)
        return {
            budget: np.array(
                [self.mask(start, range(length)) for start in starts], np.uint64
            )
            for budget, length in max_lengths.items()
        }

    def viable(self, differences: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the indices of the pairs whose chains from `starts` are all within budget."""
        indices = np.arange(len(differences))
        for budget, masks in self._chain_masks.items():
            indices = indices[
                np.bitwise_count(differences[indices] & masks[starts[indices]])
                <= budget
            ]
        return indices


def find_spanning_links(
    fingerprints: DataFrame, ring: Ring, block_size: int
) -> DataFrame:
    """Return (`fingerprint`, `leader`) links with the same components as the full similarity graph.

    `fingerprints` must be distinct and materialized. They are compared within bounded-size groups
    called *cells*, and most buckets form a single cell. A skewed bucket is sorted and split into
    cells, which connects most of a large near-duplicate cluster at linear cost. Only the rows left
    outside the bucket's largest component are then compared with the entire bucket.
    """
    ship_library(fingerprints.sparkSession)
    buckets = _assign_buckets(fingerprints, ring)
    skewed_buckets = LookupTable.of(
        _find_skewed_buckets(fingerprints, ring, block_size)
    )
    if not skewed_buckets.num_bytes:
        return _find_links_within_cells(buckets, F.col("bucket"), ring)

    skewed_rows = materialize_to_parquet(
        lookup(buckets, skewed_buckets, "bucket", "left_semi")
    )
    ranked = with_running_totals(
        skewed_rows, ["fingerprint"], ["bucket"], place=F.lit(1)
    ).unionByName(
        lookup(buckets, skewed_buckets, "bucket", "left_anti"), allowMissingColumns=True
    )
    cell_key = F.xxhash64("bucket", F.ceil(F.col("place") / block_size))
    links = materialize_to_parquet(_find_links_within_cells(ranked, cell_key, ring))
    skewed_rows = skewed_rows.join(label_components(links), "fingerprint", "left")
    skewed_rows = materialize_to_parquet(
        skewed_rows.withColumn("island", F.coalesce("island", "fingerprint"))
    )
    return links.union(_find_cross_component_links(skewed_rows, ring, block_size))


def label_components(links: DataFrame) -> DataFrame:
    """Label each linked `fingerprint` with `island`, the minimum fingerprint in its component.

    Each fingerprint is first mapped to its minimum leader (`anchor`). Connected components then
    runs on the leaders only, which are few even in a very large near-duplicate cluster.
    """
    # Include a self-loop for each leader.
    endpoints = links.select(F.explode(F.array("fingerprint", "leader")), "leader")
    endpoints = materialize_to_parquet(
        endpoints.toDF("fingerprint", "leader").distinct()
    )
    anchors = LookupTable.of_stored(
        materialize_to_parquet(
            endpoints.groupBy("fingerprint").agg(F.min("leader").alias("anchor"))
        )
    )
    leader_links = lookup(endpoints, anchors, "fingerprint").where(
        F.col("anchor") != F.col("leader")
    )
    components = find_weak_components(
        materialize_to_parquet(
            leader_links.select("anchor", "leader").toDF(*ENDPOINT_COLUMNS).distinct()
        )
    )
    components = components.selectExpr("page_id AS anchor", "component_id AS island")
    labeled = lookup(anchors.rows, components, "anchor", "left")
    return labeled.select("fingerprint", F.coalesce("island", "anchor").alias("island"))


def _assign_buckets(fingerprints: DataFrame, ring: Ring) -> DataFrame:
    probes = [
        F.struct(
            F.lit(start).alias("start"),
            F.lit(_to_signed_int64(mask)).cast("long").alias("mask"),
        )
        for start, mask in ring.probes
    ]
    bucket_key = F.xxhash64(
        "start", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    exploded = fingerprints.select("fingerprint", F.inline(F.array(*probes)))
    return exploded.select("fingerprint", "start", bucket_key.alias("bucket"))


def _to_signed_int64(bits: int) -> int:
    return int.from_bytes(bits.to_bytes(8), signed=True)


def _find_skewed_buckets(
    fingerprints: DataFrame, ring: Ring, block_size: int
) -> DataFrame:
    """Estimate which buckets exceed two blocks. Sampling affects only load balancing."""
    fraction = min(1.0, SAMPLES_PER_BLOCK / block_size)
    sample = _assign_buckets(
        fingerprints.where(uniform(0, "fingerprint") < fraction), ring
    )
    bucket_sizes = sample.groupBy("bucket").count()
    return bucket_sizes.where(F.col("count") > 2 * fraction * block_size).select(
        "bucket"
    )


def _find_cross_component_links(
    skewed_rows: DataFrame, ring: Ring, block_size: int
) -> DataFrame:
    """Find the links between different components within each bucket.

    Rows in the largest component (`main`) and rows outside it are hashed into separate blocks. Each
    pair of blocks in a bucket shares a cell, unless both belong to the largest component.
    """
    component_sizes = skewed_rows.groupBy("bucket", "island").count()
    layouts = component_sizes.groupBy("bucket").agg(
        F.max_by("island", F.struct("count", "island")).alias("main"),
        F.ceil(F.max("count") / block_size).alias("main_blocks"),
        F.ceil((F.sum("count") - F.max("count")) / block_size).alias("stray_blocks"),
    )
    minor_blocks = F.col("stray_blocks")
    main_blocks = F.col("main_blocks")
    salt = scramble(1, "fingerprint")
    in_minor_component = F.col("island") != F.col("main")
    block_id = F.when(in_minor_component, F.pmod(salt, minor_blocks)).otherwise(
        minor_blocks + F.pmod(salt, main_blocks)
    )
    replicated = (
        lookup(skewed_rows, layouts.where(minor_blocks > 0), "bucket")
        .withColumn(
            "other",
            explode_range(
                F.when(in_minor_component, minor_blocks + main_blocks).otherwise(
                    minor_blocks
                )
            ),
        )
        .where(F.col("other") != block_id)
    )
    cell_key = F.xxhash64(
        "bucket", F.least(block_id, "other"), F.greatest(block_id, "other")
    )
    return _find_links_within_cells(replicated, cell_key, ring, known_as="island")


def _find_links_within_cells(
    rows: DataFrame, cell_key: Column, ring: Ring, known_as: str = "fingerprint"
) -> DataFrame:
    """Return a star graph for each component in a cell, using column `known_as` as the vertex id.

    Rows with the same vertex id are treated as already connected.
    """
    cells = rows.withColumn("cell", cell_key).repartition("cell")
    # A retried task must choose the same leaders, since part of its output may have been read.
    cells = cells.sortWithinPartitions("cell", known_as, "fingerprint").select(
        "cell",
        "fingerprint",
        F.col("start").cast("long"),
        F.col(known_as).alias("name"),
    )
    return cells.mapInArrow(
        partial(_link_cells, ring), "fingerprint long, leader long"
    ).distinct()


def _link_cells(
    ring: Ring, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Link the rows within each cell using union-find, vectorized across cells.

    Each pass sorts a cell's largest component last and compares only the preceding rows with later
    ones. Strided passes connect most near duplicates, leaving little work for the exhaustive pass.
    """
    for columns in _rebatch_by_cell(batches):
        (cells, _, _, vertex_ids), indices = columns, np.arange(columns.shape[1])
        is_first = (cells != np.roll(cells, 1)) | (vertex_ids != np.roll(vertex_ids, 1))
        roots = np.maximum.accumulate(indices * is_first)
        last_indices = np.searchsorted(cells, cells, "right") - 1
        for stride in STRIDES:
            order = np.lexsort((roots, np.bincount(roots)[roots], cells))
            columns = columns[:, order]
            roots = np.argsort(order)[roots[order]]
            pair_counts = np.where(
                roots == roots[last_indices], 0, (last_indices - indices) // stride
            )
            roots = _compare_and_union(ring, columns, roots, pair_counts, stride)

        vertex_ids = columns[-1]
        min_ids = columns[-1].copy()
        np.minimum.at(min_ids, roots, vertex_ids)
        is_leaf = min_ids[roots] != vertex_ids
        yield pa.record_batch(
            {"fingerprint": vertex_ids[is_leaf], "leader": min_ids[roots[is_leaf]]}
        )


def _compare_and_union(
    ring: Ring,
    columns: np.ndarray,
    roots: np.ndarray,
    pair_counts: np.ndarray,
    stride: int,
) -> np.ndarray:
    """Compare each row with `pair_counts` later rows, `stride` apart, and return updated roots."""
    _, fingerprints, starts, _ = columns
    for chunk in slabs(pa.array(pair_counts), PAIRS_PER_BATCH):
        counts = pair_counts[chunk]
        left = np.repeat(np.arange(chunk.start, chunk.stop), counts)
        steps = np.arange(1, len(left) + 1) - np.repeat(offsets_of(counts)[:-1], counts)
        right = left + steps * stride
        differences = (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
        candidates = ring.viable(differences, starts[left])
        matches = candidates[
            np.bitwise_count(differences[candidates]) <= ring.max_distance
        ]
        roots = _union_groups(roots, left[matches], right[matches])
    return roots


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the columns of sorted batches, rebatched so that no cell is split across batches."""
    buffer = np.empty((4, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        last_cell_start = np.searchsorted(buffer[0], buffer[0, -1])
        yield buffer[:, :last_cell_start]
        buffer = buffer[:, last_cell_start:]
    yield buffer


def _union_groups(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the groups of each (`left`, `right`) pair and return every row's union-find root."""
    while (unmerged := roots[left] != roots[right]).any():
        pairs = np.sort([roots[left[unmerged]], roots[right[unmerged]]], axis=0)
        np.minimum.at(roots, pairs[1], pairs[0])
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
