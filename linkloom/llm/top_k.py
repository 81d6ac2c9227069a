"""Exact top-k inner product search using distributed histogram selection.

Queries are broadcast in bounded blocks, so candidates are never shuffled and scores are never
materialized. For each block, every pass recomputes all scores and aggregates one histogram per query
across tasks. The bin containing the kth score becomes the range of the next pass, until the bin
width is 1. A final pass selects the candidates at or above that score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.errors import SettingsError
from linkloom.llm.workers import ship_library
from linkloom.plans.lineage import materialize_to_parquet, tally, new_work_folder
from linkloom.plans.ordering import with_running_totals
from linkloom.plans.skew import top_per_group
from linkloom.sources.schemas import BIGINT, INT, columns, create_literal_df

NEIGHBOURS_SCHEMA = columns(query_id=BIGINT, rank=INT, vec_id=BIGINT, score=BIGINT)
BIN_BITS = 10
NUM_BINS = 2**BIN_BITS
# Squared norms below this limit ensure that scores and score differences fit in 64 bits.
MAX_SQUARED_NORM = 2.0**61
# Below this limit, inner products are exact in float64, which multiplies much faster than int64.
MAX_EXACT_DOUBLE_INT = 2**53
# Maximum number of elements in a query block, candidate matrix or score matrix.
MATRIX_SIZE = 2**20
QUERIES_PER_BATCH = 128


@dataclass(frozen=True)
class QueryBlock:
    """A matrix of query vectors, one per row. `bound` is an upper bound on absolute scores."""

    ids: np.ndarray
    vectors: np.ndarray
    bound: int
    skip_own: bool

    def scores(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield all scores in chunks of (query slice, ascending candidate ids, score matrix)."""
        dimensions = self.vectors.shape[1]
        dtype = np.float64 if self.bound < MAX_EXACT_DOUBLE_INT else np.int64
        queries = self.vectors.astype(dtype)
        chunk_size = max(1, MATRIX_SIZE // max(dimensions, QUERIES_PER_BATCH))
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_size):
                chunk = batch.slice(start, chunk_size).sort_by("id")
                ids = chunk["id"].to_numpy()
                vectors = _to_matrix(chunk["vector"], dimensions).astype(dtype)
                for query_start in range(0, len(queries), QUERIES_PER_BATCH):
                    query_slice = slice(query_start, query_start + QUERIES_PER_BATCH)
                    scores = (queries[query_slice] @ vectors.T).astype(np.int64)
                    if self.skip_own:
                        scores[self.ids[query_slice, None] == ids] = -self.bound - 1
                    yield query_slice, ids, scores


def quantize_vector(vector: Column | str, scale: int) -> Column:
    """Quantize each component to floor(scale * x), or null if it is non-finite or too large."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < MAX_SQUARED_NORM, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    skip_own: bool = True,
    block_size: int = 4096,
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `vector`, an integer array; other columns are ignored. Ties are
    broken by ascending id. `skip_own` excludes candidates with the same id as the query.

    Rows are dropped if the id, the vector or any component is null, or if the squared norm is at
    least 2 ** 61, where scores could overflow. Shorter vectors, including empty ones, are
    zero-padded. Duplicate candidates are ranked separately; queries are deduplicated by id, keeping
    the lexicographically smallest vector. If either input is empty, the result is empty.
    """
    if k < 1 or block_size < 1:
        raise SettingsError("k and the block size must be positive")
    spark = queries.sparkSession
    candidates = materialize_to_parquet(_select_valid_vectors(candidates))
    unique_queries = (
        _select_valid_vectors(queries)
        .groupBy("id")
        .agg(F.min(F.struct("vector", "energy")).alias("one"))
    )
    queries = materialize_to_parquet(
        with_running_totals(
            unique_queries.select("id", "one.*"), ["id"], place=F.lit(1)
        )
    )
    candidate_stats = tally(candidates, energy=F.max("energy"))
    query_stats = tally(
        queries,
        count=F.count("*"),
        energy=F.max("energy"),
        width=F.max(F.size("vector")),
    )
    if not query_stats["count"] or candidate_stats["energy"] is None:
        return create_literal_df(spark, [], NEIGHBOURS_SCHEMA)

    ship_library(spark)
    # Bound scores by the product of the norms (Cauchy-Schwarz), with a margin for rounding error.
    bound = (
        math.ceil(math.sqrt(query_stats["energy"] * candidate_stats["energy"]) * 1.001)
        + 1
    )
    dimensions = max(1, query_stats["width"])
    block_size = max(1, min(block_size, MATRIX_SIZE // dimensions))
    candidates = candidates.drop("energy")
    output_dir = new_work_folder(spark, "neighbours")
    for start in range(1, query_stats["count"] + 1, block_size):
        query_table = queries.where(
            F.col("place").between(start, start + block_size - 1)
        ).toArrow()
        vectors = _to_matrix(query_table["vector"].combine_chunks(), dimensions)
        block = QueryBlock(query_table["id"].to_numpy(), vectors, bound, skip_own)
        broadcast_block = spark.sparkContext.broadcast(block)
        _search_block(broadcast_block, candidates, k).write.parquet(
            f"{output_dir}/first_query={start}"
        )
        broadcast_block.destroy()
    return (
        spark.read.schema(NEIGHBOURS_SCHEMA)
        .parquet(output_dir)
        .select(NEIGHBOURS_SCHEMA.names)
    )


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    """Select `id`, `vector` and squared norm `energy`, dropping rows with nulls or oversized norms."""
    vector = F.col("vector").cast("array<long>")
    squared_norm = F.aggregate(
        vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    vectors = df.select(F.col("vec_id").cast("long"), vector, squared_norm)
    vectors = vectors.toDF("id", "vector", "energy")
    return vectors.where(F.col("id").isNotNull() & (F.col("energy") < MAX_SQUARED_NORM))


def _to_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to `dimensions`.

    Truncation is safe because components beyond the longest query would be multiplied by zero.
    """
    lengths = vectors.value_lengths().to_numpy()
    mask = np.arange(dimensions) < lengths[:, None]
    flat_indices = (np.cumsum(lengths) - lengths)[:, None] + np.arange(dimensions)
    matrix = np.zeros(mask.shape, np.int64)
    matrix[mask] = vectors.flatten().to_numpy()[flat_indices[mask]]
    return matrix


def _search_block(block: Broadcast, candidates: DataFrame, k: int) -> DataFrame:
    top_candidates = candidates.mapInArrow(
        partial(
            _select_top_candidates, block, _find_kth_scores(block, candidates, k), k
        ),
        "query_id long, vec_id long, score long",
    )
    ranked = top_per_group(top_candidates, "query_id", [F.desc("score"), "vec_id"], k)
    return ranked.withColumnRenamed("place", "rank")


def _find_kth_scores(block: Broadcast, candidates: DataFrame, k: int) -> np.ndarray:
    """Return each query's kth highest score, or the lower bound if it has under `k` candidates."""
    floors = np.full(len(block.value.ids), -block.value.bound)
    range_bits = (2 * block.value.bound).bit_length()
    bin_desc_window = Window.partitionBy("query").orderBy(F.desc("bin"))
    while range_bits:
        range_bits = max(0, range_bits - BIN_BITS)
        histogram_fn = partial(_build_histograms, block, floors.copy(), range_bits, k)
        kth_bins = (
            candidates.mapInArrow(histogram_fn, "query long, bin long, count long")
            .groupBy("query", "bin")
            .agg(F.sum("count").alias("count"))
            .withColumn("so_far", F.sum("count").over(bin_desc_window))
            .where((F.col("so_far") >= k) & (F.col("so_far") - F.col("count") < k))
            .toArrow()
        )
        floors[kth_bins["query"].to_numpy()] += kth_bins["bin"].to_numpy() << range_bits
    return floors


def _build_histograms(
    block: Broadcast,
    floors: np.ndarray,
    width_bits: int,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's per-query score histograms from `floors` up. The top bin is unbounded."""
    counts = np.zeros((len(floors), NUM_BINS), np.int64)
    for query_slice, _, scores in block.value.scores(batches):
        bins = np.minimum(
            (scores - floors[query_slice, None]) >> width_bits, NUM_BINS - 1
        )
        flat_indices = (np.arange(len(bins))[:, None] * NUM_BINS + bins)[bins >= 0]
        counts[query_slice] += np.bincount(
            flat_indices, minlength=len(bins) * NUM_BINS
        ).reshape(-1, NUM_BINS)
    # Prune bins with at least k higher scores in this partition: they cannot hold the global kth.
    counts_above = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
    query_idx, bins = np.nonzero((counts > 0) & (counts_above < k))
    yield pa.record_batch(
        {"query": query_idx, "bin": bins, "count": counts[query_idx, bins]}
    )


def _select_top_candidates(
    block: Broadcast, kth_scores: np.ndarray, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield candidates above each query's kth score, plus the `k` lowest-id ties in each chunk."""
    for query_slice, ids, scores in block.value.scores(batches):
        thresholds = kth_scores[query_slice, None]
        ties = scores == thresholds
        query_idx, candidate_idx = np.nonzero(
            (scores > thresholds) | ties & (np.cumsum(ties, axis=1) <= k)
        )
        arrays = [
            block.value.ids[query_slice][query_idx],
            ids[candidate_idx],
            scores[query_idx, candidate_idx],
        ]
        yield pa.record_batch(arrays, ["query_id", "vec_id", "score"])
