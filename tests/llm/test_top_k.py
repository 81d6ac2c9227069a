"""Tests for top-k search, against a reference that sorts all scores."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql.types import ArrayType

from linkloom.llm.top_k import NEIGHBOURS_SCHEMA, quantize_vector, top_k
from linkloom.plans.tuning import session_settings
from linkloom.sources.schemas import BIGINT, DOUBLE, columns
from tests.comparing import collect_sorted_rows
from tests.llm.texts import with_clashing_columns

VECTORS_SCHEMA = columns(vec_id=BIGINT, vector=ArrayType(BIGINT))


def reference_top_k(queries, candidates, k, skip_own=True):
    neighbours = []
    for query_id, query in queries:
        eligible = [row for row in candidates if not skip_own or row[0] != query_id]
        scores = sorted(
            (-sum(a * b for a, b in zip(query, v)), vec_id) for vec_id, v in eligible
        )
        neighbours += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scores[:k], 1)
        ]
    return sorted(neighbours)


@pytest.mark.parametrize("largest", [1, 300, 2**29])
def test_handles_ties_and_large_values_across_blocks_and_batches(
    spark, frame, as_if_huge, largest
):
    rng = random.Random(largest)
    rows = [
        (n, [rng.randint(-largest, largest) for _ in range(4)]) for n in range(-20, 130)
    ]
    # A third of the rows are duplicates of one vector.
    rows += [(n, rows[0][1]) for n in range(200, 275)]
    rng.shuffle(rows)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 40}):
        candidates_df = frame(rows, VECTORS_SCHEMA).repartition(2)
        neighbours_df = top_k(
            frame(rows[:30], VECTORS_SCHEMA), candidates_df, 5, block_size=16
        )
    assert collect_sorted_rows(neighbours_df) == reference_top_k(rows[:30], rows, 5)


@pytest.mark.parametrize("skip_own", [True, False])
def test_handles_edge_case_vectors_and_fewer_than_k_candidates(frame, skip_own):
    valid_rows = [(1, [1, 2]), (2, []), (3, [-5]), (4, [1, 1, 9]), (4, [1, 1, 9])]
    invalid_rows = [(5, None), (6, [1, None]), (None, [1, 1]), (7, [2**31, 0])]
    vectors_df = with_clashing_columns(frame(valid_rows + invalid_rows, VECTORS_SCHEMA))
    neighbours_df = top_k(vectors_df, vectors_df, 9, skip_own=skip_own)
    assert collect_sorted_rows(neighbours_df) == reference_top_k(
        valid_rows[:4], valid_rows, 9, skip_own
    )


def test_returns_empty_result_without_queries_or_eligible_candidates(frame):
    single_row_df = frame([(1, [1])], VECTORS_SCHEMA)
    empty_df = frame([], VECTORS_SCHEMA)
    for queries, candidates in [
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ]:
        neighbours_df = top_k(queries, candidates, 3)
        assert (
            neighbours_df.columns == NEIGHBOURS_SCHEMA.names and neighbours_df.isEmpty()
        )


def test_quantize_rounds_down_and_nulls_non_finite_or_overflowing_values(frame):
    values = [0.5, -0.001, None, math.nan, -math.inf, 1e300]
    quantized_df = frame([(values,)], columns(x=ArrayType(DOUBLE))).select(
        quantize_vector("x", 256)
    )
    assert collect_sorted_rows(quantized_df) == [([128, -1, None, None, None, None],)]
