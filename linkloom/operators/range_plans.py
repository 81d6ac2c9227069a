"""Plans for range-partitioned reads on an integer key, with the row count of each range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.plans.ordering import with_running_totals
from linkloom.sources.ranges import (
    MAX_RANGES,
    KeyRange,
    build_contiguous_ranges,
    build_equal_width_ranges,
    profile_key,
)
from linkloom.sources.schemas import BIGINT, INT, columns, create_literal_df

RANGE_PLAN_SCHEMA = columns(
    range_id=INT, range_start=BIGINT, range_end=BIGINT, num_rows=BIGINT
)


def plan_equal_width_ranges(
    df: DataFrame, key: str, max_ranges: int = MAX_RANGES
) -> DataFrame:
    """Return the ranges a partitioned read uses, including empty ones. Uneven counts reveal skew."""
    ranges = build_equal_width_ranges(profile_key(df, key), max_ranges)
    counts = (
        df.agg(*[F.count_if(key_range.holds(key)) for key_range in ranges]).first()
        if ranges
        else []
    )
    return _build_plan_df(df.sparkSession, ranges, counts)


def plan_balanced_ranges(
    df: DataFrame, key: str, max_ranges: int = MAX_RANGES
) -> DataFrame:
    """Return ranges with similar row counts, each at most one key's rows over the target size.

    Boundaries come from exact cumulative counts, because approximate quantiles are doubles and
    cannot distinguish large 64-bit keys.
    """
    keys = df.select(key).dropna()
    total = max(keys.count(), 1)
    key_counts = with_running_totals(
        keys.groupBy(key).count(), [key], through=F.col("count")
    )
    preceding_rows = F.col("through") - F.col("count")
    buckets = (
        key_counts.groupBy(
            F.call_function("div", preceding_rows * max_ranges, F.lit(total))
        )
        .agg(
            F.min(key).alias("least"),
            F.max(key).alias("greatest"),
            F.sum("count").alias("rows"),
        )
        .collect()
    )
    buckets.sort(key=lambda bucket: bucket.least)
    starts = [bucket.least for bucket in buckets]
    ranges = build_contiguous_ranges(starts, buckets[-1].greatest) if buckets else []
    return _build_plan_df(df.sparkSession, ranges, [bucket.rows for bucket in buckets])


def _build_plan_df(
    spark: SparkSession, ranges: Sequence[KeyRange], counts: Sequence[int]
) -> DataFrame:
    rows = [
        (range_id, *key_range, count)
        for range_id, (key_range, count) in enumerate(zip(ranges, counts))
    ]
    return create_literal_df(spark, rows, RANGE_PLAN_SCHEMA)
