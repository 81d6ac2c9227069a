"""Compute row numbers and running totals without sending a whole table or group to one task.

The table is range-partitioned into blocks by its sort order. Each block is scanned independently
and offset by the totals of the preceding blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.plans.lineage import materialize
from linkloom.plans.tuning import get_shuffle_partitions


def assign_ordered_blocks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a `block` ID that increases with `order_by` and splits the rows roughly evenly.

    Range boundaries come from a sample, so the result is materialized to keep them fixed.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "block", F.spark_partition_id()
    )
    return materialize(partitioned)


def repartition_by_block(blocks: DataFrame) -> DataFrame:
    """Repartition by block ID ahead of a window over blocks.

    Hash partitioning would give some tasks several blocks and others none.
    """
    return blocks.repartitionById(get_shuffle_partitions(blocks.sparkSession), "block")


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
    **amounts: Column,
) -> DataFrame:
    """Add a running total, including the current row, for each named amount.

    Totals restart for each `group_by` group, and `order_by` must be unique within a group. An
    amount of 1 gives one-based row numbers. The output partitions are also in sort order.
    """
    blocks = assign_ordered_blocks(df.withColumns(amounts), [*group_by, *order_by])
    offset_window = (
        Window.partitionBy(*group_by)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = (
        Window.partitionBy("block", *group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offset_columns = {f"_{name}": F.sum(name).over(offset_window) for name in amounts}
    # A struct makes the join null-safe: unlike separate columns, its null fields compare equal.
    join_key = F.struct("block", *group_by)
    # Only a block's first group can start in an earlier block, so there is at most one row per block.
    offsets = (
        blocks.groupBy("block", *group_by)
        .agg(*[F.sum(name).alias(name) for name in amounts])
        .withColumns(offset_columns)
        .dropna(how="all", subset=list(offset_columns))
        .select(join_key.alias("_section"), *offset_columns)
    )
    totals = {
        name: F.coalesce(f"_{name}", F.lit(0)) + F.sum(name).over(running_window)
        for name in amounts
    }
    joined = blocks.join(F.broadcast(offsets), join_key == F.col("_section"), "left")
    return (
        repartition_by_block(joined)
        .withColumns(totals)
        .drop("block", "_section", *offset_columns)
    )


def get_top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top `n` rows, numbered from 1 in `place`, without a full sort."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
