"""Skew-resistant joins and per-group selections."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from linkloom.plans.lineage import measure, tally
from linkloom.plans.tuning import (
    get_broadcast_threshold,
    get_int_setting,
    get_shuffle_partitions,
)

SLICE_ROWS_SETTING = "spark.linkloom.sliceRows"
SLICE_ROWS = 200_000
PROBES_PER_SLICE = 100
# Each side of a many-to-many join tile holds 1/100 of a salt bucket: 4 million pairs by default.
SLICE_TO_TILE = 100
# Caps the broadcast list of hot keys. Any key cut from the list holds under 0.001% of the rows.
MOST_HOT_KEYS = 100_000
# Per-task build-side limit for a hash join, which avoids sorting the fact table but cannot spill.
MOST_HASHED_BYTES = 32 * 1024**2


@dataclass(frozen=True)
class LookupTable:
    """The materialized dimension side of a `lookup`, with its measured size in bytes."""

    rows: DataFrame
    num_bytes: int

    @classmethod
    def of(cls, rows: DataFrame) -> LookupTable:
        """Materialize the rows and measure their size in the same pass."""
        materialized_df, metrics = measure(rows, bytes=_total_bytes(rows))
        return cls(materialized_df, metrics["bytes"] or 0)

    @classmethod
    def of_stored(cls, rows: DataFrame) -> LookupTable:
        """Measure rows that are already materialized and therefore cheap to rescan."""
        return cls(rows, tally(rows, bytes=_total_bytes(rows))["bytes"] or 0)

    def where(self, condition: Column) -> LookupTable:
        """Filter the rows, keeping the original size as an upper bound."""
        return LookupTable(self.rows.where(condition), self.num_bytes)

    def select(self, *names: str, **aliases: str) -> LookupTable:
        """Select columns, aliasing with `new_name=old_name`. The size remains an upper bound."""
        columns = [*names, *[F.col(old).alias(new) for new, old in aliases.items()]]
        return LookupTable(self.rows.select(columns), self.num_bytes)


def _total_bytes(rows: DataFrame) -> Column:
    column_sizes = [
        _estimate_bytes(F.col(field.name), field.dataType) for field in rows.schema
    ]
    return F.sum(F.lit(sum(column_sizes, 8)))


def _estimate_bytes(column: Column, kind: DataType) -> Column | int:
    if isinstance(kind, StructType):
        field_sizes = [
            _estimate_bytes(column[field.name], field.dataType) for field in kind
        ]
        return sum(field_sizes, 8)
    if isinstance(kind, ArrayType):
        element_size = _estimate_bytes(F.get(column, 0), kind.elementType)
        return (
            24 + F.coalesce(F.array_size(column), F.lit(0)).cast("long") * element_size
        )
    if isinstance(kind, StringType):
        return 16 + F.coalesce(F.octet_length(column), F.lit(0))
    return 8


def explode_range(count: Column) -> Column:
    """Generate one row per integer in `[0, count)`. `count` must be positive; null means 1."""
    return F.explode(F.sequence(F.lit(0), F.coalesce(count, F.lit(1)).cast("int") - 1))


def lookup(
    facts: DataFrame,
    details: DataFrame | LookupTable,
    key: str | Sequence[str],
    how: str = "inner",
    *,
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Join `facts`, whose join key may be skewed, to the unskewed dimension table `details`.

    `details` is broadcast if its measured size is within `get_broadcast_threshold`. Otherwise each
    hot key's fact rows are salted into buckets of bounded size (slices), and its dimension rows are
    replicated to each bucket. Either way the result matches a plain inner, left, semi or anti join.

    Detecting hot keys takes an extra scan of `facts`. If it is expensive to compute, materialize it
    first, or pass a cheaper DataFrame with the same keys as `skew_of`.
    """
    keys = [key] if isinstance(key, str) else list(key)
    details = details if isinstance(details, LookupTable) else LookupTable.of(details)
    if details.num_bytes <= get_broadcast_threshold(facts.sparkSession):
        return facts.join(F.broadcast(details.rows), keys, how)

    dtypes = dict(facts.dtypes)
    key_hash = F.xxhash64(*[F.col(name).try_cast(dtypes[name]) for name in keys])
    hot_keys = _estimate_hot_keys(facts if skew_of is None else skew_of, key_hash)
    # Either hint also stops Spark from auto-broadcasting a table just measured as too large.
    can_hash = details.num_bytes <= MOST_HASHED_BYTES * get_shuffle_partitions(
        facts.sparkSession
    )
    strategy = "shuffle_hash" if can_hash else "merge"
    if hot_keys is None:
        return facts.join(details.rows.hint(strategy), keys, how)

    def add_salt(rows: DataFrame, salt: Column) -> DataFrame:
        joined_df = rows.join(
            F.broadcast(hot_keys), key_hash == F.col("_key_hash"), "left"
        )
        return joined_df.select(*rows.columns, salt.alias("_slice"))

    # Salts must be deterministic across task retries, so sums of doubles and arrays are not hashed.
    # Including the partition id also spreads duplicate rows across buckets.
    stable_cols = [
        name for name, dtype in dtypes.items() if dtype in ("bigint", "int", "string")
    ]
    row_hash = F.hash(*stable_cols, F.spark_partition_id())
    salted_facts = add_salt(facts, F.coalesce(F.pmod(row_hash, "_slices"), F.lit(0)))
    replicated_details = add_salt(details.rows, explode_range(F.col("_slices"))).hint(
        strategy
    )
    return salted_facts.join(replicated_details, [*keys, "_slice"], how).drop("_slice")


def _get_rows_per_slice(rows: DataFrame) -> int:
    return get_int_setting(rows.sparkSession, SLICE_ROWS_SETTING, SLICE_ROWS)


def _estimate_hot_keys(facts: DataFrame, key_hash: Column) -> DataFrame | None:
    """Sample for keys that need multiple salt buckets. This affects load balance, not results."""
    rows_per_slice = _get_rows_per_slice(facts)
    fraction = min(1.0, PROBES_PER_SLICE / rows_per_slice)
    num_slices = F.ceil(F.count("*") / (fraction * rows_per_slice)).cast("int")
    hot_keys, metrics = measure(
        facts.select(key_hash.alias("_key_hash"))
        .sample(fraction=fraction, seed=0)
        .groupBy("_key_hash")
        .agg(num_slices.alias("_slices"))
        .where(F.col("_slices") > 1),
        keys=F.count("*"),
    )
    if metrics["keys"] > MOST_HOT_KEYS:
        return hot_keys.orderBy(F.desc("_slices"), "_key_hash").limit(MOST_HOT_KEYS)
    return hot_keys if metrics["keys"] else None


def tiled_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on a key that may be skewed on both sides. Materialize both inputs first.

    Each hot key's cross product is split into a grid of bounded-size tiles, which are joined
    independently. Rows within each input should be distinct.
    """
    tile_size = max(2, _get_rows_per_slice(left) // SLICE_TO_TILE)
    keys_df = left.select(key, F.lit(True).alias("is_left")).union(
        right.select(key, F.lit(False))
    )
    grids = LookupTable.of(
        keys_df.groupBy(key)
        .agg(
            F.ceil(F.count_if("is_left") / tile_size).cast("int").alias("_rows"),
            F.ceil(F.count_if(~F.col("is_left")) / tile_size)
            .cast("int")
            .alias("_columns"),
        )
        .where(
            (F.least("_rows", "_columns") > 0) & (F.greatest("_rows", "_columns") > 1)
        )
    )
    keys = [key]
    if grids.num_bytes:
        keys += ["_row", "_column"]
        left = _assign_tiles(left, grids, key, "_row", "_column")
        right = _assign_tiles(right, grids, key, "_column", "_row")
    # An explicit count stops AQE from coalescing partitions with small input but large output.
    num_partitions = get_shuffle_partitions(left.sparkSession)
    left = left.repartition(num_partitions, *keys)
    right = right.repartition(num_partitions, *keys)
    return left.join(right.hint("merge"), keys).drop("_row", "_column")


def _assign_tiles(
    rows: DataFrame, grids: LookupTable, key: str, one: str, every: str
) -> DataFrame:
    """Hash each row to an index on axis `one` of its key's grid and replicate it along `every`."""
    index = F.coalesce(F.pmod(F.hash(*rows.columns), f"{one}s"), F.lit(0))
    return lookup(rows, grids, key, "left").select(
        *rows.columns, index.alias(one), explode_range(F.col(f"{every}s")).alias(every)
    )


def repeat_rows(rows: DataFrame, num_copies: Column, index: str) -> DataFrame:
    """Replicate each row `num_copies` times, numbering the copies from 0 in the column `index`.

    Rows with many copies are expanded across multiple tasks. Materialize the input first.
    """
    size = _get_rows_per_slice(rows)
    small = rows.where(num_copies.between(1, size)).withColumn("_slice", F.lit(0))
    large = rows.where(num_copies > size).withColumn(
        "_slice", explode_range(F.ceil(num_copies / size))
    )
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    slice_start = F.col("_slice").cast("long") * size
    return (
        small.union(large.repartition(num_partitions, *large.columns))
        .withColumn(
            "_offset", explode_range(F.least(num_copies - slice_start, F.lit(size)))
        )
        .select(*rows.columns, (slice_start + F.col("_offset")).alias(index))
    )


def top_per_group(
    rows: DataFrame, group_col: str, order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top `count` rows of each group, numbered from 1 in the column `place`.

    For counts up to 1,000, Spark also applies the limit before the shuffle, so even the largest
    group receives only `count` rows from each task.
    """
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return rows.withColumn("place", row_number).where(F.col("place") <= count)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to `order_by`, using map-side partial aggregation."""
    value_cols = [name for name in rows.columns if name not in (*keys, *order_by)]
    latest = F.max_by(F.struct(*order_by, *value_cols), F.struct(*order_by)).alias(
        "_latest"
    )
    return (
        rows.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(*rows.columns)
    )
