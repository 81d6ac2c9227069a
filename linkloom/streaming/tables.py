"""Incremental tables for streaming jobs, whose write cost scales with batch size, not table size.

Tables are partitioned by day or by hash. Each version adds one directory, called a *layer*, to
every partition it writes to, and reads scan only the partitions they need.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkloom.plans.lineage import materialize_to_parquet
from linkloom.plans.pruning import build_pruning_filter
from linkloom.plans.skew import LookupTable, latest_per_key, lookup
from linkloom.sources.schemas import BIGINT, columns, conform_to_schema
from linkloom.sources.versioned import VersionedTable

MAX_LAYERS = 16


def hash_bucket(num_buckets: int, *keys: str) -> Column:
    """Hash the key columns into one of `num_buckets` buckets."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets))


class PartitionedTable:
    """An append-only table partitioned by `part`. Rows with the same `keys` must share a partition.

    A partition with `most_layers` layers is compacted into one, which bounds its read cost.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        part: Column,
        most_layers: int = MAX_LAYERS,
    ) -> None:
        self.stored = VersionedTable(spark, path)
        self.schema = schema
        self.keys = list(keys)
        self.part = part
        self.most_layers = most_layers
        self._layer_schema = StructType([*schema, *columns(_version=BIGINT)])

    def has(self, version: int) -> bool:
        return version <= max(self.stored.versions(), default=-1)

    def parts_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition values of `df`."""
        return {partition for (partition,) in df.select(self.part).distinct().collect()}

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot preceding version `before`."""
        return self._combined(self._layers(before).values()).select(self.schema.names)

    def matching(
        self,
        probe_df: DataFrame,
        join_keys: Sequence[str],
        before: int,
        reach: Sequence[int] = (0,),
    ) -> DataFrame:
        """Semi-join the snapshot preceding version `before` with `probe_df` on `join_keys`.

        Only the partitions of `probe_df`, shifted by each offset in `reach`, are scanned.
        """
        layers = self._layers(before)
        if not layers:
            return self._scan([]).drop("_version")
        partitions = {
            partition + offset
            for partition in self.parts_of(probe_df)
            for offset in reach
        }
        key_lookup = LookupTable.of(probe_df.select(*join_keys).distinct())
        pruning_filter = build_pruning_filter(key_lookup.rows, join_keys[0])
        return self._combined(
            [layers[partition] for partition in partitions & layers.keys()],
            keep=lambda df: lookup(
                df.where(pruning_filter), key_lookup, join_keys, "left_semi"
            ),
        ).select(self.schema.names)

    def add_unseen(self, df: DataFrame, version: int) -> DataFrame:
        """Append and return the distinct rows with new keys. A replay returns the same rows."""
        new_rows = materialize_to_parquet(conform_to_schema(df, self.schema).distinct())
        if self._layers(version):
            existing_rows = self.matching(new_rows, self.keys, version)
            new_rows = materialize_to_parquet(
                new_rows.join(existing_rows, self.keys, "anti")
            )
        self.add(new_rows, version)
        return new_rows

    def add(self, df: DataFrame, version: int) -> None:
        """Commit `df`, which must have at most one row per key. No-op if `version` exists."""
        if self.has(version):
            return
        df = conform_to_schema(
            df.withColumn("_version", F.lit(version)), self._layer_schema
        )
        partitions = self._layers(version).values()
        retained_dirs = [
            folder
            for layers in partitions
            if len(layers) < self.most_layers
            for folder in layers
        ]
        if to_compact := [
            layers for layers in partitions if len(layers) >= self.most_layers
        ]:
            df = self._combined(to_compact, newest=df)
        rebalanced = df.withColumn("part", self.part).hint("rebalance", "part")
        self.stored.commit_parts(
            rebalanced.sortWithinPartitions("part", *self.keys), version, retained_dirs
        )
        self.stored.retire_old_versions()

    def _layers(self, before: int | None) -> dict[int, list[str]]:
        """Return the layer directories of each partition, oldest first."""
        versions = [v for v in self.stored.versions() if before is None or v < before]
        layers = defaultdict(list)
        for folder in self.stored.folders(versions[-1]) if versions else ():
            layers[int(folder.rpartition("=")[2])].append(folder)
        return layers

    def _scan(self, folders: list[str]) -> DataFrame:
        return self.stored.read_folders(self._layer_schema, folders)

    def _combined(
        self,
        partitions: Collection[list[str]],
        keep: Callable[[DataFrame], DataFrame] = lambda df: df,
        newest: DataFrame | None = None,
    ) -> DataFrame:
        """Scan the partitions, apply the `keep` filter, and union with `newest` if given."""
        df = keep(self._scan([folder for layers in partitions for folder in layers]))
        return df if newest is None else df.unionByName(newest)


class UpsertTable(PartitionedTable):
    """A merge-on-read table in which a row replaces any earlier row with the same keys."""

    def _combined(
        self,
        partitions: Collection[list[str]],
        keep: Callable[[DataFrame], DataFrame] = lambda df: df,
        newest: DataFrame | None = None,
    ) -> DataFrame:
        """Merge the delta layers into the base. Deltas are small, so the base is not shuffled."""
        base_df = super()._combined([layers[:1] for layers in partitions], keep)
        if newest is None and all(len(layers) == 1 for layers in partitions):
            return base_df
        delta_df = super()._combined(
            [layers[1:] for layers in partitions], keep, newest
        )
        updates = LookupTable.of(latest_per_key(delta_df, self.keys, ["_version"]))
        return lookup(base_df, updates, self.keys, "left_anti").unionByName(
            updates.rows
        )
