"""Mitigate skew by splitting hubs: pages with too many out-links for one adjacency list or task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.plans.lineage import materialize
from linkloom.plans.ordering import with_running_totals
from linkloom.plans.skew import LookupTable, explode_range, lookup, repeat_rows
from linkloom.plans.tuning import MIN_ROWS_PER_TASK, get_int_setting

LIST_LENGTH_SETTING = "spark.linkloom.listLength"
MAX_LIST_LENGTH = 250_000
# Parts are hash-partitioned, so several small ones balance better than one large one.
PARTS_PER_LIST = 8


def get_max_list_length(spark: SparkSession, num_links: int) -> int:
    """Return the adjacency list length limit, which bounds row size and keeps tasks balanced."""
    default_length = min(MAX_LIST_LENGTH, max(MIN_ROWS_PER_TASK, num_links // 8))
    return get_int_setting(spark, LIST_LENGTH_SETTING, default_length)


@dataclass(frozen=True)
class Hubs:
    """Hub layout: `pages` maps each hub to its number of `parts`, of about `part_length` links each."""

    pages: LookupTable
    part_length: int

    @classmethod
    def among(cls, pages: DataFrame, max_list_length: int) -> Hubs:
        """Find the pages whose `width` (out-link row count) exceeds `max_list_length`."""
        part_length = max(1, max_list_length // PARTS_PER_LIST)
        num_parts = F.ceil(F.col("width") / part_length).cast("int").alias("parts")
        hub_pages = pages.where(F.col("width") > max_list_length).select(
            "page_id", num_parts
        )
        return cls(LookupTable.of(hub_pages.repartition("page_id")), part_length)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into non-hub rows, with `part` 0, and hub rows, with their `parts` count."""
        non_hub_rows = lookup(df, self.pages, "page_id", "left_anti").withColumn(
            "part", F.lit(0)
        )
        return non_hub_rows, lookup(df, self.pages, "page_id")

    def deal(
        self, links: DataFrame, weights: Sequence[str], ordered: bool
    ) -> DataFrame:
        """Assign each link a `part`. Hub links are split by hash, or by target range if `ordered`.

        Duplicate links are indistinguishable, so they are counted first and then expanded with an
        index. This keeps the assignment deterministic across task retries.
        """
        non_hub_links, hub_links = self.split(links)
        num_entries = (F.lit(1) if weights else F.count("*")).alias("entries")
        weight_sums = [F.sum(name).alias(name) for name in weights]
        pairs = hub_links.groupBy("page_id", "to_page", "parts").agg(
            num_entries, *weight_sums
        )
        part = F.pmod(F.hash("to_page", "nth"), "parts")
        if ordered:
            pairs = with_running_totals(
                pairs, ["to_page"], ["page_id"], through=F.col("entries")
            )
            part = F.expr(f"int((through - entries + nth) div {self.part_length})")
        assigned_links = repeat_rows(
            materialize(pairs), F.col("entries"), "nth"
        ).withColumn("part", part)
        return non_hub_links.union(assigned_links.select(non_hub_links.columns))

    def to_every_part(self, values: DataFrame) -> DataFrame:
        """Add `part` to per-page values, replicating each hub's row across all its parts."""
        with_parts = values.join(
            self.pages.rows.hint("shuffle_hash"), "page_id", "left"
        )
        replicated = with_parts.withColumn("part", explode_range(F.col("parts"))).drop(
            "parts"
        )
        # Partitioning by page alone would put all parts of a hub in a single task.
        return replicated.repartition("page_id", "part")
