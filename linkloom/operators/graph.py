"""Partitioned adjacency lists for iterative message passing over a link table.

Links are grouped by source, hash-partitioned and checkpointed once. Each step joins one row per
page to its co-partitioned adjacency list and shuffles only the messages, after map-side aggregation
by target. A page with a high in-degree therefore costs one row per task, and the links are never
reshuffled.

Adjacency lists are bounded in size. The targets of a *hub*, a page whose out-degree exceeds the
maximum list length, are split into several `part`s spread across partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.operators.hubs import Hubs, get_max_list_length
from linkloom.operators.links import (
    with_reversed_links,
    select_complete_links,
    explode_endpoints,
    sum_incoming,
    sum_outgoing,
    to_undirected_links,
)
from linkloom.plans.lineage import materialize, measure, materialize_to_parquet
from linkloom.plans.tuning import fixed_partitioning, choose_num_partitions

# Weight column for unweighted graphs, in which every link row counts as 1.
UNIT_WEIGHT = "links"


@dataclass(frozen=True)
class Graph:
    """A link graph stored as adjacency lists. Create one with `Graph.build`.

    `nodes` has one row per page and part, with `page_id`, the page's totals `out_<weight>` and
    `in_<weight>`, and `targets`, an array of page ids (or of structs if there are `weights`).
    `hubs` is None if every page's targets fit in one list.
    """

    nodes: DataFrame
    hubs: Hubs | None
    weights: tuple[str, ...]
    num_pages: int
    num_links: int
    partitions: int

    @classmethod
    def build(
        cls,
        raw_links: DataFrame,
        weights: Sequence[str] = (),
        *,
        ordered: bool = False,
        load: int = 1,
    ) -> Graph:
        """Build a graph from the links with both endpoints, counting duplicates and self-links.

        `weights` names the numeric columns to keep for each link. If it is empty, pages get the
        totals `out_links` and `in_links`. `ordered` sorts each page's targets, as `link_number`
        requires. `load` divides the partition size, for steps whose state is much larger than a
        rank. `raw_links` is scanned twice, so materialize it first if it is expensive to compute.
        """
        spark = raw_links.sparkSession
        links = select_complete_links(raw_links, *weights)
        pages, metrics = measure(
            _compute_page_totals(links, weights),
            pages=F.count("*"),
            links=F.coalesce(F.sum("width"), F.lit(0)),
            widest=F.coalesce(F.max("width"), F.lit(0)),
        )
        num_partitions = choose_num_partitions(spark, metrics["links"] * load)
        max_list_length = get_max_list_length(spark, metrics["links"])
        with fixed_partitioning(spark, num_partitions):
            links, hubs = links.withColumnRenamed("from_page", "page_id"), None
            if metrics["widest"] > max_list_length:
                hubs = Hubs.among(pages, max_list_length)
                links = hubs.deal(links, weights, ordered)
            keys = _node_keys(hubs)
            # Repartition first, since collecting lists map-side would not shrink the shuffle.
            adjacency_lists = (
                links.repartition(*keys)
                .groupBy(*keys)
                .agg(*cls._lists(weights, ordered))
            )
            nodes = materialize(
                _route_to_nodes(pages.drop("width"), hubs).join(
                    adjacency_lists, keys, "left"
                )
            )
        return cls(
            nodes,
            hubs,
            tuple(weights),
            metrics["pages"],
            metrics["links"],
            num_partitions,
        )

    @classmethod
    def of_counted(cls, link_counts: DataFrame) -> Graph:
        """Build a graph from a table with one row per pair and its link count in `copies`."""
        return cls.build(
            link_counts.withColumnRenamed("copies", UNIT_WEIGHT), [UNIT_WEIGHT]
        )

    @classmethod
    def of_neighbours(cls, links: DataFrame, *, load: int = 1) -> Graph:
        """Build an undirected graph without duplicate links or self-links."""
        return cls.build(
            with_reversed_links(materialize_to_parquet(to_undirected_links(links))),
            load=load,
        )

    @property
    def spark(self) -> SparkSession:
        return self.nodes.sparkSession

    @property
    def pages(self) -> DataFrame:
        """One row per page, with its totals and annotations."""
        return self.per_page(self.nodes)

    @property
    def keys(self) -> list[str]:
        """The columns that identify a node and form the partition key."""
        return _node_keys(self.hubs)

    def stepping(self) -> AbstractContextManager[None]:
        """Return a context that keeps shuffles co-partitioned with `nodes`. Run steps inside it."""
        return fixed_partitioning(self.spark, self.partitions)

    def attach(self, values: DataFrame, *, keep_all: bool = False) -> DataFrame:
        """Join per-page `values` to the nodes. `keep_all` retains unmatched nodes, with nulls."""
        how = "right" if keep_all else "inner"
        return _route_to_nodes(values, self.hubs).join(self.nodes, self.keys, how)

    def per_page(self, nodes: DataFrame) -> DataFrame:
        """Reduce nodes to one row per page and drop the adjacency lists."""
        if self.hubs is not None:
            nodes = nodes.where(F.col("part") == 0)
        return nodes.drop("part", "targets")

    def send(self, nodes: DataFrame) -> DataFrame:
        """Explode nodes into one message per link, with their columns, `to_page` and the weights."""
        return nodes.select(self._each_link)

    def send_and_keep(self, nodes: DataFrame) -> DataFrame:
        """Like `send` for the nodes marked `active`, plus a self-message for every page.

        The self-message, identified by `is_self_message`, carries the page's state, so each step
        references the previous one only once. Joining the state back in would instead double the
        query plan at every step.
        """
        messages = nodes.select(self._self_and_each_link)
        if self.hubs is not None:
            messages = messages.where(~is_self_message() | (F.col("part") == 0))
        return messages.select("*", "_link.*") if self.weights else messages

    def receive(self, messages: DataFrame, combined: Sequence[Column]) -> DataFrame:
        """Aggregate messages by target, returning `page_id` and the `combined` aggregates."""
        return messages.groupBy(self._recipient).agg(*combined)

    def annotate(self, values: DataFrame) -> Graph:
        """Return a graph with the columns of `values` added to its pages, null where unmatched."""
        with self.stepping():
            return replace(self, nodes=materialize(self.attach(values, keep_all=True)))

    def link_number(self) -> Column:
        """Return the 1-based position of a `send_and_keep` row among its source's links."""
        if self.hubs is None:
            return F.col("_slot")
        return F.col("part").cast("long") * self.hubs.part_length + F.col("_slot")

    def without(self, pages: DataFrame) -> Graph:
        """Return a graph without these pages' nodes. Links to them remain as dangling links."""
        excluded_keys = _route_to_nodes(pages.select("page_id"), self.hubs)
        is_first_part = F.lit(True) if self.hubs is None else F.col("part") == 0
        with self.stepping():
            nodes, metrics = measure(
                self.nodes.join(excluded_keys, self.keys, "left_anti"),
                pages=F.count_if(is_first_part),
                links=F.coalesce(F.sum(F.array_size("targets")), F.lit(0)),
            )
        return replace(
            self, nodes=nodes, num_pages=metrics["pages"], num_links=metrics["links"]
        )

    @staticmethod
    def _lists(weights: Sequence[str], ordered: bool) -> list[Column]:
        targets = F.collect_list(
            F.struct("to_page", *weights) if weights else "to_page"
        )
        return [(F.sort_array(targets) if ordered else targets).alias("targets")]

    # These expressions are cached because every step reuses them.

    @cached_property
    def _recipient(self) -> Column:
        return F.col("to_page").alias("page_id")

    @cached_property
    def _each_link(self) -> list[Column]:
        if self.weights:
            return [F.col("*"), F.inline("targets")]
        return [
            F.col("*"),
            F.explode("targets").alias("to_page"),
            F.lit(1).alias(UNIT_WEIGHT),
        ]

    @cached_property
    def _self_and_each_link(self) -> list[Column]:
        self_target, name = F.col("page_id"), "to_page"
        if self.weights:
            null_weights = [F.lit(None).alias(weight) for weight in self.weights]
            self_target = F.struct(self_target.alias("to_page"), *null_weights)
            name = "_link"
        self_and_targets = F.when(
            F.col("active"), F.concat(F.array(self_target), "targets")
        )
        recipients = F.coalesce(self_and_targets, F.array(self_target))
        return [F.col("*"), F.posexplode(recipients).alias("_slot", name)]


class TwoWayGraph(Graph):
    """A graph for traversing links in both directions at once. Create one with `of`.

    Each node stores both `sources` and `targets`. The totals `out_along` and `out_against` are the
    page's out-degree and in-degree.
    """

    @classmethod
    def of(cls, links: DataFrame, *, load: int = 1) -> TwoWayGraph:
        direction_flags = {
            "along": (~F.col("turned")).cast("int"),
            "against": F.col("turned").cast("int"),
        }
        graph = cls.build(
            with_reversed_links(select_complete_links(links)).withColumns(
                direction_flags
            ),
            list(direction_flags),
            load=load,
        )
        return replace(graph, weights=())

    def per_page(self, nodes: DataFrame) -> DataFrame:
        return super().per_page(nodes).drop("sources")

    def send_one_way(self, nodes: DataFrame, is_forward: Column) -> DataFrame:
        """Send messages to a node's targets if `is_forward` is true, otherwise to its sources."""
        recipients = F.when(is_forward, F.col("targets")).otherwise(F.col("sources"))
        return self.send(nodes.withColumn("targets", recipients))

    def send_and_keep(self, nodes: DataFrame) -> DataFrame:
        """Send messages in both directions, flagged by the `along` and `against` columns."""
        merged_columns = {
            "_turn": F.size("targets"),
            "targets": F.concat("targets", "sources"),
        }
        is_reverse = F.col("_slot") > F.col("_turn")
        messages = super().send_and_keep(nodes.withColumns(merged_columns))
        return messages.withColumns(
            {"along": ~is_self_message() & ~is_reverse, "against": is_reverse}
        )

    @staticmethod
    def _lists(weights: Sequence[str], ordered: bool) -> list[Column]:
        return [
            F.collect_list(F.when(F.col(direction) > 0, F.col("to_page"))).alias(name)
            for direction, name in zip(weights, ["targets", "sources"])
        ]


def is_self_message() -> Column:
    """Return whether a `Graph.send_and_keep` row is a page's message to itself."""
    return F.col("_slot") == 0


def own(column: str) -> Column:
    """Return a `Graph.receive` aggregate that takes `column` from the self-message, if any."""
    return F.max(F.when(is_self_message(), F.col(column)))


def _node_keys(hubs: Hubs | None) -> list[str]:
    return ["page_id"] if hubs is None else ["page_id", "part"]


def _route_to_nodes(values: DataFrame, hubs: Hubs | None) -> DataFrame:
    """Prepare per-page values for a join that neither sorts nor reshuffles the nodes."""
    return (values if hubs is None else hubs.to_every_part(values)).hint("shuffle_hash")


def _compute_page_totals(links: DataFrame, weights: Sequence[str]) -> DataFrame:
    weight_columns = {name: F.col(name) for name in weights} or {UNIT_WEIGHT: F.lit(1)}
    return (
        explode_endpoints(links)
        .groupBy("page_id")
        .agg(
            sum_outgoing(F.lit(1)).alias("width"),
            *[
                sum_outgoing(weight).alias(f"out_{name}")
                for name, weight in weight_columns.items()
            ],
            *[
                sum_incoming(weight).alias(f"in_{name}")
                for name, weight in weight_columns.items()
            ],
        )
    )
