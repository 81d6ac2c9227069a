"""Block-partitioned sparse link matrix for iterative algorithms.

A step over a `Graph` shuffles one row per task and target page, which approaches one row per link
as the graph grows. Here the order of target pages is fixed once for each pair of blocks, so a step
shuffles one compressed array between them, without ids, and needs no hash table that could spill.
Links take a few bytes each, so there are few blocks and each pre-aggregates many values.

Block size is bounded. A *hub*, a page with too many links for one block, is replicated to all
blocks, and its links are partitioned by target.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.arrays import (
    distinct,
    delta_encode,
    group_indices_by_key,
    find_run_starts,
    unpack_arrays,
)
from linkloom.functions.pairs import PairSet
from linkloom.operators.blocks import (
    AGAINST,
    ALONG,
    ALL_BLOCKS,
    MESSAGE_SCHEMA,
    Block,
    BlockLayout,
    hash_ids,
    build_message_table,
)
from linkloom.operators.graph import UNIT_WEIGHT
from linkloom.operators.hubs import LIST_LENGTH_SETTING
from linkloom.operators.links import (
    ENDPOINT_COLUMNS,
    select_complete_links,
    has_both_endpoints,
    is_self_link,
)
from linkloom.plans.lineage import delete_checkpoints, measure
from linkloom.plans.shipping import ship_library
from linkloom.plans.skew import PROBES_PER_SLICE
from linkloom.plans.tuning import (
    MIN_ROWS_PER_TASK,
    PARTITIONS_SETTING,
    fixed_partitioning,
    get_int_setting,
)

BLOCK_VALUES_SETTING = "spark.linkloom.blockValues"
# Links per block times values per link in one step. This produces at most 320 MB of messages.
BLOCK_VALUES = 40_000_000
# A page uses about as much task memory as this many links.
LINKS_PER_PAGE = 4
HUBS_PER_BLOCK = 8
CHUNK_ROWS = 1_000_000
BATCH_ROWS = 65_536

Step = Callable[[Block], None]


@dataclass(frozen=True)
class LinkMatrix:
    """A block-partitioned sparse adjacency matrix. Create one with `LinkMatrix.build`.

    `blocks` holds the links, which are never reshuffled. Iteration state is a table of messages.
    `weights` maps each weight to the data type of its totals. `room` is the number of values per
    link that fit in one step; any more should be processed in batches.
    """

    blocks: DataFrame
    layout: BlockLayout
    weights: dict[str, str]
    num_pages: int
    num_links: int
    room: int
    annotations: tuple[DataFrame, ...] = ()

    @classmethod
    def build(
        cls,
        df: DataFrame,
        weights: Sequence[str] = (),
        *,
        simple: bool = False,
        two_way: bool = False,
        load: int = 1,
    ) -> LinkMatrix:
        """Build a matrix from rows with both endpoints. `simple` drops duplicates and self-links.

        `two_way` also lets values propagate in reverse (`AGAINST`), and `load` is the minimum
        `room` required. The input is scanned three times, so materialize it first if expensive.
        """
        spark = df.sparkSession
        ship_library(spark)
        links = select_complete_links(df, *weights)
        links = links if weights else links.withColumn(UNIT_WEIGHT, F.lit(1))
        links = links.where(~is_self_link()) if simple else links
        weight_types = dict(
            links.agg(*[F.sum(name).alias(name) for name in links.columns[2:]]).dtypes
        )
        ways = [ALONG, AGAINST][: 1 + two_way]
        endpoint_count_expr = F.approx_count_distinct(
            "from_page"
        ) + F.approx_count_distinct("to_page")
        num_links, num_endpoints = links.agg(F.count("*"), endpoint_count_expr).first()
        size = max(1, num_links * len(ways), num_endpoints * LINKS_PER_PAGE)
        capacity = get_int_setting(spark, BLOCK_VALUES_SETTING, BLOCK_VALUES)
        num_blocks = _choose_block_count(spark, size * load, capacity)
        layout = BlockLayout(
            _find_partition_keys(spark, num_blocks),
            _estimate_hubs(links, ENDPOINT_COLUMNS[: len(ways)], size, num_blocks),
        )

        weight_columns = [
            F.coalesce(F.col(name).cast("double"), F.lit(0.0)).alias(name)
            for name in weight_types
        ]
        fragments = links.select(*ENDPOINT_COLUMNS, *weight_columns).mapInArrow(
            partial(_partition_links, layout, ways), MESSAGE_SCHEMA
        )
        # Add a placeholder for every block, since one without links may still receive messages.
        placeholders = spark.range(num_blocks, numPartitions=1).selectExpr(
            "int(id)", "''", "0", "null", "null"
        )
        raw_blocks, _ = _materialize_messages(
            _shuffle_messages(fragments.union(placeholders), layout), layout
        )
        matrix = cls(
            raw_blocks,
            layout,
            weight_types,
            0,
            num_links,
            max(1, capacity * num_blocks // size),
        )
        steps = [
            partial(_register_targets, ways),
            partial(_index_block, ways, len(weight_types), simple),
        ]
        blocks, num_pages = matrix.run([], *steps)
        delete_checkpoints(raw_blocks)
        return replace(matrix, blocks=blocks, num_pages=int(num_pages))

    @classmethod
    def of_counted(cls, pair_counts: DataFrame) -> LinkMatrix:
        """Build a matrix from a table with one row per pair and its link count in `copies`."""
        return cls.build(
            pair_counts.withColumnRenamed("copies", UNIT_WEIGHT), [UNIT_WEIGHT]
        )

    @property
    def page_ids(self) -> DataFrame:
        return self.rows([], Block.emit_pages, page_id="long")

    @property
    def pages(self) -> DataFrame:
        """One row per page, with its `out_<weight>` and `in_<weight>` totals and annotations."""
        return self.pages_with([], [], lambda block: [])

    def pages_with(
        self,
        state: Sequence[DataFrame],
        names: Sequence[str],
        compute_values: Callable[[Block], Sequence],
    ) -> DataFrame:
        """Return `pages` with extra columns that `compute_values` derives from each block's state."""
        width = len(self.weights)

        def emit_page_rows(block: Block) -> None:
            block.emit_pages(
                *block.out_totals(), *block.sums("in", width), *compute_values(block)
            )

        total_types = {
            f"{prefix}_{name}": dtype
            for prefix in ("out", "in")
            for name, dtype in self.weights.items()
        }
        pages = self.rows(
            state,
            emit_page_rows,
            page_id="long",
            **dict.fromkeys([*total_types, *names], "double"),
        )
        pages = pages.withColumns(
            {name: F.col(name).cast(dtype) for name, dtype in total_types.items()}
        )
        for annotation in self.annotations:
            pages = pages.join(annotation, "page_id", "left")
        return pages

    def annotate(self, attributes: DataFrame) -> LinkMatrix:
        """Return a copy with `attributes` left-joined to its pages. Unmatched pages get nulls."""
        return replace(self, annotations=(*self.annotations, attributes))

    def deal(self, name: str, page_values: DataFrame) -> DataFrame:
        """Distribute per-page values to their blocks, as state for `Block.dealt`.

        Expects `page_id` followed by non-null value columns of a single type.
        """
        page_values = page_values.withColumn(
            "page_id", F.col("page_id").cast("long")
        ).dropna()
        messages = page_values.mapInArrow(
            partial(_partition_page_values, self.layout, name), MESSAGE_SCHEMA
        )
        return _materialize_messages(
            _shuffle_messages(messages, self.layout), self.layout
        )[0]

    def run(
        self, state: Sequence[DataFrame], *steps: Step, fixed: Sequence[DataFrame] = ()
    ) -> tuple[DataFrame, float]:
        """Run the steps and return the checkpointed state and the total the last step reported.

        Each step sees only the `fixed` state and what the previous step sent or stored. Call
        `delete_checkpoints` on states that are no longer needed.
        """
        for step in steps:
            state = [
                _shuffle_messages(self._apply([*fixed, *state], step), self.layout)
            ]
        return _materialize_messages(state[0], self.layout)

    def rows(
        self, state: Sequence[DataFrame], step: Step, /, **columns: str
    ) -> DataFrame:
        """Return a lazy DataFrame of the rows a final step emits. `columns` maps names to types."""
        schema = ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
        return self._apply(state, step).mapInArrow(
            partial(_unpack_batches, list(columns)), schema
        )

    def _apply(self, state: Sequence[DataFrame], step: Step) -> DataFrame:
        layout = self.layout

        def apply_step(key: tuple, links: pa.Table, messages: pa.Table) -> pa.Table:
            block = Block(layout.labels.index(key[0].as_py()), layout, links, messages)
            step(block)
            return build_message_table(block.outbox)

        messages = reduce(
            DataFrame.union, state or [self.blocks.where(F.isnull("data"))]
        )
        # Re-alias the columns to avoid ambiguous references when both sides share lineage.
        messages = messages.toDF(*messages.columns)
        cogrouped = self.blocks.groupBy("label").cogroup(messages.groupBy("label"))
        return cogrouped.applyInArrow(apply_step, MESSAGE_SCHEMA)


def anti_join_pairs(links: DataFrame, pairs: DataFrame) -> DataFrame:
    """Anti-join `links` against `pairs` on both endpoints. All link columns must be integers.

    Rows are shuffled as compressed arrays, and the result is cheap to re-read. `links` is scanned
    three times, so materialize it first if expensive.
    """
    spark, pairs = links.sparkSession, select_complete_links(pairs)
    ship_library(spark)
    extra_columns = [name for name in links.columns if name not in ENDPOINT_COLUMNS]
    zero_filled = {
        name: F.coalesce(F.col(name).cast("long"), F.lit(0)) for name in extra_columns
    }
    not_null_flags = {f"_has_{name}": F.isnotnull(name) for name in extra_columns}
    encoded_links = select_complete_links(links, *extra_columns).withColumns(
        not_null_flags | zero_filled
    )
    capacity = get_int_setting(spark, BLOCK_VALUES_SETTING, BLOCK_VALUES)
    num_blocks = _choose_block_count(
        spark, links.count() + LINKS_PER_PAGE * pairs.count(), capacity
    )
    layout = BlockLayout(_find_partition_keys(spark, num_blocks), ())
    messages = [
        side.mapInArrow(partial(_scatter, layout, name), MESSAGE_SCHEMA)
        for name, side in (("links", encoded_links), ("pairs", pairs))
    ]
    blocks, _ = _materialize_messages(
        _shuffle_messages(DataFrame.union(*messages), layout), layout
    )
    unmatched = LinkMatrix(blocks, layout, {}, 0, 0, 1).rows(
        [], _emit_unmatched, **dict(encoded_links.dtypes)
    )
    unmatched = unmatched.withColumns(
        {name: F.when(F.col(f"_has_{name}"), F.col(name)) for name in extra_columns}
    )
    unmatched = unmatched.select(
        *[F.col(name).cast(dtype) for name, dtype in links.dtypes]
    )
    return unmatched.union(links.where(~has_both_endpoints()))


def _scatter(
    layout: BlockLayout, name: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash-partition rows into blocks by both endpoints."""
    for sources, *columns in _iter_chunks(batches):
        messages = []
        for address, indices in group_indices_by_key(
            layout.home(sources ^ hash_ids(columns[0]))
        ):
            indices = indices[np.argsort(sources[indices])]
            arrays = [
                delta_encode(sources[indices]),
                *[column[indices] for column in columns],
            ]
            messages += layout.parcels(address, name, 0, *arrays)
        yield from build_message_table(messages).to_batches()


def _emit_unmatched(block: Block) -> None:
    pairs = PairSet(*block.arrived("pairs", 1))
    for _, (deltas, *columns) in block.mail("links"):
        sources = deltas.cumsum()
        is_unmatched = ~pairs.holds(sources, columns[0])
        block.emit(*[column[is_unmatched] for column in (sources, *columns)])


def _choose_block_count(spark: SparkSession, size: int, capacity: int) -> int:
    cores = spark.sparkContext.defaultParallelism
    num_blocks = min(
        math.ceil(size / (capacity * cores)) * cores, size // MIN_ROWS_PER_TASK
    )
    return get_int_setting(spark, PARTITIONS_SETTING, max(2, num_blocks))


def _find_partition_keys(spark: SparkSession, num_partitions: int) -> tuple[int, ...]:
    """Find keys that hash to distinct partitions. Sequential keys would leave a third empty."""
    candidate_keys = spark.range(32 * num_partitions, numPartitions=1)
    return tuple(
        dict(
            candidate_keys.selectExpr(
                f"pmod(hash(int(id)), {num_partitions})", "id"
            ).collect()
        ).values()
    )


def _estimate_hubs(
    links: DataFrame, endpoint_columns: list[str], size: int, num_blocks: int
) -> tuple[int, ...]:
    """Estimate which pages would skew a block. This affects load balancing, not results."""
    max_hubs = HUBS_PER_BLOCK * num_blocks
    max_degree = max(MIN_ROWS_PER_TASK, size // max_hubs)
    max_degree = get_int_setting(links.sparkSession, LIST_LENGTH_SETTING, max_degree)
    if size <= max_degree:
        return ()
    fraction = min(1.0, PROBES_PER_SLICE / max_degree)
    sampled = links.sample(fraction=fraction, seed=0).select(
        F.explode(F.array(*endpoint_columns)).alias("page")
    )
    hubs = sampled.groupBy("page").count().where(F.col("count") > fraction * max_degree)
    return tuple(
        sorted(row.page for row in hubs.orderBy(F.desc("count"), "page").take(max_hubs))
    )


def _shuffle_messages(messages: DataFrame, layout: BlockLayout) -> DataFrame:
    partition_key = F.expr(f"get(array({', '.join(map(str, layout.labels))}), block)")
    return messages.withColumn("label", partition_key).repartition(
        layout.count, "label"
    )


def _materialize_messages(
    messages: DataFrame, layout: BlockLayout
) -> tuple[DataFrame, float]:
    with fixed_partitioning(messages.sparkSession, layout.count):
        materialized, metrics = measure(
            messages.sortWithinPartitions("label"), figure=F.sum("figure")
        )
    return materialized, metrics["figure"] or 0.0


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Buffer batches into chunks large enough to compress well, and yield their column arrays."""
    buffer, num_cells = [], 0
    for batch in batches:
        buffer.append(batch)
        num_cells += batch.num_rows * batch.num_columns
        if num_cells >= 3 * CHUNK_ROWS:
            yield [
                column.to_numpy() for column in pa.Table.from_batches(buffer).columns
            ]
            buffer, num_cells = [], 0
    if num_cells:
        yield [column.to_numpy() for column in pa.Table.from_batches(buffer).columns]


def _partition_page_values(
    layout: BlockLayout, name: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pages, *columns in _iter_chunks(batches):
        messages = []
        for address, indices in group_indices_by_key(layout.address(pages)):
            indices = indices[np.argsort(pages[indices])]
            values = np.array([column[indices] for column in columns])
            messages += layout.parcels(
                address, name, 0, delta_encode(pages[indices]), values
            )
        yield from build_message_table(messages).to_batches()


def _unpack_batches(
    names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for payload in batch["data"]:
            yield from pa.table(unpack_arrays(payload.as_py()), names).to_batches(
                BATCH_ROWS
            )


def _pairs(
    sources: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return distinct links sorted by target, summing the weights of duplicates."""
    order = np.lexsort((sources, targets))
    sources, targets = sources[order], targets[order]
    run_starts = find_run_starts(sources, targets)
    return (
        sources[run_starts],
        targets[run_starts],
        np.add.reduceat(weights[:, order], run_starts, axis=1),
    )


def _partition_links(
    layout: BlockLayout, ways: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition links into tile fragments addressed to the blocks that will store them."""
    for from_pages, to_pages, *columns in _iter_chunks(batches):
        messages, weights = [], np.array(columns)
        for direction, (sources, targets) in zip(
            ways, [(from_pages, to_pages), (to_pages, from_pages)]
        ):
            owners = layout.address(sources)
            owners[owners == ALL_BLOCKS] = layout.home(targets[owners == ALL_BLOCKS])
            for tile, indices in group_indices_by_key(
                layout.address(targets) * layout.count + owners
            ):
                address, owner = divmod(tile, layout.count)
                tile_sources, tile_targets, tile_weights = _pairs(
                    sources[indices], targets[indices], weights[:, indices]
                )
                messages += layout.parcels(
                    owner,
                    f"piece {direction}",
                    address,
                    tile_sources,
                    delta_encode(tile_targets),
                    tile_weights,
                )
        yield from build_message_table(messages).to_batches()


def _iter_merged_tiles(block: Block, direction: str) -> Iterator[tuple]:
    """Merge each tile's fragments and yield its address, source ids, target ids and weights."""
    for address in block.routes(f"piece {direction}"):
        sources, target_deltas, weights = zip(
            *[fragment for _, fragment in block.mail(f"piece {direction}", address)]
        )
        targets = np.concatenate([deltas.cumsum() for deltas in target_deltas])
        yield address, np.concatenate(sources), targets, np.hstack(weights)


def _register_targets(ways: list[str], block: Block) -> None:
    source_ids = np.array(block.layout.hubs, np.int64)
    for direction in ways:
        id_arrays = [source_ids]
        for address, sources, targets, _ in _iter_merged_tiles(block, direction):
            block.post(address, f"named {direction}", delta_encode(distinct(targets)))
            id_arrays.append(distinct(sources))
        source_ids = distinct(*id_arrays)
    block.keep("sources", delta_encode(source_ids))


def _index_block(ways: list[str], width: int, simple: bool, block: Block) -> None:
    """Assign local page indices and re-encode the block's tiles and registered targets with them."""
    registered_targets = [
        (direction, *message)
        for direction in ways
        for message in block.mail(f"named {direction}")
    ]
    encoded_ids = [
        block.kept("sources"),
        *[arrays for _, _, arrays in registered_targets],
    ]
    block.pages = pages = distinct(
        *[deltas.cumsum(out=deltas) for (deltas,) in encoded_ids]
    )
    block.keep("pages", delta_encode(pages))
    block.report(block.is_home.sum())
    for direction, route, (ids,) in registered_targets:
        block.keep(
            f"targets {direction}",
            delta_encode(pages.searchsorted(ids)).astype(np.int32),
            route=route,
        )
    for direction in ways:
        totals = np.zeros((width, len(pages)))
        for address, *links in _iter_merged_tiles(block, direction):
            sources, targets, weights = _pairs(*links)
            weights = np.ones_like(weights) if simple else weights
            source_indices = pages.searchsorted(sources).astype(np.int32)
            run_starts = find_run_starts(targets)
            run_lengths = np.diff(run_starts, append=len(targets)).astype(np.int32)
            block.keep(
                f"tile {direction}",
                source_indices,
                run_lengths,
                _downcast_weights(weights),
                route=address,
            )
            for total, weight in zip(totals, weights):
                np.add.at(total, source_indices, weight)
            if direction == ALONG:
                block.post(
                    address,
                    "in",
                    _downcast_weights(np.add.reduceat(weights, run_starts, axis=1)),
                )
        block.keep_totals(f"out {direction}", totals)


def _downcast_weights(weights: np.ndarray) -> np.ndarray:
    """Downcast weights to uint8 when lossless, since single bytes are faster to unpack."""
    downcast = np.nan_to_num(weights).clip(0, 255).astype(np.uint8)
    return downcast if np.array_equal(downcast, weights) else weights
