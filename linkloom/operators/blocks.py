"""Task-local view of a `LinkMatrix`: one block of pages with their links and messages."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from linkloom.functions.arrays import (
    delta_encode,
    concat_parts,
    pack_arrays,
    group_indices_by_key,
    unpack_arrays,
)

# A message carries arrays to a `block`. Its `route` distinguishes messages with the same `name`.
MESSAGE_SCHEMA = "block int, name string, route int, data binary, figure double"
_ARROW_MESSAGE_SCHEMA = pa.schema(
    {
        "block": "int32",
        "name": "string",
        "route": "int32",
        "data": "binary",
        "figure": "double",
    }
)
# Broadcast address, used for hubs because they are replicated to every block.
ALL_BLOCKS = -1
ALONG, AGAINST = "along", "against"
# Approximate batch size for steps that allocate several arrays per link.
LINKS_PER_STRIP = 500_000


@dataclass(frozen=True)
class BlockLayout:
    """Hash partitioning of pages into blocks by id, with `hubs` replicated to every block.

    `labels` holds the partition key for each block's rows.
    """

    labels: tuple[int, ...]
    hubs: tuple[int, ...]

    @property
    def count(self) -> int:
        return len(self.labels)

    def home(self, page_ids: np.ndarray) -> np.ndarray:
        """Return each page's home block, the only block that emits results for it."""
        return hash_ids(page_ids) % self.count

    def address(self, page_ids: np.ndarray) -> np.ndarray:
        """Return each page's message address: its home block, or `ALL_BLOCKS` for a hub."""
        return np.where(
            np.isin(page_ids, np.array(self.hubs, np.int64)),
            ALL_BLOCKS,
            self.home(page_ids),
        )

    def parcels(
        self, address: int, name: str, route: int, *arrays: np.ndarray
    ) -> list[tuple]:
        """Serialize the arrays into one message row per destination block."""
        data = pack_arrays(*arrays)
        blocks = range(self.count) if address == ALL_BLOCKS else [address]
        return [(block, name, route, data, None) for block in blocks]


def hash_ids(ids: np.ndarray) -> np.ndarray:
    """Hash 64-bit ids to uniformly distributed 32-bit values, even if the ids follow a pattern."""
    hashes = ids.view(np.uint64)
    for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(multiplier)
    return (hashes >> np.uint64(32)).view(np.int64)


def build_message_table(messages: Sequence[tuple]) -> pa.Table:
    return pa.table(
        list(zip(*messages)) or [[]] * len(_ARROW_MESSAGE_SCHEMA),
        schema=_ARROW_MESSAGE_SCHEMA,
    )


class Tile(NamedTuple):
    """A block's links to the pages at one `address`, sorted by target.

    `sources` holds the block row index of each link's source, `lengths` the link count per target,
    and `weights` one row of link weights per weight type.
    """

    address: int
    sources: np.ndarray
    lengths: np.ndarray
    weights: np.ndarray

    def targets(self) -> np.ndarray:
        """Return the tile-local index of each link's target."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)


class Strip(NamedTuple):
    """An unordered batch of all the links a block stores for a subset of its `rows`.

    `sources` holds each link's row index in the block, and `targets` its index into `Block.seen`.
    """

    rows: np.ndarray
    sources: np.ndarray
    targets: np.ndarray
    weights: list[np.ndarray]


class Block:
    """A graph partition. Per-page arrays align with `pages`; messages arrive in the next step."""

    def __init__(
        self, block_id: int, layout: BlockLayout, *message_tables: pa.Table
    ) -> None:
        self.number = block_id
        self.layout = layout
        self.outbox = []
        self._held = defaultdict(list)
        for table in message_tables:
            names = table["name"].to_pylist()
            routes = table["route"].to_pylist()
            for name, route, data in zip(names, routes, table["data"]):
                self._held[name].append((route, data))

    @cached_property
    def pages(self) -> np.ndarray:
        return self.kept("pages")[0].cumsum()

    @cached_property
    def hub_rows(self) -> np.ndarray:
        return np.searchsorted(self.pages, np.array(self.layout.hubs, np.int64))

    @cached_property
    def is_home(self) -> np.ndarray:
        """Per-page mask that is False for hubs whose home is another block."""
        return self.layout.home(self.pages) == self.number

    @cached_property
    def is_hub(self) -> np.ndarray:
        return self.layout.address(self.pages) == ALL_BLOCKS

    def routes(self, name: str) -> list[int]:
        return sorted({route for route, _ in self._held[name]})

    def mail(
        self, name: str, route_filter: int | None = None
    ) -> Iterator[tuple[int, list[np.ndarray]]]:
        """Yield each message's route and arrays, sorted by route to keep sums deterministic."""
        messages = [
            message
            for message in self._held[name]
            if route_filter in (None, message[0])
        ]
        for route, data in sorted(messages, key=itemgetter(0)):
            yield route, unpack_arrays(data.as_py())

    def kept(self, name: str, route: int | None = None) -> list[np.ndarray]:
        """Return the arrays of the first matching message."""
        return next(self.mail(name, route))[1]

    def seen(self, name: str, num_columns: int) -> list[np.ndarray]:
        """Concatenate the columns of all messages with this name, e.g. from `show_to_sources`."""
        return concat_parts((arrays for _, arrays in self.mail(name)), num_columns)

    def keep(self, name: str, *arrays: np.ndarray, route: int = 0) -> None:
        self.outbox += self.layout.parcels(self.number, name, route, *arrays)

    def carry_over(self, name: str) -> None:
        """Forward the messages with this name to the next step unchanged."""
        for route, data in self._held[name]:
            self.outbox.append((self.number, name, route, data.as_py(), None))

    def post(self, address: int, name: str, *arrays: np.ndarray) -> None:
        """Send arrays. The route is this block's id, or its bitwise complement for a broadcast."""
        route = ~self.number if address == ALL_BLOCKS else self.number
        self.outbox += self.layout.parcels(address, name, route, *arrays)

    def post_home(self, keys: np.ndarray, name: str, *columns: np.ndarray) -> None:
        """Shuffle each row to its key's home block, to be read with `arrived`."""
        for address, rows in group_indices_by_key(self.layout.home(keys)):
            rows = rows[np.argsort(keys[rows])]
            self.post(
                address,
                name,
                delta_encode(keys[rows]),
                *[column[rows] for column in columns],
            )

    def arrived(self, name: str, num_columns: int) -> list[np.ndarray]:
        """Return the keys and the `num_columns` value columns received from `post_home`."""
        parts = (
            [deltas.cumsum(), *columns] for _, (deltas, *columns) in self.mail(name)
        )
        return concat_parts(parts, 1 + num_columns)

    def reply(self, route: int, name: str, *arrays: np.ndarray) -> None:
        """Reply to the tile that sends on `route`, using the tile's address as the reply route."""
        block, address = (~route, ALL_BLOCKS) if route < 0 else (route, self.number)
        if route >= 0 or block == self.number:
            self.outbox += self.layout.parcels(block, name, address, *arrays)

    def report(self, value: float) -> None:
        """Add `value` to the metric returned by `LinkMatrix.run`."""
        self.outbox.append((self.number, "figure", 0, None, float(value)))

    def tiles(self, way: str = ALONG) -> Iterator[Tile]:
        return (Tile(address, *arrays) for address, arrays in self.mail(f"tile {way}"))

    def strips(self) -> Iterator[Strip]:
        """Yield links batched by source instead of target. Each row is in exactly one strip."""
        tiles, target_offset = [], 0
        for tile in self.tiles():
            tiles.append(
                [
                    tile.sources,
                    (target_offset + tile.targets()).astype(np.int32),
                    *tile.weights,
                ]
            )
            target_offset += len(tile.lengths)
        num_strips = 1 + sum(len(tile[0]) for tile in tiles) // LINKS_PER_STRIP
        rows_per_strip = 1 + len(self.pages) // num_strips
        parts = defaultdict(list)
        while tiles:
            columns = tiles.pop()
            for strip_index, link_indices in group_indices_by_key(
                columns[0] // rows_per_strip
            ):
                parts[strip_index].append([column[link_indices] for column in columns])
        num_columns = 2 + len(self.kept(f"out {ALONG}")[0])
        for strip_index, start_row in enumerate(
            range(0, len(self.pages), rows_per_strip)
        ):
            sources, targets, *weights = concat_parts(
                parts.pop(strip_index, []), num_columns
            )
            rows = np.arange(
                start_row, min(start_row + rows_per_strip, len(self.pages))
            )
            yield Strip(rows, sources, targets, weights)

    def target_rows(self, route: int, way: str = ALONG) -> np.ndarray:
        """Return this block's row indices for the targets of the tile that sends on `route`."""
        return self.kept(f"targets {way}", route)[0].cumsum()

    def send_sums(
        self,
        name: str,
        values: np.ndarray,
        weight_indices: Sequence[int] = (),
        way: str = ALONG,
    ) -> None:
        """Send per-target sums of each row of `values`, scaled by any selected link weights."""
        for tile in self.tiles(way):
            targets, link_values = tile.targets(), (row[tile.sources] for row in values)
            if weight_indices:
                link_values = (
                    row * tile.weights[index]
                    for row, index in zip(link_values, weight_indices)
                )
            self.post(
                tile.address,
                name,
                np.array([np.bincount(targets, row) for row in link_values]),
            )

    def sums(self, name: str, num_values: int = 1, way: str = ALONG) -> np.ndarray:
        """Aggregate the partial sums from `send_sums` into `num_values` rows of per-page totals."""
        sums = np.zeros((num_values, len(self.pages)))
        for route, (partial_sums,) in self.mail(name):
            rows = self.target_rows(route, way)
            for total, partial_sum in zip(sums, partial_sums):
                total[rows] += partial_sum
        return sums

    def source_routes(self) -> list[int]:
        """Return the routes of the tiles that link to this block's pages."""
        return self.routes(f"targets {ALONG}")

    def show_to_sources(self, name: str, *values: np.ndarray) -> None:
        """Send each tile the values of its targets, to be read with `kept(name, tile.address)`."""
        for route in self.source_routes():
            rows = self.target_rows(route)
            self.reply(route, name, *[column[rows] for column in values])

    def out_totals(self, way: str = ALONG) -> np.ndarray:
        """Return each page's total outgoing link weight for each weight type."""
        return self.totals(f"out {way}")

    def keep_totals(self, name: str, totals: np.ndarray) -> None:
        """Store per-page sums over this block's links and broadcast the hubs' partial sums."""
        self.keep(name, totals)
        self.post(ALL_BLOCKS, f"hub {name}", totals[:, self.hub_rows])

    def totals(self, name: str) -> np.ndarray:
        """Return the sums stored by `keep_totals`, with hub totals aggregated across all blocks."""
        (totals,) = self.kept(name)
        totals[:, self.hub_rows] = sum(
            partial_sum for _, (partial_sum,) in self.mail(f"hub {name}")
        )
        return totals

    def dealt(
        self, name: str, num_columns: int, dtype: type = np.float64
    ) -> np.ndarray:
        """Return the columns distributed by `LinkMatrix.deal`, with 0 for pages without a row."""
        values = np.zeros((num_columns, len(self.pages)), dtype)
        for rows, columns in self.dealt_parts(name):
            values[:, rows] = columns
        return values

    def dealt_parts(self, name: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices and columns of local pages in each `LinkMatrix.deal` message."""
        for _, (deltas, columns) in self.mail(name) if len(self.pages) else ():
            ids = deltas.cumsum()
            rows = np.searchsorted(self.pages, ids).clip(max=len(self.pages) - 1)
            is_match = self.pages[rows] == ids
            yield rows[is_match], columns[:, is_match]

    def emit(self, *columns: np.ndarray) -> None:
        """Append rows to the output of `LinkMatrix.rows`."""
        self.keep("rows", *columns)

    def emit_pages(self, *values: np.ndarray) -> None:
        """Emit the id and values of each page whose home is this block."""
        self.emit(*[column[self.is_home] for column in (self.pages, *values)])
