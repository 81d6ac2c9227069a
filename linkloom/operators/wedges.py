"""Enumerate all pairs within many short lists, without shuffling the pairs.

Two members of one page's list form a *wedge*. All wedges with the same first member are generated
in that member's block, which receives the relevant suffix of each list once. If the wedges exceed
the blocks' capacity, the members are split across multiple passes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from linkloom.functions.arrays import (
    delta_encode,
    group_indices_by_key,
    find_run_starts,
    find_runs,
    spans,
)
from linkloom.operators.blocks import Block, hash_ids
from linkloom.operators.matrix import BLOCK_VALUES, BLOCK_VALUES_SETTING, LinkMatrix
from linkloom.plans.tuning import get_int_setting

# Approximate task memory per wedge, measured in values sent over a link.
VALUES_PER_WEDGE = 2
WEDGES_PER_BATCH = 1_000_000


def count_wedges(lengths: np.ndarray) -> int:
    """Return the total number of wedges in lists of the given lengths."""
    return int((lengths * (lengths - 1) // 2).sum())


@dataclass(frozen=True)
class WedgePass:
    """A pass over the wedges whose first member falls in one hash bucket."""

    number: int
    count: int

    @classmethod
    def enough_for(cls, matrix: LinkMatrix, num_wedges: float) -> list[WedgePass]:
        capacity = get_int_setting(
            matrix.blocks.sparkSession, BLOCK_VALUES_SETTING, BLOCK_VALUES
        )
        num_passes = max(
            1,
            math.ceil(num_wedges * VALUES_PER_WEDGE / (capacity * matrix.layout.count)),
        )
        return [cls(pass_index, num_passes) for pass_index in range(num_passes)]

    def send(self, block: Block, owners: np.ndarray, members: np.ndarray) -> None:
        """Send lists to their members' blocks. Lists must be complete and sorted by `owners`."""
        starts, lengths = find_runs(owners)
        suffix_lengths = np.repeat(starts + lengths, lengths) - np.arange(len(owners))
        first_indices = np.flatnonzero(
            (suffix_lengths > 1) & self._is_due(block, members)
        )
        for address, group_indices in group_indices_by_key(
            block.layout.home(members[first_indices])
        ):
            offsets = np.sort(first_indices[group_indices])
            offsets = offsets[find_run_starts(owners[offsets])]
            suffixes = members[spans(offsets, suffix_lengths[offsets])]
            block.post(
                address,
                "lists",
                delta_encode(owners[offsets]),
                suffix_lengths[offsets],
                suffixes,
            )

    def lists(self, block: Block) -> list[np.ndarray]:
        """Return the owners, lengths and concatenated members of the received lists."""
        return block.arrived("lists", 2)

    def wedges(
        self, block: Block, lengths: np.ndarray, members: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of each wedge's two members in batches, grouped by first member."""
        wedge_counts = np.repeat(lengths.cumsum(), lengths) - np.arange(
            1, len(members) + 1
        )
        is_local = block.layout.home(members) == block.number
        first_indices = np.flatnonzero(
            (wedge_counts > 0) & is_local & self._is_due(block, members)
        )
        first_indices = first_indices[np.argsort(members[first_indices])]
        wedge_counts = wedge_counts[first_indices]
        starts = find_run_starts(members[first_indices])
        splits = starts[
            find_run_starts(
                (wedge_counts.cumsum() - wedge_counts)[starts] // WEDGES_PER_BATCH
            )
        ][1:]
        for batch, counts in zip(
            np.split(first_indices, splits), np.split(wedge_counts, splits)
        ):
            yield np.repeat(batch, counts), spans(batch + 1, counts)

    def _is_due(self, block: Block, members: np.ndarray) -> np.ndarray:
        return hash_ids(members) // block.layout.count % self.count == self.number
