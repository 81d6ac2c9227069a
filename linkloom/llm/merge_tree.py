"""Apply BPE merges using a segment tree over the ranks of adjacent pairs.

Leaf i of a word's tree packs (rank, i) for the pair starting at symbol i. Each internal node holds
the minimum of its children, so the root identifies the leftmost merge with the lowest rank. A merge
updates three leaves and their ancestors, so a word of n symbols takes O(n log n) steps. Words of
similar length are vectorised as the rows of one array until only a few remain active.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

from linkloom.llm.workers import offsets_of

# Sentinel that pads both ends of a word and replaces symbols merged into their left neighbour.
BLANK_ID = -1
# Total leaves across all trees in a batch, sized to fit in the CPU cache.
LEAVES_PER_BATCH = 2**16
# Below this many words, a vectorised step is slower than processing each word individually.
MIN_BATCH_SIZE = 16


class Merges:
    """A tokenizer's merge rules, ordered by rank."""

    def __init__(self, pairs: Sequence[Sequence[str]], ids: Mapping[str, int]) -> None:
        ranks = {
            _pair_key(ids[left], ids[right]): rank
            for rank, (left, right) in enumerate(pairs)
        }
        self._rank_of = ranks
        self._unmergeable = len(pairs)
        self._pairs = pd.Index(list(ranks), dtype=np.int64)
        # The last entry is the fallback for unknown pairs, for which `get_indexer` returns -1.
        self._ranks = np.array([*ranks.values(), self._unmergeable])
        self._merged = np.array([ids[left + right] for left, right in pairs], np.int64)

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply merges within each of the concatenated words, leaving `BLANK_ID` in freed slots."""
        merged = np.empty_like(symbols)
        starts = offsets_of(lengths)[:-1]
        heights = np.ceil(np.log2(lengths + 2)).astype(int)
        for height in np.unique(heights).tolist():
            words = np.flatnonzero(heights == height)
            positions = np.arange(2**height) - 1
            batch_size = max(1, LEAVES_PER_BATCH >> height)
            for batch in np.split(words, range(batch_size, len(words), batch_size)):
                symbol_mask = (positions >= 0) & (positions < lengths[batch, None])
                source_indices = (starts[batch, None] + positions)[symbol_mask]
                rows = np.full(symbol_mask.shape, BLANK_ID, np.int64)
                rows[symbol_mask] = symbols[source_indices]
                self._merge_rows(rows, height)
                merged[source_indices] = rows[symbol_mask]
        return merged

    def _merge_rows(self, rows: np.ndarray, height: int) -> None:
        """Apply merges in place. Each row is a word padded on both sides to length 2 ** height."""
        num_words, width = rows.shape
        symbols = rows.reshape(-1)
        positions = np.arange(rows.size)
        prev_pos = positions - 1
        next_pos = np.minimum(positions + 1, rows.size - 1)

        def compute_leaves(pos: np.ndarray) -> np.ndarray:
            pair_indices = self._pairs.get_indexer(
                _pair_key(symbols[pos], symbols[next_pos[pos]])
            )
            return self._ranks[pair_indices] << height | pos & (width - 1)

        # Node n has children 2n and 2n + 1. The root is node 1; the leaves begin at `width`.
        trees = np.empty((num_words, 2 * width), np.int64)
        trees[:, width:] = compute_leaves(positions).reshape(num_words, width)
        for start in (width >> level for level in range(1, height + 1)):
            children = trees[:, 2 * start : 4 * start]
            trees[:, start : 2 * start] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

        nodes = trees.reshape(-1)
        active_words = np.arange(num_words)
        while len(
            active_words := active_words[
                trees[active_words, 1] >> height < self._unmergeable
            ]
        ):
            if len(active_words) < MIN_BATCH_SIZE:
                break
            roots = trees[active_words, 1]
            left = active_words * width + (roots & (width - 1))
            right = next_pos[left]
            symbols[left], symbols[right] = self._merged[roots >> height], BLANK_ID
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left

            changed = np.concatenate([prev_pos[left], left, right])
            tree_offset = (changed >> height) * 2 * width
            node = width + (changed & (width - 1))
            nodes[tree_offset + node] = compute_leaves(changed)
            for _ in range(height):
                child, node = tree_offset + node, node >> 1
                nodes[tree_offset + node] = np.minimum(nodes[child], nodes[child ^ 1])
        for word in active_words.tolist():
            self._merge_one(
                word * width,
                *map(memoryview, (trees[word], symbols, prev_pos, next_pos)),
            )

    def _merge_one(
        self,
        start: int,
        tree: memoryview,
        symbols: memoryview,
        prev_pos: memoryview,
        next_pos: memoryview,
    ) -> None:
        """Apply the remaining merges to the single word at offset `start`."""
        width = len(tree) // 2
        merged_ids = memoryview(self._merged)
        while tree[1] // width < self._unmergeable:
            left = start + tree[1] % width
            right = next_pos[left]
            symbols[left], symbols[right] = merged_ids[tree[1] // width], BLANK_ID
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left

            for pos in (prev_pos[left], right, left):
                pair = _pair_key(symbols[pos], symbols[next_pos[pos]])
                node = width + pos - start
                min_value = (
                    self._rank_of.get(pair, self._unmergeable) * width + pos - start
                )
                while node and tree[node] != min_value:
                    tree[node] = min_value
                    min_value = min(min_value, tree[node ^ 1])
                    node = node >> 1


def _pair_key(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
    """Pack two token ids into one integer key, which is negative if either is `BLANK_ID`."""
    return left << 32 | right
