"""Vectorized membership tests for id pairs within a task."""

from __future__ import annotations

import numpy as np
import pandas as pd


class PairSet:
    """A set of pairs of 64-bit ids."""

    def __init__(self, firsts: np.ndarray, seconds: np.ndarray) -> None:
        self._firsts = pd.Index(pd.unique(firsts))
        self._seconds = pd.Index(pd.unique(seconds))
        self._pairs = pd.Index(pd.unique(self._codes(firsts, seconds)))

    def holds(self, firsts: np.ndarray, seconds: np.ndarray) -> np.ndarray:
        """Return a boolean mask indicating which pairs are in the set."""
        return self._pairs.get_indexer(self._codes(firsts, seconds)) >= 0

    def _codes(self, firsts: np.ndarray, seconds: np.ndarray) -> np.ndarray:
        """Encode each pair as a single integer, or -1 if either id is unknown."""
        rows = self._firsts.get_indexer(firsts)
        columns = self._seconds.get_indexer(seconds)
        return np.where(
            (rows < 0) | (columns < 0), -1, rows * len(self._seconds) + columns
        )
