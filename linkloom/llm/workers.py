"""Shared utilities for operators that run Python on the executors."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkloom.plans.shipping import ship_library

__all__ = ["SLAB_BYTES", "offsets_of", "ship_library", "slabs", "text_slabs"]

SLAB_BYTES = 2 * 1024**2


def slabs(sizes: pa.Array, limit: int) -> Iterator[slice]:
    """Yield row slices whose total size is at most `limit` plus the size of their last row.

    Arrow batches are limited by row count; this limits how much data a task unpacks at a time.
    """
    sizes = sizes.fill_null(0).to_numpy()
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    for start, stop in pairwise([*starts, len(sizes)]):
        yield slice(start, stop)
        # Workers are reused across tasks and would otherwise retain peak memory in later stages.
        pa.default_memory_pool().release_unused()


def text_slabs(texts: pa.Array, limit: int = SLAB_BYTES) -> Iterator[slice]:
    """Yield row slices of about `limit` bytes each, without splitting any text."""
    return slabs(pc.binary_length(texts), limit)


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to Arrow-style offsets, including the end offset."""
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
