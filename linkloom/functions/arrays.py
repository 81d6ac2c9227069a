"""NumPy helpers for binary serialization, sorting and grouping of numeric arrays."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize arrays losslessly, splitting them into byte planes compressed with zstd."""
    header, payloads = [], []
    for array in map(np.ascontiguousarray, arrays):
        planes = array.reshape(-1).view(np.uint8).reshape(-1, array.itemsize).T
        compressed = [
            pa.compress(plane.copy(), "zstd", asbytes=True) for plane in planes
        ]
        header.append(
            (array.dtype.str, array.shape, [len(plane) for plane in compressed])
        )
        payloads += compressed
    return b"".join(
        [json.dumps(header, separators=(",", ":")).encode(), b"\n", *payloads]
    )


def unpack_arrays(data: bytes) -> list[np.ndarray]:
    """Deserialize arrays serialized by `pack_arrays`."""
    offset = data.index(b"\n") + 1
    view = memoryview(data)
    arrays = []
    for dtype, shape, lengths in json.loads(data[:offset]):
        item_bytes = np.empty((math.prod(shape), len(lengths)), np.uint8)
        for plane, length in zip(item_bytes.T, lengths):
            raw = pa.decompress(
                view[offset : offset + length], len(plane), "zstd", asbytes=True
            )
            plane[:] = np.frombuffer(raw, np.uint8)
            offset += length
        arrays.append(item_bytes.reshape(-1).view(dtype).reshape(shape))
    return arrays


def delta_encode(sorted_values: np.ndarray) -> np.ndarray:
    """Delta-encode ascending values for better compression. Decode with `cumsum`."""
    return np.diff(sorted_values, prepend=0)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def distinct(*arrays: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values across all arrays."""
    values = np.sort(np.concatenate(arrays))
    return values[find_run_starts(values)]


def group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return an iterator of (key, indices) pairs, one per distinct key."""
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    return zip(keys[order[starts]].tolist(), np.split(order, starts[1:]))


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) for each start and length."""
    return np.repeat(starts - lengths.cumsum() + lengths, lengths) + np.arange(
        lengths.sum()
    )


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = find_run_starts(*columns)
    return starts, np.diff(starts, append=len(columns[0]))


def argmax_by_run(keys: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Return the index of the first maximum score in each run of equal `keys`."""
    starts, lengths = find_runs(keys)
    max_indices = np.flatnonzero(
        scores == np.repeat(np.maximum.reduceat(scores, starts), lengths)
    )
    return max_indices[find_run_starts(keys[max_indices])]


def sum_by_key(keys: Sequence[np.ndarray], *values: np.ndarray) -> list[np.ndarray]:
    """Sum `values` by integer `keys`. Return key columns, then sum columns, sorted by key."""
    order = argsort_rows(*keys)
    starts = find_run_starts(*[key[order] for key in keys])
    sums = [
        np.add.reduceat(col[order], starts, dtype=np.result_type(col, "i8"))
        for col in values
    ]
    return [*[key[order[starts]] for key in keys], *sums]


def argsort_rows(*keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort rows by integer keys, packed into one int64 when they fit."""
    range_sizes = [int(key.max()) - int(key.min()) + 1 for key in keys if len(key)]
    if not range_sizes or math.prod(range_sizes) >= 2**63:
        return np.lexsort(keys[::-1])
    composite_key = 0
    for key, range_size in zip(keys, range_sizes):
        composite_key = composite_key * range_size + (key.astype(np.int64) - key.min())
    return np.argsort(composite_key)


def concat_parts(
    parts: Iterable[Sequence[np.ndarray]], num_columns: int
) -> list[np.ndarray]:
    """Concatenate parts column by column, or return `num_columns` empty arrays for no parts."""
    columns = [np.concatenate(column) for column in zip(*parts)]
    return columns or [np.empty(0, np.int64) for _ in range(num_columns)]
