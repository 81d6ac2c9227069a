"""Deterministic pseudorandom values.

Each value is a hash of the seed and the row's key. Unlike `rand(seed)`, the result is independent
of partitioning and task retries.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
_HASH_SEED = 42
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4, _P5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5


def scramble(seed: int, *keys: Column | str) -> Column:
    """Hash the keys to a pseudorandom 64-bit integer. Collision-free for one BIGINT column."""
    return F.xxhash64(F.lit(seed).cast("long"), *keys)


def uniform(seed: int, *keys: Column | str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return F.shiftrightunsigned(scramble(seed, *keys), 11) / float(2**53)


def uniform_integer(low: int, high: int, seed: int, *keys: Column | str) -> Column:
    """Return a uniformly distributed integer between `low` and `high`, inclusive."""
    return F.pmod(scramble(seed, *keys), F.lit(high - low + 1)) + low


def uniform_array(seed: int, *keys: np.ndarray | str) -> np.ndarray:
    """Compute `uniform` in NumPy within a task, for int32, int64 and strings under 32 bytes."""
    state = np.array([_HASH_SEED], np.uint64)
    for key in (np.array([seed], np.int64), *keys):
        key = (
            np.array([key.encode()])
            if isinstance(key, str)
            else np.ascontiguousarray(key)
        )
        state = _xxh64(key.view(np.uint8).reshape(-1, key.itemsize), state)
    return (state >> 11) / float(2**53)


def _xxh64(rows: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Compute the XXH64 hash of each row of bytes. Rows must be shorter than 32 bytes."""

    def rotate_left(value: np.ndarray, bits: int) -> np.ndarray:
        return (value << bits) | (value >> (64 - bits))

    state = seeds + (_P5 + rows.shape[1])
    while remaining_bytes := rows.shape[1]:
        size = 8 if remaining_bytes >= 8 else 4 if remaining_bytes >= 4 else 1
        lane = (
            np.ascontiguousarray(rows[:, :size])
            .view(f"<u{size}")[:, 0]
            .astype(np.uint64)
        )
        if size == 8:
            state = (
                rotate_left(state ^ (rotate_left(lane * _P2, 31) * _P1), 27) * _P1 + _P4
            )
        elif size == 4:
            state = rotate_left(state ^ (lane * _P1), 23) * _P2 + _P3
        else:
            state = rotate_left(state ^ (lane * _P5), 11) * _P1
        rows = rows[:, size:]
    state = (state ^ (state >> 33)) * _P2
    state = (state ^ (state >> 29)) * _P3
    return state ^ (state >> 32)
