"""Range partitioning on an integer key for parallel reads."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.errors import SettingsError

MAX_RANGES = 10
MIN_RANGE_WIDTH = 100


class KeyProfile(NamedTuple):
    """A key column's min and max (None without non-null keys), and the table's row count."""

    least: int | None
    greatest: int | None
    num_rows: int


class KeyRange(NamedTuple):
    """A key range from `start` to `end`, inclusive."""

    start: int
    end: int

    def holds(self, key_col: str) -> Column:
        return F.col(key_col).between(self.start, self.end)


def profile_key(df: DataFrame, key_col: str) -> KeyProfile:
    """Compute the key column's min and max and the row count in a single pass."""
    return KeyProfile(*df.agg(F.min(key_col), F.max(key_col), F.count("*")).first())


def build_equal_width_ranges(
    profile: KeyProfile, max_ranges: int = MAX_RANGES, min_width: int = MIN_RANGE_WIDTH
) -> list[KeyRange]:
    """Split the profiled key span into equal-width ranges; the last includes the remainder.

    Python's arbitrary-precision integers keep this exact even if the span overflows 64 bits.
    """
    if max_ranges < 1 or min_width < 1:
        raise SettingsError(
            "the number of ranges and their least width must be positive"
        )
    if profile.least is None:
        return []
    span = profile.greatest - profile.least + 1
    num_ranges = min(max_ranges, span // min_width) or 1
    starts = range(profile.least, profile.greatest + 1, span // num_ranges)[:num_ranges]
    return build_contiguous_ranges(list(starts), profile.greatest)


def build_contiguous_ranges(starts: list[int], max_key: int) -> list[KeyRange]:
    """Build contiguous ranges from ascending `starts`, with the last ending at `max_key`."""
    ends = [start - 1 for start in starts[1:]] + [max_key]
    return [KeyRange(start, end) for start, end in zip(starts, ends)]
