"""Helpers for comparing floating-point scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quantize_score(score_col: str) -> Column:
    """Quantize a score to units of 1e-6 so that summation order cannot break a tie.

    A small epsilon shifts exact midpoints such as 0.1765625, which do occur in runs with few
    iterations, off the rounding boundary.
    """
    return F.rint((F.col(score_col) + 1e-10) * 1e6)
