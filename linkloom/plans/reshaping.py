"""Unpivot computed columns into rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stack_variants(df: DataFrame, variants: Sequence[dict[str, Column]]) -> DataFrame:
    """Explode each row into one row per variant, with that variant's values in the named columns."""
    structs = [
        F.struct(*[value.alias(name) for name, value in variant.items()])
        for variant in variants
    ]
    return df.select("*", F.inline(F.array(*structs)))
