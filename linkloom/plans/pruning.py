"""Pushdown filters that skip rows a later join would discard. They never change the result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

# Maximum number of IDs pushed down to a scan, which can then skip files or sorted data pages.
MOST_NAMED_IDS = 5_000


def build_pruning_filter(join_keys: DataFrame, column: str) -> Column:
    """Build an IN filter on a BIGINT column from the IDs in `join_keys`.

    Falls back to an always-true filter for other types, or if there are no IDs or too many.
    """
    if join_keys.schema[column].dataType == LongType():
        ids = (
            join_keys.select(column)
            .dropna()
            .distinct()
            .limit(MOST_NAMED_IDS + 1)
            .collect()
        )
        if 0 < len(ids) <= MOST_NAMED_IDS:
            return F.expr(f"{column} IN ({', '.join(f'{key}L' for (key,) in ids)})")
    return F.lit(True)
