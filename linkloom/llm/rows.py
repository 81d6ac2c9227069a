"""Helpers for passing input columns through an operator and filtering rows without shuffling text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.plans.skew import lookup


def wrap_in_struct(
    rows: DataFrame, exclude: Sequence[str] = (), /, **working_columns: Column
) -> DataFrame:
    """Nest the input columns in a `row` struct, alongside an operator's `working_columns`.

    This prevents name collisions between the two. Columns that the operator will add should be
    listed in `exclude`, which omits them from the struct. Unpack the rest with `select("row.*")`.
    """
    passthrough_columns = [name for name in rows.columns if name.lower() not in exclude]
    row = F.struct(
        *["`" + name.replace("`", "``") + "`" for name in passthrough_columns]
    )
    return rows.select(
        row.alias("row"),
        *[column.alias(name) for name, column in working_columns.items()],
    )


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def document_key() -> Column:
    """Return a non-null key that distinguishes documents even with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("hash")
    )


def flag_membership(
    rows: DataFrame, members: DataFrame, id_column: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add `is_listed`: whether `members` has a row matching on `id_column` and the `within` columns.

    `members` is packed into a bitmap with one bit per id. For dense ids or row numbers this takes
    up to 64 times fewer rows, so it is much more likely to be broadcast, which avoids shuffling
    the wide `rows`. A null id never matches.
    """
    word_index = F.shiftright(F.col(id_column).cast("long"), 6).alias("_word")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(id_column, 64).cast("int")
    )
    bitmap = members.groupBy(*within, word_index).agg(F.bit_or(bit_mask).alias("_bits"))
    joined = lookup(rows.select("*", word_index), bitmap, [*within, "_word"], "left")
    is_listed = F.coalesce(F.col("_bits").bitwiseAND(bit_mask) != 0, F.lit(False))
    return joined.select(*rows.columns, is_listed.alias("is_listed"))
