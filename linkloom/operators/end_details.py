"""Enrich a large link table with numeric endpoint attributes, without a row-level shuffle."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.arrays import argsort_rows
from linkloom.operators.blocks import Block
from linkloom.operators.graph import UNIT_WEIGHT
from linkloom.operators.links import ENDPOINT_COLUMNS
from linkloom.operators.matrix import LinkMatrix
from linkloom.plans.skew import repeat_rows

SIDES = ("from", "to")


def enrich_pairs(matrix: LinkMatrix, pages: DataFrame) -> DataFrame:
    """Return linked pairs with their weights and each `pages` column as `from_*` and `to_*`.

    `pages` must have at most one row per `page_id`, and its other columns must be non-null integers.
    Unmatched endpoints get nulls. Pairs with the same source share a partition, unless it is a hub.
    """
    dtypes = dict(pages.drop("page_id").dtypes)
    value_columns = [F.lit(1), *map(F.col, dtypes)]
    attributes = pages.select(
        "page_id", *[column.cast("long") for column in value_columns]
    )
    attributes = matrix.deal("details", attributes.toDF("page_id", "_known", *dtypes))
    target_attributes, _ = matrix.run(
        [attributes], partial(_send_page_attributes, len(value_columns))
    )
    names = [f"{side}_{name}" for side in SIDES for name in ("page", "_known", *dtypes)]
    schema = dict.fromkeys(names, "long") | dict.fromkeys(matrix.weights, "double")
    return matrix.rows(
        [attributes, target_attributes],
        partial(_emit_enriched_pairs, len(value_columns)),
        **schema,
    ).select(
        *ENDPOINT_COLUMNS,
        *[F.col(name).cast(dtype) for name, dtype in matrix.weights.items()],
        *[
            F.when(F.col(f"{side}__known") == 1, F.col(f"{side}_{name}"))
            .cast(dtype)
            .alias(f"{side}_{name}")
            for side in SIDES
            for name, dtype in dtypes.items()
        ],
    )


def enrich_links(matrix: LinkMatrix, pages: DataFrame) -> DataFrame:
    """Like `enrich_pairs`, but return one row per link and drop the weight columns."""
    links = repeat_rows(enrich_pairs(matrix, pages), F.col(UNIT_WEIGHT), "_copy")
    return links.drop("_copy", *matrix.weights)


def _send_page_attributes(width: int, block: Block) -> None:
    block.show_to_sources("ends", block.pages, *block.dealt("details", width, np.int64))


def _emit_enriched_pairs(width: int, block: Block) -> None:
    source_columns = [block.pages, *block.dealt("details", width, np.int64)]
    target_columns = block.seen("ends", len(source_columns))
    for strip in block.strips():
        # Sort by source so the rows compress better downstream.
        order = argsort_rows(strip.sources, strip.targets)
        sources, targets = strip.sources[order], strip.targets[order]
        block.emit(
            *[column[sources] for column in source_columns],
            *[column[targets] for column in target_columns],
            *[weights[order].astype(float) for weights in strip.weights],
        )
