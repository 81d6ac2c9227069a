"""Page embeddings learned from the link structure alone by iterated random projection.

Each page starts with a random vector. Every step adds its neighbours' vectors to its own and
L2-normalizes the result, so nearby pages quickly converge in direction. This amounts to a few steps
of power iteration towards a spectral embedding (see FastRP; Chen et al., 2019).
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.errors import SettingsError
from linkloom.functions.draws import DEFAULT_SEED, uniform
from linkloom.operators.blocks import Block
from linkloom.operators.links import with_reversed_links, select_complete_links
from linkloom.operators.matrix import LinkMatrix
from linkloom.plans.lineage import delete_checkpoints, materialize_to_parquet

DIMENSIONS = 16
STEPS = 3


def embed_pages(
    links: DataFrame,
    dimensions: int = DIMENSIONS,
    steps: int = STEPS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return `page_id` and a unit-norm `embedding`. More steps smooth over wider neighbourhoods."""
    if dimensions < 2 or steps < 0:
        raise SettingsError(
            "an embedding needs two or more dimensions, and no negative steps"
        )
    matrix = LinkMatrix.build(
        with_reversed_links(select_complete_links(links)), simple=True, load=2
    )
    axes = [f"axis_{i}" for i in range(dimensions)]
    # Process the axes in batches to limit the number of values in flight per link.
    axis_batches = [
        axes[start : start + matrix.room] for start in range(0, dimensions, matrix.room)
    ]
    random_columns = [
        (uniform(seed, "page_id", F.lit(axis)) - 0.5).alias(axis) for axis in axes
    ]
    initial_vectors = matrix.deal(
        "start", matrix.page_ids.select("page_id", *random_columns)
    )
    vectors = [matrix.run([initial_vectors], partial(_init_embeddings, axes))[0]]
    delete_checkpoints(initial_vectors)
    for _ in range(steps):
        previous, vectors = vectors, []
        for axis_batch in axis_batches:
            messages, _ = matrix.run(
                previous, partial(_send_embeddings, axes, axis_batch)
            )
            vectors.append(
                matrix.run(
                    [*previous, messages],
                    partial(_aggregate_embeddings, axes, axis_batch),
                )[0]
            )
            delete_checkpoints(messages)
        delete_checkpoints(*previous)
    column_types = {"page_id": "long"} | dict.fromkeys(axes, "double")
    pages = materialize_to_parquet(
        matrix.rows(vectors, partial(_emit_embeddings, axes), **column_types)
    )
    delete_checkpoints(*vectors, matrix.blocks)
    return pages.select("page_id", F.array(*axes).alias("embedding"))


def _init_embeddings(axes: list[str], block: Block) -> None:
    for axis, values in zip(axes, block.dealt("start", len(axes))):
        block.keep(axis, values)


def _l2_normalize(axes: list[str], output_axes: list[str], block: Block) -> np.ndarray:
    norm = np.sqrt(sum(block.kept(axis)[0] ** 2 for axis in axes))
    return np.array([block.kept(axis)[0] / norm for axis in output_axes])


def _send_embeddings(axes: list[str], turn: list[str], block: Block) -> None:
    # Downweight high-degree pages, which carry little information about any single neighbour.
    block.send_sums(
        "around", _l2_normalize(axes, turn, block) / np.sqrt(block.out_totals())
    )


def _aggregate_embeddings(axes: list[str], turn: list[str], block: Block) -> None:
    sums = 0.5 * _l2_normalize(axes, turn, block) + block.sums("around", len(turn))
    for axis, values in zip(turn, sums):
        block.keep(axis, values)


def _emit_embeddings(axes: list[str], block: Block) -> None:
    block.emit_pages(*_l2_normalize(axes, axes, block))
