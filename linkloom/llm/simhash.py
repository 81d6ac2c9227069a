"""Near-duplicate detection using SimHash (Charikar, 2002).

Texts are read once and never shuffled. All later steps work on distinct fingerprints, so a group of
exact duplicates collapses to one row regardless of its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from linkloom.errors import SettingsError
from linkloom.llm.pigeonring import (
    FINGERPRINT_BITS,
    Ring,
    label_components,
    find_spanning_links,
)
from linkloom.llm.rows import wrap_in_struct, flag_membership, text_or_empty
from linkloom.llm.workers import ship_library
from linkloom.plans.lineage import measure, attach_observation, materialize_to_parquet
from linkloom.plans.skew import lookup

HASH_SEED = 42
BLOCK_SIZE = 1024
# Number of shingle hashes aggregated per batch, which bounds memory use for very long texts.
VOTES_PER_BATCH = 60_000


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return `doc_id`, the BIGINT `fingerprint` and `component_id` for each row of `docs`.

    Documents are linked if their fingerprints differ in at most `max_distance` bits, and
    `component_id` is the smallest id in the connected component. Pairwise comparison is limited to
    groups of about twice `block_size` fingerprints; that setting does not affect the result.

    Null or blank text has fingerprint zero and is linked like any other. Duplicate rows are
    preserved. `component_id` is null only if every id in the component is null. Columns other than
    `doc_id` and `text` are ignored, and empty input returns no rows.
    """
    grouped = _group_near_duplicates(docs, shingle_words, max_distance, block_size)
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Keep one row per `find_near_duplicates` group, preserving all columns regardless of name.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by a hash of the
    row's values. Null and blank texts belong to the same group, and empty input returns no rows.
    """
    grouped = _group_near_duplicates(docs, shingle_words, max_distance, block_size)
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    is_unique = (F.count("*") == 1) & F.col("doc_id").isNotNull()
    id_flags = grouped.groupBy("doc_id").agg(
        F.bool_or(is_canonical).alias("leads"), is_unique.alias("unique")
    )
    flagged_ids, metrics = measure(
        id_flags.where("NOT (leads AND unique)"), contested=F.count_if("leads")
    )

    rows = wrap_in_struct(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    canonical_rows = flag_membership(rows, flagged_ids, "doc_id").where(
        "NOT is_listed AND doc_id IS NOT NULL"
    )
    if not metrics["contested"]:
        return canonical_rows.select("row.*")

    # A null or duplicate id does not identify a single row, so recompute those rows' fingerprints.
    ambiguous_rows = flag_membership(rows, flagged_ids.where("leads"), "doc_id").where(
        "is_listed OR doc_id IS NULL"
    )
    ambiguous_rows = materialize_to_parquet(
        ambiguous_rows.select("row", "doc_id", _fingerprint_column(shingle_words))
    )
    groups = (
        grouped.where(is_canonical)
        .select("fingerprint", "island", "component_id")
        .distinct()
    )
    min_hash_row = F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row")
    resolved_rows = (
        lookup(ambiguous_rows, groups, "fingerprint")
        .where(is_canonical)
        .groupBy("island")
        .agg(min_hash_row)
    )
    return (
        canonical_rows.select("row").union(resolved_rows.select("row")).select("row.*")
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return `doc_id` and `fingerprint`, the strict bitwise majority of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text with fewer than `shingle_words`
    words is treated as a single shingle.
    """
    ship_library(docs.sparkSession)
    return docs.select("doc_id", _fingerprint_column(shingle_words))


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int, block_size: int
) -> DataFrame:
    """Return `find_near_duplicates` rows, plus `island` to separate groups sharing a `component_id`."""
    if shingle_words < 1 or block_size < 1 or not 0 <= max_distance < FINGERPRINT_BITS:
        raise SettingsError(
            f"sizes must be positive, and the distance from 0 to {FINGERPRINT_BITS - 1}"
        )
    doc_fingerprints = materialize_to_parquet(compute_fingerprints(docs, shingle_words))
    distinct_fingerprints, observation = attach_observation(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        count=F.count("*"),
    )
    distinct_fingerprints = materialize_to_parquet(distinct_fingerprints)
    ring = Ring.fitting(max_distance, observation.get["count"])
    labels = label_components(
        find_spanning_links(distinct_fingerprints, ring, block_size)
    )
    labeled = distinct_fingerprints.join(labels, "fingerprint", "left")
    labeled = materialize_to_parquet(
        labeled.withColumn("island", F.coalesce("island", "fingerprint"))
    )
    component_ids = labeled.groupBy("island").agg(
        F.min("first_id").alias("component_id")
    )
    components = lookup(labeled, component_ids, "island").drop("first_id")
    return lookup(doc_fingerprints, components, "fingerprint")


def _fingerprint_column(shingle_words: int) -> Column:
    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
            )

    return simhash(text_or_empty().cast("binary")).alias("fingerprint")


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(xxh64_digest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while packed := b"".join(islice(hashes, VOTES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(packed, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )
