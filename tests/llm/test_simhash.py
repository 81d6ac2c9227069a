"""Tests for SimHash fingerprints and near-duplicate links, against an all-pairs reference."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from linkloom import SettingsError
from linkloom.llm.pigeonring import Ring, label_components, find_spanning_links
from linkloom.llm.simhash import drop_near_duplicates, find_near_duplicates
from linkloom.sources.schemas import BIGINT, columns
from tests.comparing import collect_sorted_rows
from tests.llm import plain
from tests.llm.texts import (
    assert_clashing_columns_preserved,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)


def random_bit_mask(rng, num_set_bits, width=64):
    return sum(1 << bit for bit in rng.sample(range(width), num_set_bits))


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 7])
@pytest.mark.parametrize("count", [10, 10**7, 10**10])
def test_pairs_within_distance_share_a_key_and_pass_chain_filter(distance, count):
    ring = Ring.fitting(distance, count)
    rng = random.Random(0)
    for _ in range(300):
        difference = random_bit_mask(rng, distance, rng.choice([20, 64]))
        starts = np.array(
            [start for start, mask in ring.probes if not difference & mask]
        )
        assert len(ring.viable(np.full(len(starts), difference, np.uint64), starts))


def test_chain_filter_prunes_random_key_collisions():
    ring, rng = Ring.fitting(4, 10), random.Random(0)
    start, mask = ring.probes[0]
    differences = np.array(
        [rng.getrandbits(64) & ~mask for _ in range(1_000)], np.uint64
    )
    assert not len(ring.viable(differences, np.full(1_000, start)))


def test_key_width_scales_with_corpus_size():
    assert all(
        2 ** Ring.fitting(4, count).key_bits >= count
        for count in (10**5, 10**8, 10**10)
    )


def test_skewed_buckets_preserve_connectivity_without_emitting_all_pairs(
    frame, as_if_huge
):
    rng = random.Random(1)
    dense_cluster = {
        (2**61 + 12345) ^ random_bit_mask(rng, rng.randint(0, 6), 24)
        for _ in range(400)
    }
    chain = [rng.getrandbits(63)]
    for step in range(200):
        chain.append(chain[-1] ^ random_bit_mask(rng, 4 if step % 9 else 5, 63))
    fingerprints = dense_cluster | set(chain)
    fingerprints_df = frame([(fp,) for fp in fingerprints], columns(fingerprint=BIGINT))
    for block_size in (16, 1024):
        links = collect_sorted_rows(
            find_spanning_links(
                fingerprints_df, Ring.fitting(4, len(fingerprints)), block_size
            )
        )
        assert plain.connected_components(fingerprints, links) == plain.hamming_groups(
            fingerprints, 4
        )
    assert len(links) < 5 * len(fingerprints)


def test_sparsely_connected_skewed_bucket_preserves_components(frame):
    rng = random.Random(2)
    fingerprints = {2**62 | rng.getrandbits(26) for _ in range(1_500)}
    fingerprints_df = frame([(fp,) for fp in fingerprints], columns(fingerprint=BIGINT))
    links_df = find_spanning_links(
        fingerprints_df, Ring.fitting(4, len(fingerprints)), block_size=64
    )
    groups = [
        group for group in plain.hamming_groups(fingerprints, 4) if len(group) > 1
    ]
    assert len(groups) > 100
    assert collect_sorted_rows(label_components(links_df)) == sorted(
        (fp, min(group)) for group in groups for fp in group
    )


def test_components_match_reference_for_edge_cases_and_near_duplicates(docs):
    original = generate_text(9, 900).split()
    edited = [" ".join(["new"] * n + original[n:]) for n in range(0, 36, 3)]
    rows = make_edge_case_documents() + list(
        enumerate([*edited, edited[0].replace("k", "K")], 100)
    )
    actual = collect_sorted_rows(
        find_near_duplicates(with_clashing_columns(docs(rows)))
    )
    expected = plain.simhash_components(rows)
    assert Counter(
        (doc_id, fp % 2**64, component_id) for doc_id, fp, component_id in actual
    ) == Counter(expected)
    assert len({fp for _, fp, component_id in expected if component_id == 100}) > 2


def test_keeps_one_document_per_component(docs, as_if_huge):
    rows = [(n, generate_text(n % 3, 50)) for n in range(5, 200)] + [
        (None, generate_text(0, 50)),
        (300, None),
    ]
    deduped_df = drop_near_duplicates(with_clashing_columns(docs(rows)))
    assert collect_sorted_rows(deduped_df.select("doc_id")) == [
        (5,),
        (6,),
        (7,),
        (300,),
    ]
    assert_clashing_columns_preserved(deduped_df)


def test_keeps_one_row_per_component_with_null_or_duplicate_ids(docs):
    a, b, c, d = (generate_text(seed, 50) for seed in range(4))
    expected = [(None, d), (1, a), (1, b), (2, c), (3, None)]
    rows = [*expected, (1, a), (2, a), (None, b), (None, d), (None, " ")]
    deduped_df = drop_near_duplicates(
        with_clashing_columns(docs(rows), "island", "leads")
    )
    assert collect_sorted_rows(
        deduped_df.select("doc_id", "text")
    ) == collect_sorted_rows(docs(expected).drop("source"))
    assert_clashing_columns_preserved(deduped_df, "island", "leads")


def test_handles_empty_input_and_rejects_invalid_max_distance(docs):
    assert (
        find_near_duplicates(docs([])).isEmpty()
        and drop_near_duplicates(docs([])).isEmpty()
    )
    with pytest.raises(SettingsError):
        find_near_duplicates(docs([]), max_distance=64)
