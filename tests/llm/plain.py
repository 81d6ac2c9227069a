"""Slow, single-machine reference implementations of the text operators."""

from __future__ import annotations

import re
import string
from itertools import accumulate, combinations

from xxhash import xxh3_64_intdigest, xxh64_intdigest

from linkloom.llm.span_dedup import SpanLength, _split_at_sentence_ends, split_sentences

LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def simhash(text: str | None, shingle_size: int = 4) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_ASCII))
    starts = range(max(1, len(words) - shingle_size + 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[n : n + shingle_size]).encode(), 42)
        for n in starts
    ]
    columns = zip(*[f"{value:064b}" for value in hashes])
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in columns), 2
    )


def hamming_groups(fingerprints: set[int], max_distance: int) -> set[frozenset[int]]:
    pairs = combinations(fingerprints, 2)
    return connected_components(
        fingerprints, [(a, b) for a, b in pairs if (a ^ b).bit_count() <= max_distance]
    )


def connected_components(
    nodes: set[int], edges: list[tuple[int, int]]
) -> set[frozenset[int]]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for source, target in edges:
        if target not in component_by_node[source]:
            merged = component_by_node[source] | component_by_node[target]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def simhash_components(rows: list[tuple]) -> list[tuple]:
    """Return the document ID, unsigned fingerprint and component ID for each row."""
    fingerprints = [(doc_id, simhash(text)) for doc_id, text, *_ in rows]
    component_ids = {}
    for group in hamming_groups({value for _, value in fingerprints}, 4):
        ids = [
            doc_id
            for doc_id, value in fingerprints
            if value in group and doc_id is not None
        ]
        component_ids.update(dict.fromkeys(group, min(ids, default=None)))
    return [(doc_id, value, component_ids[value]) for doc_id, value in fingerprints]


def find_spans(word_counts: list[int], length: SpanLength) -> list[tuple[int, int]]:
    def is_long_enough(start: int, stop: int) -> bool:
        num_words = sum(word_counts[start:stop])
        meets_both_minimums = (
            stop - start >= length.sentences and num_words >= length.words
        )
        return meets_both_minimums or num_words >= length.enough_words

    boundaries = range(len(word_counts) + 1)
    spans = set()
    for i in boundaries:
        spans.add(
            next(
                ((i, stop) for stop in boundaries[i:] if is_long_enough(i, stop)), None
            )
        )
        spans.add(
            next(((n, i) for n in boundaries[i::-1] if is_long_enough(n, i)), None)
        )
    return sorted(spans - {None})


def find_anchors(text: str, length: SpanLength) -> list[tuple[int, tuple[str, ...]]]:
    """Return (word offset, words) for the 39-word anchor of each 50-word window with no span."""
    sentences = [sentence.split() for sentence in _split_at_sentence_ends(text)]
    words = [word for sentence in sentences for word in sentence]
    counts = list(map(len, sentences))
    offsets = [0, *accumulate(counts)]
    hashes = [xxh3_64_intdigest(word.encode()) for word in words]
    base, anchor_starts = 0x9E3779B97F4A7C15, set()
    keys = [
        ((a * base + b) * base + c) % 2**64
        for a, b, c in zip(hashes, hashes[1:], hashes[2:])
    ]
    uncovered_starts = set(range(len(words) - 49))
    for start, stop in find_spans(counts, length):
        uncovered_starts -= set(range(offsets[stop] - 49, offsets[start]))
    for offset in uncovered_starts:
        window = keys[offset : offset + 48]
        anchor_starts.add(offset + window.index(min(window)) % 12)
    return [
        (offset, tuple(words[offset : offset + 39])) for offset in sorted(anchor_starts)
    ]


def without_repeated_spans(
    texts: list[str], length: SpanLength = SpanLength()
) -> list[str]:
    """Remove duplicate sentence spans and word anchors by brute force. Texts must be in ID order."""
    seen, cleaned = set(), []
    for text in texts:
        sentences = split_sentences(text)
        words = [tuple(sentence.split()) for sentence in sentences]
        offsets, duplicate_offsets, kept_words = (
            [0, *accumulate(map(len, words))],
            set(),
            [],
        )
        for start, stop in find_spans(list(map(len, words)), length):
            if tuple(words[start:stop]) in seen:
                duplicate_offsets.update(range(offsets[start], offsets[stop]))
            seen.add(tuple(words[start:stop]))
        for offset, anchor in find_anchors(text, length):
            if anchor in seen:
                duplicate_offsets.update(range(offset, offset + len(anchor)))
            seen.add(anchor)
        for offset, sentence in zip(offsets, sentences):
            tokens = re.findall(r"\s*\S+\s*", sentence) or [sentence]
            kept_words += [
                word
                for n, word in enumerate(tokens, offset)
                if n not in duplicate_offsets
            ]
        cleaned.append("".join(kept_words))
    return cleaned
