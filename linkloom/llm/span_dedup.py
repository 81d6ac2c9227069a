"""Span-level deduplication: remove repeated sequences of consecutive sentences.

A repeated passage may start and end mid-sentence and contain too few complete sentences. Such
passages are also matched by *anchors*: content-defined word n-grams that are the same in every copy.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, compress, pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from linkloom.errors import SettingsError
from linkloom.llm.rows import wrap_in_struct
from linkloom.llm.workers import offsets_of, ship_library, text_slabs
from linkloom.plans.skew import lookup

# A sentence ends at a newline, a full-width terminator, or a terminator followed by optional closing
# quotes or brackets and then whitespace. Trailing whitespace is part of the sentence.
SENTENCE_END_PATTERN = re.compile(
    r"""[.!?…。！？\n](?:(?<=[。！？\n])|["'”’»)\]]*(?=\s))\s*"""
)
PADDED_WORD_PATTERN = re.compile(r"\s*\S+\s*")
# Longer sentences are treated as run-on text (e.g. transcripts) and split by content-defined
# chunking: before each word whose hash is the minimum within `CONTEXT_WORDS` words on either side.
RUN_ON_WORDS = 100
CONTEXT_WORDS = 3
KEY_COLUMNS = ["doc_id", "text_hash"]
ADDED_COLUMNS = ["removed_sentences", "removed_chars"]
MAX_ID = 2**63 - 1
# Duplicate spans cached per task between chunks. This affects load balancing, not results.
MAX_CACHED_SPANS = 20_000
# Sentinel `stop` value for an anchor, whose `start` is a word index rather than a sentence index.
ANCHOR_MARKER = -1
# Minimum length of the word n-grams that are hashed to select anchors.
MINIMIZER_WORDS = 3
WINDOWS_PER_BATCH = 20_000


@dataclass(frozen=True)
class SpanLength:
    """Length thresholds for span matching.

    A span is a minimal sequence of sentences that reaches both `sentences` sentences and `words`
    words, or else `enough_words` words. The word thresholds are needed because very short sentences
    repeat by chance, while a passage of very long ones may have too few sentences.
    A verbatim duplicate of `passage_words` words is detected regardless of sentence boundaries.
    """

    sentences: int = 3
    words: int = 20
    enough_words: int = 50
    passage_words: int = 50

    def __post_init__(self) -> None:
        if min(self.sentences, self.words, self.enough_words, self.passage_words) < 1:
            raise SettingsError("the lengths of a span must be positive")

    @property
    def anchor_words(self) -> int:
        """The anchor length in words, which is over three quarters of `passage_words`."""
        return self.passage_words + 1 - max(1, self.passage_words // 4)

    def spans(self, word_counts: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and stop indices of the spans that begin or end at each sentence."""
        offsets = offsets_of(word_counts)
        bounds = np.arange(len(word_counts) + 1)

        def find_stops(min_words: int) -> np.ndarray:
            return np.searchsorted(offsets, offsets + min_words)

        def find_starts(min_words: int) -> np.ndarray:
            return np.searchsorted(offsets, offsets - min_words, "right") - 1

        stops = np.minimum(
            np.maximum(bounds + self.sentences, find_stops(self.words)),
            find_stops(self.enough_words),
        )
        starts = np.maximum(
            np.minimum(bounds - self.sentences, find_starts(self.words)),
            find_starts(self.enough_words),
        )
        forward = bounds * len(bounds) + stops
        backward = starts * len(bounds) + bounds
        spans = np.union1d(forward[stops < len(bounds)], backward[starts >= 0])
        return np.divmod(spans, len(bounds))


def remove_repeated_spans(
    docs: DataFrame, length: SpanLength = SpanLength()
) -> DataFrame:
    """Remove from `text` the sentences covered by any span that has an earlier occurrence.

    Adds `removed_sentences` and `removed_chars`. Occurrences are ordered by document id (nulls
    last), then by position in the document. Whitespace is normalized for comparison only, so
    retained sentences are unchanged. Text with more than `RUN_ON_WORDS` words and no sentence
    terminator is matched as a series of short sentences.

    Any verbatim duplicate of `length.passage_words` words is detected, wherever it starts and ends.
    If it contains no complete span, its anchors are removed, leaving under a quarter of that many
    words at either end. Partially removed sentences also count toward `removed_sentences`. A shorter
    duplicate is removed as well if it happens to contain a complete anchor.

    Null and empty texts, and those shorter than a span, are unchanged. Rows with the same id and
    text are treated as one document and get the same result; different texts sharing an id are
    ordered by hash. There is one output row per input row, so empty input returns no rows. Other
    columns pass through unless they have the same name as an added column.
    """
    ship_library(docs.sparkSession)
    rows = wrap_in_struct(
        docs,
        ADDED_COLUMNS,
        doc_id=F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID)),
        text_hash=F.xxhash64("text"),
    )
    texts = rows.select(*KEY_COLUMNS, "row.text").where(F.col("text").isNotNull())
    # Sort so that a retried task produces the same chunks and salts the same spans.
    spans = texts.sortWithinPartitions(*KEY_COLUMNS).mapInArrow(
        partial(_hash_spans, length),
        "doc_id long, text_hash long, start int, stop int, hash_a long, hash_b int, seen boolean",
    )
    cuts = F.collect_set(F.array("start", "stop")).alias("cuts")
    rows = lookup(
        rows,
        _find_duplicate_spans(spans).groupBy(*KEY_COLUMNS).agg(cuts),
        KEY_COLUMNS,
        "left",
    )
    rows = rows.withColumn("cut", _apply_cuts(F.col("row.text"), F.col("cuts"), length))
    return rows.select(
        F.col("row").withField("text", F.coalesce("cut.text", "row.text")).alias("row"),
        F.coalesce("cut.sentences", F.lit(0)).alias("removed_sentences"),
        F.coalesce(F.length("row.text") - F.length("cut.text"), F.lit(0)).alias(
            "removed_chars"
        ),
    ).select("row.*", *ADDED_COLUMNS)


def split_sentences(text: str) -> list[str]:
    """Split `text` into sentences that concatenate back to the original text."""
    return _split_long_sentences(_split_at_sentence_ends(text))


def _split_at_sentence_ends(text: str) -> list[str]:
    matches = SENTENCE_END_PATTERN.finditer(text, len(text) - len(text.lstrip()))
    ranges = pairwise([0, *[match.end() for match in matches], len(text)])
    return [text[start:stop] for start, stop in ranges if start < stop]


def _split_long_sentences(raw_sentences: list[str]) -> list[str]:
    sentences = []
    for sentence in raw_sentences:
        if len(sentence) > 2 * RUN_ON_WORDS and len(sentence.split()) > RUN_ON_WORDS:
            sentences += _split_run_on(sentence)
        else:
            sentences.append(sentence)
    return sentences


def _split_run_on(text: str) -> list[str]:
    """Split at local word-hash minima, so a passage splits the same way wherever it appears."""
    words = PADDED_WORD_PATTERN.findall(text)
    hashes = np.array(
        [xxh3_64_intdigest(word.strip().encode()) for word in words], np.uint64
    )
    min_positions = sliding_window_view(hashes, 2 * CONTEXT_WORDS + 1).argmin(axis=1)
    bounds = (np.flatnonzero(min_positions == CONTEXT_WORDS) + CONTEXT_WORDS).tolist()
    return [
        "".join(words[start:stop]) for start, stop in pairwise([0, *bounds, len(words)])
    ]


def _find_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Return all but the first occurrence of each span, matching by hash in a single shuffle.

    Spans already `seen` by their own task are known duplicates and are salted to avoid skew. As with
    partial aggregation, even the most frequent span sends only a few rows per task to the same key.
    """
    salted_key = F.when(
        F.col("seen"), F.xxhash64(*KEY_COLUMNS, "start", "stop")
    ).otherwise(F.col("hash_a"))
    window = Window.partitionBy("hash_a", "hash_b").orderBy(*KEY_COLUMNS, "start")
    ranked = spans.withColumn("hash_a", salted_key).withColumn(
        "place", F.rank().over(window)
    )
    return ranked.where(F.col("seen") | (F.col("place") > 1))


def _hash_spans(
    length: SpanLength, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    cached_hashes = np.empty((0, 2), np.int64)
    for batch in batches:
        for chunk in text_slabs(batch["text"]):
            documents = dict.fromkeys(zip(*batch[chunk].to_pydict().values()))
            doc_ids, text_hashes, texts = zip(*documents)
            starts, stops, digests = zip(
                *[_extract_spans(text, length) for text in texts]
            )
            span_counts = [len(doc_starts) for doc_starts in starts]
            hashes = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            seen, cached_hashes = _flag_seen_hashes(hashes, cached_hashes)
            yield pa.record_batch(
                {
                    "doc_id": np.repeat(doc_ids, span_counts),
                    "text_hash": np.repeat(text_hashes, span_counts),
                    "start": np.concatenate(starts).astype(np.int32),
                    "stop": np.concatenate(stops).astype(np.int32),
                    "hash_a": hashes[:, 0],
                    # 96 bits are enough for a trillion spans, and hashes dominate the shuffle size.
                    "hash_b": hashes[:, 1].astype(np.int32),
                    "seen": seen,
                }
            )


def _extract_spans(
    text: str, length: SpanLength
) -> tuple[np.ndarray, np.ndarray, bytes]:
    """Return the starts, stops and concatenated 16-byte hashes of a text's spans and anchors."""
    raw_sentences = _split_at_sentence_ends(text)
    sentences = [sentence.split() for sentence in _split_long_sentences(raw_sentences)]
    word_counts = [len(words) for words in sentences]
    starts, stops = stable_spans = length.spans(word_counts)
    sentence_hashes = [xxh3_128_digest(" ".join(words).encode()) for words in sentences]
    spans = map(
        b"".join,
        map(sentence_hashes.__getitem__, map(slice, starts.tolist(), stops.tolist())),
    )
    if len(sentences) > len(raw_sentences):
        # Run-on detection depends on the surrounding text, so another copy might not be split.
        word_counts = [len(sentence.split()) for sentence in raw_sentences]
        stable_spans = length.spans(word_counts)
    words = list(chain.from_iterable(sentences))
    anchor_starts = _select_anchors(
        words,
        _find_uncovered_windows(word_counts, *stable_spans, length.passage_words),
        length,
    )
    anchor_size = length.anchor_words
    anchors = (
        " ".join(words[start : start + anchor_size]).encode() for start in anchor_starts
    )
    digests = b"".join(map(xxh3_128_digest, chain(spans, anchors)))
    starts = np.concatenate([starts, np.array(anchor_starts, int)])
    return (
        starts,
        np.concatenate([stops, np.full(len(anchor_starts), ANCHOR_MARKER)]),
        digests,
    )


def _find_uncovered_windows(
    word_counts: list[int], starts: np.ndarray, stops: np.ndarray, size: int
) -> np.ndarray:
    """Return the start index of each window of `size` words that has no span strictly inside it."""
    offsets = offsets_of(word_counts)
    window_starts = np.arange(offsets[-1] - size + 1)
    span_ends = np.append(offsets[stops], offsets[-1] + size)
    earliest_ends = np.minimum.accumulate(span_ends[::-1])[::-1]
    return window_starts[
        earliest_ends[offsets[starts].searchsorted(window_starts, "right")]
        >= window_starts + size
    ]


def _select_anchors(
    words: list[str], window_starts: np.ndarray, length: SpanLength
) -> list[int]:
    """Select one anchor per window and return the distinct start indices.

    Uses mod-minimizers (Groot Koerkamp and Pibiri, 2024), so adjacent windows usually share an anchor.
    """
    if not len(window_starts):
        return []
    num_candidates = length.passage_words - length.anchor_words + 1
    min_ngram_size = min(MINIMIZER_WORDS, length.anchor_words)
    ngram_size = (
        min_ngram_size + (length.anchor_words - min_ngram_size) % num_candidates
    )
    hashes = word_hashes = np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, words)), np.uint64
    )
    for shift in range(1, ngram_size):
        hashes = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + word_hashes[shift:]
    offsets = np.arange(length.passage_words - ngram_size + 1)
    anchor_starts = set()
    for batch_start in range(0, len(window_starts), WINDOWS_PER_BATCH):
        batch = window_starts[batch_start : batch_start + WINDOWS_PER_BATCH]
        anchor_starts.update(
            (
                batch + hashes[batch[:, None] + offsets].argmin(axis=1) % num_candidates
            ).tolist()
        )
    return sorted(anchor_starts)


def _flag_seen_hashes(
    hashes: np.ndarray, cached_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the hashes seen earlier in this chunk or cached, and the updated cache."""
    combined = np.vstack([cached_hashes, hashes])
    order = np.argsort(combined[:, 0], kind="stable")
    is_duplicate = (combined[order[1:]] == combined[order[:-1]]).all(axis=1)
    seen = np.zeros(len(combined), bool)
    seen[order[1:]] = is_duplicate
    _, first_indices, counts = np.unique(
        combined[seen, 0], return_index=True, return_counts=True
    )
    most_frequent = first_indices[np.argsort(-counts, kind="stable")[:MAX_CACHED_SPANS]]
    return seen[len(cached_hashes) :], combined[seen][most_frequent]


def _apply_cuts(text: Column, cuts: Column, length: SpanLength) -> Column:
    """Return a struct of the cleaned `text` and removed `sentences` count, or null if no cuts apply."""

    @F.arrow_udf("text string, sentences int")
    def cut_sentences(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        result_type = pa.struct({"text": pa.string(), "sentences": pa.int32()})
        for texts, ranges in batches:
            for chunk in text_slabs(texts):
                pairs = zip(texts[chunk].to_pylist(), ranges[chunk].to_pylist())
                yield pa.array(
                    [_remove_spans_from_text(*pair, length) for pair in pairs],
                    result_type,
                )

    return cut_sentences(F.when(cuts.isNotNull(), text), cuts)


def _remove_spans_from_text(
    text: str | None, cuts: list[list[int]] | None, length: SpanLength
) -> tuple[str, int] | None:
    if text is None:
        return None
    sentences = split_sentences(text)
    cleaned = list(sentences)
    for start, stop in cuts:
        if stop != ANCHOR_MARKER:
            cleaned[start:stop] = [""] * (stop - start)
    if anchor_starts := [start for start, stop in cuts if stop == ANCHOR_MARKER]:
        offsets = offsets_of([len(sentence.split()) for sentence in sentences]).tolist()
        keep_mask = [True] * offsets[-1]
        for start in anchor_starts:
            keep_mask[start : start + length.anchor_words] = [
                False
            ] * length.anchor_words
        for index, (start, stop) in enumerate(pairwise(offsets)):
            if cleaned[index] and not all(keep_mask[start:stop]):
                words = PADDED_WORD_PATTERN.findall(cleaned[index])
                cleaned[index] = "".join(compress(words, keep_mask[start:stop]))
    return "".join(cleaned), sum(map(str.__ne__, cleaned, sentences))
