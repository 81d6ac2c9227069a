"""Tests for span deduplication, against a reference that tracks every span seen."""

from __future__ import annotations

import random
from collections import Counter

from linkloom.llm.span_dedup import SpanLength, remove_repeated_spans, split_sentences
from linkloom.plans.tuning import session_settings
from tests.comparing import collect_sorted_rows
from tests.llm import plain
from tests.llm.texts import (
    assert_clashing_columns_preserved,
    collect_multiset,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)


def test_split_sentences():
    expected = ["\n Pi is 3.14! ", '"Yes."  ', "好。", "No stop\n\n", "end"]
    assert split_sentences("".join(expected)) == expected and split_sentences("") == []


def test_keeps_only_first_occurrence_of_passage(docs):
    passage = generate_text(0, 54) + " End."
    long_sentence = generate_text(1, 55, sentence=55)
    a, b, c = (generate_text(seed, 30) for seed in (2, 3, 4))
    rows = [
        (3, f"{b}\n{passage.replace(' ', '  ')}\n{long_sentence} Yes. No. So."),
        (1, f"{a} {passage} {long_sentence}"),
        (2, f"Yes. No. So. {c} {c}"),
    ]
    deduped_df = remove_repeated_spans(docs(rows))
    assert collect_sorted_rows(
        deduped_df.select("doc_id", "text", "removed_sentences")
    ) == [
        (1, rows[1][1], 0),
        (2, f"Yes. No. So. {c} ", 4),
        (3, f"{b}\nYes. No. So.", 8),
    ]


def test_detects_duplicate_passage_without_punctuation(docs):
    def generate_unpunctuated(seed, num_words):
        return generate_text(seed, num_words).lower().replace(".", "")

    passage = generate_unpunctuated(0, 80) + "\t"
    contexts = [
        (
            f" {generate_unpunctuated(n, 60 + n)} ",
            f"{generate_unpunctuated(100 + n, 60)} ",
        )
        for n in range(1, 21)
    ]
    texts = [prefix + passage + suffix for prefix, suffix in contexts]
    assert all("".join(split_sentences(text)) == text for text in texts)
    first, *others = [
        row[1]
        for row in collect_sorted_rows(remove_repeated_spans(docs(enumerate(texts))))
    ]
    assert first == texts[0]
    for text, (prefix, suffix) in zip(others, contexts[1:], strict=True):
        assert text.startswith(prefix) and text.endswith(suffix)
        assert len(text[len(prefix) : -len(suffix)].split()) <= 25


def test_detects_fifty_word_duplicates_regardless_of_sentence_boundaries(docs):
    def make_padding(seed):
        return " ".join(f"word{seed}x{n}" for n in range(7))

    passages = [
        " ".join(generate_text(n, 70, sentence=n).split()[3:53]) for n in range(14, 64)
    ]
    texts = [
        f"{make_padding(n)} {passage} {make_padding(-n)}."
        for n, passage in enumerate(passages * 2, 1)
    ]
    deduped_df = remove_repeated_spans(docs(enumerate(texts, 1)))
    rows = collect_sorted_rows(deduped_df.select("doc_id", "text", "removed_sentences"))
    assert rows[:50] == [(doc_id, text, 0) for doc_id, text in enumerate(texts[:50], 1)]
    for doc_id, text, num_removed in rows[50:]:
        assert text.startswith(make_padding(doc_id)) and text.endswith(
            f"{make_padding(-doc_id)}."
        )
        assert num_removed > 0 and len(text.split()) <= 2 * 7 + 11


def test_removes_overlapping_duplicates_across_batches(spark, docs, as_if_huge):
    rng = random.Random(0)
    span_length = SpanLength(sentences=3, words=6, enough_words=12)
    sentence_pool = [generate_text(seed, rng.randint(1, 8)) for seed in range(9)]
    texts = [
        " ".join(rng.choices(sentence_pool, k=rng.randint(0, 12))) for _ in range(120)
    ]
    texts += [texts[5]] * 60
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 20}):
        actual = collect_sorted_rows(
            remove_repeated_spans(docs(enumerate(texts)), span_length)
        )
    expected = plain.without_repeated_spans(texts, span_length)
    assert [row[1] for row in actual] == expected
    assert [row[-1] for row in actual] == [
        len(a) - len(b) for a, b in zip(texts, expected)
    ]


def test_handles_edge_case_rows(docs):
    rows = [*make_edge_case_documents(), (None, generate_text(2, 40), "z")]
    deduped_df = remove_repeated_spans(
        with_clashing_columns(docs(rows), "removed_chars")
    )
    expected = [
        (doc_id, "" if doc_id == 2 or source == "z" else text)
        for doc_id, text, source in rows
    ]
    assert collect_multiset(deduped_df.select("doc_id", "text")) == Counter(expected)
    assert_clashing_columns_preserved(deduped_df)
    assert remove_repeated_spans(docs([])).isEmpty()
