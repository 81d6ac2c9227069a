"""Test BPE against the `tokenizers` package and a naive merge implementation."""

from __future__ import annotations

import json
import random
import struct
from collections import Counter
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import ArrayType
from tokenizers import Tokenizer

from linkloom import SettingsError
from linkloom.llm import bpe
from linkloom.llm.merge_tree import BLANK_ID, Merges
from linkloom.llm.pieces import STABLE_UNICODE_RANGES
from linkloom.llm.vocabulary import Vocabulary
from linkloom.sources.schemas import INT, columns
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.texts import (
    assert_clashing_columns_preserved,
    collect_multiset,
    make_edge_case_documents,
    get_tokenizer_path,
    with_clashing_columns,
)

WORD_ENDS = "word_bpe_49k.json"
LOSSLESS = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|startoftext|>",
    "é",
    "e\u0301",
    "İ",
]
EDGE_CASE_FRAGMENTS += [
    "ΑΣ",
    "\u00a0",
    "\u2003",
    "\x1c",
    "\x85",
    "\uffff",
    "12",
    "the",
    "...",
    "😀",
    "中",
]


@cache
def both(name: str) -> tuple[Vocabulary, Tokenizer]:
    tokenizer_json = get_tokenizer_path(name).read_text(encoding="utf-8")
    return Vocabulary(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_matches_reference_tokenizer(name: str, texts: list[str]) -> None:
    vocab, reference = both(name)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    encoded = vocab.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == expected
    assert vocab.decode(encoded).to_pylist() == [
        reference.decode(ids, False) for ids in expected
    ]


def test_merge_tree_applies_leftmost_lowest_rank_merge_first():
    pairs = [
        ("a", "a"),
        ("b", "a"),
        ("aa", "b"),
        ("aa", "aa"),
        ("a", "ba"),
        ("ba", "ba"),
    ]
    tokens = ["a", "b", *map("".join, pairs)]
    merges = Merges(pairs, {token: n for n, token in enumerate(tokens)})
    rng = random.Random(0)
    words = [rng.choices("aab", k=length) for length in [*range(1, 70)] * 9 + [300]]
    symbols = np.array([tokens.index(letter) for word in words for letter in word])
    merged = merges.apply(symbols, np.array([len(word) for word in words]))
    for word in words:
        while matches := [
            (pairs.index(p), n) for n, p in enumerate(pairwise(word)) if p in pairs
        ]:
            _, pos = min(matches)
            word[pos : pos + 2] = [word[pos] + word[pos + 1]]
    assert [tokens[n] for n in merged if n != BLANK_ID] == [
        token for word in words for token in word
    ]


@pytest.mark.parametrize("name", [WORD_ENDS, LOSSLESS])
@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_matches_reference_on_arbitrary_text(name, texts):
    assert_matches_reference_tokenizer(name, texts)


@pytest.mark.parametrize("name", [WORD_ENDS, LOSSLESS])
def test_matches_reference_on_stable_unicode_and_long_word(name):
    stable_chars = regex.findall(
        f"[{STABLE_UNICODE_RANGES}]", "".join(map(chr, range(0xD800)))
    )
    assert_matches_reference_tokenizer(
        name, [f"a{char}1{char}. {char} " for char in stable_chars] + ["lalo" * 50_000]
    )


def test_round_trip_matches_reference_on_edge_cases(docs):
    rows, (_, reference) = make_edge_case_documents(), both(WORD_ENDS)
    result_df = bpe.round_trip(
        with_clashing_columns(docs(rows), "decoded"), get_tokenizer_path(WORD_ENDS)
    )
    expected = Counter(
        (
            doc_id,
            len(ids),
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, False),
        )
        for doc_id, text, _ in rows
        for ids in [reference.encode(text or "", add_special_tokens=False).ids]
    )
    assert (
        collect_multiset(
            result_df.select("doc_id", "n_tokens", "packed_ids", "decoded")
        )
        == expected
    )
    assert_clashing_columns_preserved(result_df)


def test_lossless_tokenizer_round_trip_preserves_text(docs):
    encoded_df = bpe.encode(
        docs(make_edge_case_documents()), get_tokenizer_path(LOSSLESS)
    )
    decoded_df = bpe.decode(encoded_df.repartition(2), get_tokenizer_path(LOSSLESS))
    assert all(
        (text or "") == decoded
        for text, decoded in collect_sorted_rows(decoded_df.select("text", "decoded"))
    )
    chained_df = bpe.decode(encoded_df, get_tokenizer_path(LOSSLESS)).select(
        "text", "decoded"
    )
    assert collect_multiset(chained_df) == collect_multiset(
        decoded_df.select("text", "decoded")
    )


def test_decode_skips_invalid_token_ids(frame):
    token_ids_df = frame(
        [(None,), ([],), ([64, None, -1, 10**6, 65],)],
        columns(token_ids=ArrayType(INT)),
    )
    decoded_df = bpe.decode(token_ids_df, get_tokenizer_path(LOSSLESS)).select(
        "decoded"
    )
    assert collect_sorted_rows(decoded_df) == [
        ("",),
        ("",),
        ("ab",),
    ] and "Exchange" not in get_physical_plan(decoded_df)


def test_handles_empty_input_and_rejects_unsupported_tokenizer(docs, tmp_path):
    assert bpe.round_trip(docs([]), get_tokenizer_path(WORD_ENDS)).isEmpty()
    spec = json.loads(get_tokenizer_path(WORD_ENDS).read_bytes()) | {
        "normalizer": {"type": "NFKC"}
    }
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(SettingsError, match="NFKC"):
        bpe.encode(docs([]), tmp_path / "other.json")
