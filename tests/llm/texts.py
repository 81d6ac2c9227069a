"""Shared test documents and assertion helpers. All texts are synthetic."""

from __future__ import annotations

import os
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.sources.schemas import BIGINT, STRING, columns
from tests.comparing import get_physical_plan, to_tuples

DOCS_SCHEMA = columns(doc_id=BIGINT, text=STRING, source=STRING)
SYLLABLES = "ka lo mi ne pu ra so té vu zä bri don fel gar".split()
# Column names that collide with operators' internal columns or need quoting.
CLASHING_COLUMNS = """
    row key text_hash cuts cut lines removed number site line fingerprint component_id is_listed
    _word _bits _slice _metadata file row_index digest variant features estimate probability
    prediction rawPrediction calibrated coded draw block block_id blocks budget shape label is_bad
    ruling id energy place dialogue part turns speaker a.b odd`name
""".split()


def get_tokenizer_path(filename: str) -> Path:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR does not name the folder of the tokenizer files")
    return Path(os.environ["TOKENIZER_DIR"], filename)


def generate_text(seed: int, num_words: int, sentence: int = 9) -> str:
    """Generate synthetic text with up to `sentence` words per sentence, deterministic per seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    sentences = [
        " ".join(words[n : n + sentence]) for n in range(0, num_words, sentence)
    ]
    return " ".join(f"{text.capitalize()}." for text in sentences)


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in every column, blank and very long texts, and duplicate rows and ids."""
    return [
        (1, generate_text(1, 60), "a"),
        (1, generate_text(1, 60), "a"),
        (2, generate_text(1, 60), "b"),
        (3, None, "a"),
        (4, "", None),
        (5, " \t\n\r ", "b"),
        (6, "One", "c"),
        (6, generate_text(2, 40), "c"),
        (None, generate_text(3, 40), "a"),
        (None, None, None),
        (-(2**63), "Ünï çödé 😀 中文。\x00\u00a0x", ""),
        (2**63 - 1, generate_text(4, 70_000), "d"),
    ]


def with_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *[F.lit("mine").alias(name) for name in (*CLASHING_COLUMNS, *extra_columns)],
    )


def assert_clashing_columns_preserved(df: DataFrame, *extra_columns: str) -> None:
    table = df.toArrow()
    assert len(set(table.column_names)) == table.num_columns
    assert all(
        set(table[name].to_pylist()) == {"mine"}
        for name in (*CLASHING_COLUMNS, *extra_columns)
    )


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not any(
        keyword in get_physical_plan(df) for keyword in ("Python", "Arrow", "Pandas")
    )


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(to_tuples(df.toArrow()))
