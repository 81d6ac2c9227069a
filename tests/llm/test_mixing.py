"""Tests that temperature mixing respects the target entropy, epoch limit and token budgets."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pytest import approx

from linkloom import SettingsError
from linkloom.llm.mixing import MixtureConfig, mix_sources, resample
from linkloom.plans.tuning import session_settings
from tests.conftest import LARGE_SCALE_CONF
from tests.llm.texts import (
    assert_clashing_columns_preserved,
    assert_no_python_udfs,
    collect_multiset,
    make_edge_case_documents,
    with_clashing_columns,
)

SOURCES = ["big"] * 900 + ["mid"] * 200 + [None] * 60
ROWS = [(n, "word " * (5 + n % 11), source) for n, source in enumerate(SOURCES)]
TOKENS_BY_SOURCE = {
    name: sum(5 + n % 11 for n, _, source in ROWS if source == name) for name in SOURCES
}


def group_by_source(mixed_df):
    rows_by_source = defaultdict(list)
    for row in mixed_df.orderBy("token_offset").collect():
        rows_by_source[row.source].append(row)
    return rows_by_source


def test_meets_target_entropy_and_token_budgets(docs):
    mixed_df = mix_sources(
        docs(ROWS), MixtureConfig(entropy=0.9, max_epochs=9, size=1.5), block_tokens=60
    )
    rows_by_source = group_by_source(mixed_df)
    exponent = rows_by_source["big"][0].exponent
    total_budget = 1.5 * sum(TOKENS_BY_SOURCE.values())
    weights = {name: rows[0].weight for name, rows in rows_by_source.items()}
    assert -sum(w * math.log(w, 3) for w in weights.values()) == approx(0.9, abs=1e-5)
    raw_weights = {name: tokens**exponent for name, tokens in TOKENS_BY_SOURCE.items()}
    for name, rows in rows_by_source.items():
        assert weights[name] == approx(raw_weights[name] / sum(raw_weights.values()))
        *offsets, sampled_tokens = accumulate([row.n_tokens for row in rows], initial=0)
        assert [row.token_offset for row in rows] == offsets
        assert sampled_tokens == approx(weights[name] * total_budget, abs=8)
        sample_counts = Counter(row.doc_id for row in rows).values()
        assert max(sample_counts) - min(sample_counts) <= 1 and all(
            0 <= row.position < 1 for row in rows
        )
    first_epoch, second_epoch = (
        [row.doc_id for row in rows_by_source[None] if row.epoch == n] for n in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)
    assert_no_python_udfs(mixed_df)


def test_max_epochs_takes_precedence_over_entropy(spark, docs):
    config = MixtureConfig(entropy=1.0, max_epochs=2)
    mixed_df = mix_sources(docs(ROWS), config, block_tokens=200)
    assert Counter(
        Counter(row.doc_id for row in group_by_source(mixed_df)[None]).values()
    ) == {2: 60}
    with session_settings(spark, LARGE_SCALE_CONF):
        assert collect_multiset(
            mix_sources(docs(ROWS[::-1]), config, block_tokens=200)
        ) == collect_multiset(mixed_df)


def test_natural_proportions_sample_each_edge_case_row_once(docs):
    input_df = with_clashing_columns(
        docs(make_edge_case_documents()), "weight", "epoch"
    )
    resampled_df = resample(input_df, MixtureConfig(entropy=0.0))
    assert collect_multiset(resampled_df.select("doc_id", "text", "source")) == Counter(
        make_edge_case_documents()
    )
    assert_clashing_columns_preserved(resampled_df, "weight", "epoch")


def test_single_source_with_custom_token_counts(docs):
    mixed_df = mix_sources(docs(ROWS[:100]), MixtureConfig(size=0.25), tokens=F.lit(2))
    assert collect_multiset(mixed_df.select("weight", "n_tokens")) == {(1.0, 2): 25}


def test_handles_empty_input_and_rejects_size_above_max_epochs(docs):
    assert mix_sources(docs([])).isEmpty()
    with pytest.raises(SettingsError):
        MixtureConfig(max_epochs=1, size=2)
