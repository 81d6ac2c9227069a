"""Test exact deduplication across batches, restarts and hash collisions."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from linkloom.llm.exact_dedup import ExactDeduplicator, drop_exact_duplicates
from linkloom.plans import pruning
from linkloom.sources.tables import ParquetTable
from linkloom.sources.versioned import VersionedTable
from tests.comparing import collect_sorted_rows
from tests.crawls import write_table
from tests.llm.texts import (
    DOCS_SCHEMA,
    assert_clashing_columns_preserved,
    assert_no_python_udfs,
    collect_multiset,
    make_edge_case_documents,
    with_clashing_columns,
)

DECISION_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def normalize_whitespace(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def reference_exact_dedup(rows):
    groups, decisions = defaultdict(list), Counter()
    for doc_id, text, *_ in rows:
        groups[normalize_whitespace(text)].append(doc_id)
    for ids in groups.values():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        decisions.update(
            (doc_id, ids[0], len(ids), n == 0) for n, doc_id in enumerate(ids)
        )
    return decisions


@pytest.fixture
def land(tmp_path):
    return lambda name, rows: write_table(
        tmp_path / "my docs" / f"{name}.parquet", rows, DOCS_SCHEMA
    )


@pytest.fixture
def job(spark, tmp_path):
    documents = ParquetTable(spark, str(tmp_path / "my docs"))
    return lambda *args: ExactDeduplicator(documents, str(tmp_path / "job"), *args)


def test_matches_reference_on_edge_cases(land, job):
    text_variants = ["a b", "a\tb", "a \r\n\x0b\x0c b", " a b", "a\u00a0b", "A b", "ab"]
    rows = make_edge_case_documents() + list(enumerate(text_variants, 10))
    land("all", rows)
    result_df = job().catch_up()
    assert collect_multiset(
        result_df.select(DECISION_COLUMNS)
    ) == reference_exact_dedup(rows)
    digests = [
        (row[0], sha256(normalize_whitespace(row[1]).encode()).hexdigest())
        for row in rows
    ]
    assert collect_multiset(result_df.select("doc_id", "digest")) == Counter(digests)
    assert_no_python_udfs(result_df)


def test_handles_hash_collisions_across_batches_and_crash_recovery(
    spark, land, job, monkeypatch, as_if_huge
):
    def weak_digest(text):
        return F.length(text).cast("string")

    first = [(n, "aa") for n in range(100, 200)] + [(7, "bb"), (8, "c")]
    second = [(5, "aa"), (6, "bb"), (9, "dd")]
    third = [(1, "dd"), (300, "c"), (301, "e")]
    land("first", first)
    assert collect_multiset(
        job(weak_digest).catch_up().select(DECISION_COLUMNS)
    ) == reference_exact_dedup(first)

    original_commit = VersionedTable.commit

    def commit_then_crash(*args):
        monkeypatch.setattr(VersionedTable, "commit", original_commit)
        original_commit(*args)
        raise OSError("power cut")

    land("second", second)
    monkeypatch.setattr(VersionedTable, "commit", commit_then_crash)
    with pytest.raises(StreamingQueryException, match="power cut"):
        job(weak_digest).catch_up()
    land("third", third)
    assert collect_multiset(
        job(weak_digest).catch_up().select(DECISION_COLUMNS)
    ) == reference_exact_dedup(first + second + third)

    state_df = spark.read.format("statestore").load(f"{job().folder}/checkpoint")
    assert collect_sorted_rows(state_df.select("key.digest", "value.min.doc_id")) == [
        ("1", 8),
        ("2", 7),
    ]


def test_fails_when_representative_document_cannot_be_fetched(land, job):
    land("first", [(1, "same")])
    job().catch_up()
    land("first", [(1, "rewritten")])
    land("second", [(2, "same")])
    with pytest.raises(StreamingQueryException, match="texts compared"):
        job().catch_up()


def test_prunes_files_without_required_representative_documents(land, job, tmp_path):
    first = [(1, "same")]
    other = [(2, "other")]
    later = [(3, "same")]
    land("first", first)
    land("other", other)
    job().catch_up()
    # Corrupt this file so the job fails if it is read again.
    (tmp_path / "my docs" / "other.parquet").write_bytes(b"no longer a Parquet file")
    land("later", later)
    assert collect_multiset(
        job().catch_up().select(DECISION_COLUMNS)
    ) == reference_exact_dedup(first + other + later)


def test_verifies_all_matches_when_file_count_exceeds_pruning_limit(
    land, job, monkeypatch
):
    monkeypatch.setattr(pruning, "MOST_NAMED_IDS", 1)
    rows = [(n, f"text {n % 2}") for n in range(5)]
    for row in rows:
        land(f"file-{row[0]}", [row])
    assert collect_multiset(
        job().catch_up().select(DECISION_COLUMNS)
    ) == reference_exact_dedup(rows)


def test_drop_exact_duplicates_keeps_one_row_per_text(docs):
    deduped_df = drop_exact_duplicates(
        with_clashing_columns(docs(make_edge_case_documents()), "kept")
    )
    expected = [
        (row[0],)
        for row in reference_exact_dedup(make_edge_case_documents()).elements()
        if row[-1]
    ]
    assert collect_multiset(deduped_df.select("doc_id")) == Counter(expected)
    assert_clashing_columns_preserved(deduped_df, "kept")


def test_handles_empty_input(docs, job, tmp_path):
    assert drop_exact_duplicates(docs([])).isEmpty()
    (tmp_path / "my docs").mkdir()
    assert job().catch_up().isEmpty()
