"""Tests for the corpus queries and pipeline on sample data, against SQL or Python references."""

from __future__ import annotations

import re
import struct
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from linkloom.llm import queries, queries_sql
from linkloom.llm.corpus import SCHEMAS, Corpus
from linkloom.plans.lineage import materialize_to_parquet
from tests.brute_force import roc_auc
from tests.comparing import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    fetch_sql_rows,
)
from tests.crawls import write_table
from tests.llm import plain
from tests.llm.texts import (
    make_edge_case_documents,
    get_tokenizer_path,
    with_clashing_columns,
)


@pytest.fixture(autouse=True)
def tokenizer_file():
    return get_tokenizer_path(queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def folder(data_folder):
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="module")
def texts(folder):
    return dict(
        fetch_sql_rows("SELECT doc_id, text FROM documents ORDER BY doc_id", folder)
    )


def token_digests(texts):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(queries.TOKENIZER_FILE)))
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        decoded = tokenizer.decode(ids, False).encode()
        yield doc_id, len(ids), sha256(packed).hexdigest(), sha256(decoded).hexdigest()


@pytest.mark.parametrize(
    "name", ["nearest_vectors", "exact_duplicates", "without_boilerplate"]
)
def test_query_matches_reference_sql(spark, folder, name):
    expected = run_sql(getattr(queries_sql, name.upper()), folder)
    assert_same_rows(getattr(queries, name)(spark, folder).toArrow(), expected)


def test_simhash_components(spark, folder, texts):
    components = plain.simhash_components(list(texts.items()))
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in components
    ]
    assert collect_sorted_rows(queries.simhash_components(spark, folder)) == expected


def test_bpe_round_trip(spark, folder, texts):
    assert collect_sorted_rows(queries.bpe_round_trip(spark, folder)) == list(
        token_digests(texts)
    )


def test_toxicity_scores(spark, folder, texts):
    rows = collect_sorted_rows(queries.toxicity_scores(spark, folder))
    assert [row[:2] for row in rows] == [
        (doc_id, crc32(str(doc_id).encode()) % 3 == 1) for doc_id in texts
    ]
    assert all(0 <= score <= 1 and flag == (score >= 0.7) for _, _, score, flag in rows)
    labels = dict(fetch_sql_rows("SELECT doc_id, toxic FROM labels", folder))
    toxic, clean = (
        [s for doc_id, held_out, s, _ in rows if held_out and labels.get(doc_id) == y]
        for y in (1, 0)
    )
    assert roc_auc(toxic, clean) >= 0.9
    assert sum(score >= 0.7 for score in toxic) >= 0.75 * len(toxic)
    assert sum(score >= 0.7 for score in clean) <= 0.02 * len(clean)


def test_url_verdicts(spark, folder):
    expected = run_sql(queries_sql.URL_RULINGS, folder)
    classified_df = queries.url_verdicts(spark, folder)
    assert {verdict for verdict, in classified_df.select("verdict").collect()} == {
        "allow",
        "block",
    }
    rule_verdicts_df = classified_df.selectExpr(
        *classified_df.columns[:4], "nvl2(rule, verdict, NULL) AS verdict"
    )
    assert_same_rows(rule_verdicts_df.toArrow(), expected)


def test_without_repeated_passages(spark, folder, texts):
    actual = collect_sorted_rows(queries.without_repeated_passages(spark, folder))
    assert [row[1] for row in actual] == plain.without_repeated_spans(
        list(texts.values())
    )


def test_chat_perspectives(spark, folder):
    actual_df = queries.chat_perspectives(spark, folder).select(
        "conv_id", "assistant", "text"
    )
    assert_same_rows(actual_df.toArrow(), run_sql(queries_sql.CHAT_RENDERINGS, folder))


def test_temperature_mixture(spark, folder, texts):
    rows = queries.temperature_mixture(spark, folder).collect()
    sampled_tokens = Counter()
    for row in rows:
        assert row.text == texts[row.doc_id]
        sampled_tokens[row.source, row.weight] += row.n_tokens
    doc_lengths = [len(text.split()) for text in texts.values()]
    assert all(
        abs(n - w * sum(doc_lengths)) <= max(doc_lengths) / 2 + 1
        for (_, w), n in sampled_tokens.items()
    )


def test_each_pipeline_stage_processes_previous_stage_output(spark, folder, texts):
    docs_df = Corpus(spark, folder).read("documents")
    texts_by_stage = [texts]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize_to_parquet(stage(spark, docs_df, folder))
        assert docs_df.schema == SCHEMAS["documents"]
        texts_by_stage.append(
            dict(rows := collect_sorted_rows(docs_df.select("doc_id", "text")))
        )
        assert (
            len(rows) == len(texts_by_stage[-1])
            and texts_by_stage[-1].items() < texts_by_stage[-2].items()
        )
    _, clean, exact_deduped, near_deduped, mixed = texts_by_stage

    toxic_ids = {
        doc_id
        for doc_id, in fetch_sql_rows(
            "SELECT doc_id FROM labels WHERE toxic = 1", folder
        )
    }
    assert len(toxic_ids & set(clean)) <= 0.2 * len(toxic_ids) and len(
        clean
    ) >= 0.8 * len(texts)
    first_id_by_text = {
        re.sub(r"[\x20\x09-\x0D]+", " ", text): doc_id
        for doc_id, text in reversed(clean.items())
    }
    assert set(exact_deduped) == set(first_id_by_text.values())
    assert set(near_deduped) == {
        component
        for _, _, component in plain.simhash_components(list(exact_deduped.items()))
    }
    encoded = collect_sorted_rows(corpus_pipeline.STAGES[-1][1](spark, docs_df, folder))
    assert [row[:4] for row in encoded] == list(token_digests(mixed))


def test_pipeline_handles_edge_case_rows(spark, docs, tmp_path):
    write_table(
        tmp_path / "labels.parquet", [(1, None, 0), (None, 1, None)], SCHEMAS["labels"]
    )
    input_df = with_clashing_columns(
        docs(make_edge_case_documents()), "score", "kept", "n_tokens"
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = stage(spark, input_df, str(tmp_path))
        assert output_df.columns == input_df.columns and not output_df.isEmpty()
    assert (
        corpus_pipeline.encode(spark, input_df, str(tmp_path)).toArrow().num_rows
        == input_df.count()
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    for name in ("documents", "labels"):
        write_table(tmp_path / f"{name}.parquet", [], SCHEMAS[name])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
