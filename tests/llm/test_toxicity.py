"""Tests for toxicity scoring on held-out texts. All texts, including the insults, are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from linkloom.llm.toxicity import THRESHOLD, ToxicityModel
from linkloom.llm.toxicity_features import Lexicon, extract_dense_features
from linkloom.sources.schemas import BIGINT, INT, columns
from tests.comparing import collect_sorted_rows
from tests.crawls import to_arrow_table
from tests.llm.texts import (
    DOCS_SCHEMA,
    assert_clashing_columns_preserved,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)

LABELS_SCHEMA = columns(doc_id=BIGINT, toxic=INT)


def text_of(doc_id: int) -> str:
    """Generate a document's text. Every fifth one has insults whose stem is in no built-in lexicon."""
    rng = random.Random(doc_id)
    words = generate_text(doc_id, 40 + doc_id % 90).split()
    for _ in range(4 * (doc_id % 5 == 0)):
        words.insert(
            rng.randrange(len(words)), "grux" + "".join(rng.choices("aeioknt", k=3))
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, text_of(doc_id)) for doc_id in range(100, 500)
    ] + make_edge_case_documents()
    # Many duplicates of one toxic text must not cause its benign words to be learned as toxic.
    rows += [(doc_id, text_of(100)) for doc_id in range(1_000, 1_200)]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(100, 500)]
    labels += [(doc_id, 1) for doc_id in range(1_000, 1_200)]
    labels += [(3, 0), (4, None), (None, 1), (1, 0), (1, 0), (6, 7), (9_999, 1)]
    return ToxicityModel.fit(
        with_clashing_columns(
            spark.createDataFrame(to_arrow_table(rows, DOCS_SCHEMA)), "toxic", "fold"
        ),
        spark.createDataFrame(to_arrow_table(labels, LABELS_SCHEMA)),
        num_trees=5,
    )


def test_classifies_held_out_texts(model, docs):
    scored_df = model.score(
        docs((doc_id, text_of(doc_id)) for doc_id in range(2_000, 2_200))
    )
    predictions = {
        doc_id: score >= THRESHOLD
        for doc_id, score in collect_sorted_rows(scored_df.select("doc_id", "score"))
    }
    assert predictions == {doc_id: doc_id % 5 == 0 for doc_id in range(2_000, 2_200)}


def test_edge_case_scores_depend_only_on_text(model, docs):
    scored_df = model.score(
        with_clashing_columns(docs(make_edge_case_documents()), "score")
    )
    scores = collect_sorted_rows(scored_df.select("text", "score"))
    assert len(scores) == len(make_edge_case_documents()) and all(
        0 <= s < THRESHOLD for _, s in scores
    )
    assert len({(text or "", s) for text, s in scores}) == len(
        {text or "" for text, _ in scores}
    )
    assert_clashing_columns_preserved(scored_df)
    assert model.score(docs([])).isEmpty()


def test_drop_toxic_leaves_non_toxic_rows_unchanged(model, docs):
    obfuscated = generate_text(7, 60) + " You 1d10t, stuuupid m.o.r.o.n, l0ser!"
    input_df = with_clashing_columns(
        docs([(1, text_of(5)), (2, text_of(6)), (3, obfuscated)]), "score"
    )
    filtered_df = model.drop_toxic(input_df)
    assert filtered_df.columns == input_df.columns and collect_sorted_rows(
        filtered_df.select("doc_id")
    ) == [(2,)]
    assert_clashing_columns_preserved(filtered_df, "score")


def test_calibration_is_non_decreasing(model):
    assert list(model.calibration.predictions) == sorted(model.calibration.predictions)


@pytest.mark.parametrize(
    ("labels", "rate"), [([], 0.0), ([(1, 1), (2, 1)], 1.0), ([(1, 0)], 0.0)]
)
def test_falls_back_to_base_rate_when_a_class_is_missing(docs, frame, labels, rate):
    input_df = docs([(1, "one"), (2, "two")])
    scored_df = ToxicityModel.fit(input_df, frame(labels, LABELS_SCHEMA)).score(
        input_df
    )
    assert collect_sorted_rows(scored_df.select("score")) == [(rate,), (rate,)]


def test_dense_features_match_hand_computed_values():
    lexicon = Lexicon(pa.array(["grux", "meh "]), np.array([[2, 1], [0, 0]], np.int8))
    texts = pa.array(["YOU are an 1d10t!", "meh gruxo mehr", "gruxo", ""])
    features = extract_dense_features(texts, lexicon, np.array([0, 0, 1, 0]))
    expected = {
        "mild_variety": [1, 2, 0, 0],
        "strong_density": [1 / 4, 1 / 3, 0, 0],
        "severe_density": [1 / 4, 0, 0, 0],
        "second_person_proximity": [1 / 3, 0, 0, 0],
        "aimed_insult_density": [1 / 4, 0, 0, 0],
        "capital_rate": [3 / 17, 0, 0, 0],
        "shouting_rate": [1 / 4, 0, 0, 0],
        "punctuation_rate": [1 / 17, 0, 0, 0],
        "obfuscated_insult_density": [1 / 4, 0, 0, 0],
    }
    for name, values in expected.items():
        assert features[name].tolist() == approx(values), name
