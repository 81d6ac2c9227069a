"""Learn a lexicon of toxic words and stems from labelled texts in any language.

A lexicon fits its training texts far better than unseen ones. To avoid target leakage, each fold
gets an out-of-fold edition of the lexicon, in addition to the edition learned from all texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.llm.toxicity_features import (
    SEVERITY_GRADES,
    STEM_LENGTHS,
    WORD_END,
    Lexicon,
    WordBatch,
)
from linkloom.llm.workers import text_slabs
from linkloom.plans.lineage import attach_observation, materialize_to_parquet

NUM_FOLDS = 4
FULL_EDITION = NUM_FOLDS
# Per severity grade: the minimum lift (a term's rate in toxic texts relative to clean texts) and
# the minimum log-likelihood ratio.
THRESHOLDS = {"mild": (8, 8), "strong": (16, 14), "severe": (32, 28)}
MIN_TOXIC_COUNT = 3
# Longer words are represented only by their stems, which bounds the lexicon's size in bytes.
MAX_TERM_LENGTH = 64


def learn_lexicon(examples: DataFrame, max_terms: int) -> Lexicon:
    """Learn the `max_terms` most predictive terms from `text`, `toxic` (0 or 1) and `fold`."""
    partial_counts = examples.select("text", "fold", "toxic").mapInArrow(
        _count_document_frequencies, "word string, fold int, toxic int, uses long"
    )
    doc_freqs, totals = attach_observation(
        partial_counts,
        toxic=_sum_counts_where(F.col("toxic") == 1),
        all=_sum_counts_where(F.lit(True)),
    )
    doc_freqs = materialize_to_parquet(doc_freqs)
    base_rate = (totals.get["toxic"] + 1) / (totals.get["all"] + 2)

    terminated_word = F.concat("word", F.lit(WORD_END))
    terms = F.array_distinct(
        F.array(
            terminated_word, *[F.left(terminated_word, F.lit(n)) for n in STEM_LENGTHS]
        )
    )
    edition_counts = [
        [
            _sum_counts_where(
                (F.col("toxic") == label) & (F.col("fold") != held_out_fold)
            )
            for label in (1, 0)
        ]
        for held_out_fold in range(FULL_EDITION + 1)
    ]
    entries = (
        doc_freqs.select("fold", "toxic", "uses", F.explode(terms).alias("term"))
        .where(F.length("term") <= MAX_TERM_LENGTH)
        .groupBy("term")
        .agg(
            F.array(
                *[_severity_grade(*counts, base_rate) for counts in edition_counts]
            ).alias("grades"),
            _log_likelihood_ratio(*edition_counts[FULL_EDITION], base_rate).alias(
                "evidence"
            ),
        )
        .where(F.array_max("grades") > 0)
        .orderBy(F.desc("evidence"), "term")
        .limit(max_terms)
        .toArrow()
    )
    grades = np.array(entries["grades"].to_pylist(), np.int8).reshape(
        -1, len(edition_counts)
    )
    return Lexicon(entries["term"].combine_chunks().cast(pa.string()), grades.T)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies by word, fold and label."""
    for batch in batches:
        for chunk in text_slabs(batch["text"]):
            texts, folds, labels = batch[chunk].columns
            words = WordBatch(texts)
            encoded = words.plain.dictionary_encode()
            word_ids = encoded.indices.take(words.spelling_of)
            pairs = pa.table({"text": words.text_of, "word": word_ids})
            text_idx, word_idx = (
                pairs.group_by(["text", "word"], use_threads=False)
                .aggregate([])
                .columns
            )
            occurrences = pa.table(
                {
                    "word": word_idx,
                    "fold": folds.take(text_idx),
                    "toxic": labels.take(text_idx),
                }
            )
            grouped = occurrences.group_by(occurrences.column_names, use_threads=False)
            word_idx, *other_columns = grouped.aggregate([([], "count_all")]).columns
            arrays = [encoded.dictionary.take(word_idx), *other_columns]
            yield from pa.table(
                arrays, [*occurrences.column_names, "uses"]
            ).to_batches()


def _sum_counts_where(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("uses"))), F.lit(0))


def _log_likelihood_ratio(
    toxic_count: Column, clean_count: Column, base_rate: float
) -> Column:
    """Return the log-likelihood ratio of a term's toxic rate against the base rate of all words."""
    terms = [
        F.when(
            count > 0, count * F.log(count / ((toxic_count + clean_count) * rate))
        ).otherwise(0.0)
        for count, rate in ((toxic_count, base_rate), (clean_count, 1 - base_rate))
    ]
    return terms[0] + terms[1]


def _severity_grade(
    toxic_count: Column, clean_count: Column, base_rate: float
) -> Column:
    lift = toxic_count / (clean_count + 1) * ((1 - base_rate) / base_rate)
    llr = _log_likelihood_ratio(toxic_count, clean_count, base_rate)
    grade = F.when(toxic_count < MIN_TOXIC_COUNT, 0)
    for name, (min_lift, min_llr) in reversed(THRESHOLDS.items()):
        grade = grade.when((lift >= min_lift) & (llr >= min_llr), SEVERITY_GRADES[name])
    return grade.otherwise(0)
