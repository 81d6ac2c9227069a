"""Preprocess raw documents into training tokens: filter, deduplicate, resample and tokenize.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS OUTPUT

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All stages
except the last preserve the input columns, including extra columns with any name. Every stage
processes texts without truncation and returns an empty result for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from linkloom.llm.corpus import Corpus
from linkloom.llm.exact_dedup import drop_exact_duplicates
from linkloom.llm.mixing import MixtureConfig, resample
from linkloom.llm.queries import tokenize_documents, fit_toxicity_model
from linkloom.llm.simhash import drop_near_duplicates
from linkloom.plans.lineage import materialize_to_parquet
from linkloom.session import get_or_create_session

# Mixing runs right after deduplication, so rebalance sources without oversampling any document.
MIXTURE = MixtureConfig(max_epochs=1.0, size=0.8)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels.

    Classification uses only the text, so duplicate rows get the same result. Null text is treated
    as empty. A score equal to the threshold is toxic. With no labels, all documents are kept.
    """
    return fit_toxicity_model(Corpus(spark, sf_dir), docs).drop_toxic(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose texts match apart from whitespace, keeping the smallest id.

    Null text is treated as empty and null ids sort last. Identical rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates by SimHash fingerprint, keeping the smallest id in each cluster.

    Null and blank texts form one cluster, and null ids sort last. If several rows in a cluster
    share the smallest id, only one is kept.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the largest sources to retain 80% of the total tokens.

    A null source is treated as a separate source, and null or empty text counts as one token.
    Duplicate rows and rows with a null id are treated as regular documents.
    """
    return resample(docs, MIXTURE)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into packed token ids, with digests of the ids and the decoded text.

    Null or empty text yields no tokens. Each input row produces one output row, duplicates
    included. Only `doc_id` and `source` are passed through from the input, even when null.
    """
    return tokenize_documents(docs).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "source", "packed_ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", balance_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents. An empty corpus yields an empty result.

    Each stage's output is materialized as Parquet in the checkpoint directory for the next stage.
    """
    docs = Corpus(spark, sf_dir).read("documents")
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new Parquet folder for the tokens")
    args = parser.parse_args()
    run(get_or_create_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
