"""Queries that run the operators on the full tables of a corpus folder with production settings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.errors import SettingsError
from linkloom.llm import bpe
from linkloom.llm.chat import rotate_perspectives
from linkloom.llm.corpus import Corpus
from linkloom.llm.exact_dedup import ExactDeduplicator
from linkloom.llm.line_dedup import remove_boilerplate
from linkloom.llm.mixing import mix_sources
from linkloom.llm.simhash import find_near_duplicates
from linkloom.llm.span_dedup import remove_repeated_spans
from linkloom.llm.top_k import quantize_vector, top_k
from linkloom.llm.toxicity import THRESHOLD, ToxicityModel
from linkloom.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from linkloom.plans.lineage import new_work_folder
from linkloom.plans.skew import lookup

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"
TOKENIZER_FILE = "word_bpe_49k.json"
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
# A page's URL path ends with the id of its document.
DOCUMENT_IN_URL = r"^[^?#]*/([0-9]+)(?:/|\.html)?(?:[?#]|\z)"


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents whose SimHash fingerprints differ in at most four bits."""
    groups = find_near_duplicates(Corpus(spark, folder).read("documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of both outputs."""
    tokenized = tokenize_documents(Corpus(spark, folder).read("documents"))
    return tokenized.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, with a third of the labels held out from training."""
    corpus = Corpus(spark, folder)
    docs = corpus.read("documents")
    scored = fit_toxicity_model(corpus, docs).score(docs)
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbors by inner product for every 50th embedding, excluding itself."""
    embeddings = Corpus(spark, folder).read("embeddings")
    vectors = embeddings.select(
        "vec_id", quantize_vector("embedding", 256).alias("vector")
    )
    return top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors, 5)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every page's URL as allowed or blocked, using rules or the labels of similar URLs.

    A page is a bad example if its document is labeled as toxic or low quality.
    """
    corpus = Corpus(spark, folder)
    doc_id = (
        F.regexp_extract("url", DOCUMENT_IN_URL, 1).try_cast("long").alias("doc_id")
    )
    is_bad = F.bool_or((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("is_bad")
    labels = corpus.read("labels").groupBy("doc_id").agg(is_bad)
    pages = lookup(
        corpus.read("pages").select("page_id", "url", doc_id), labels, "doc_id", "left"
    )
    return classify_urls(pages, URL_RULES, is_bad=F.col("is_bad")).drop(
        "doc_id", "url", "is_bad"
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map every document to the one retained from its group of exact duplicates."""
    documents = Corpus(spark, folder).table("documents")
    groups = ExactDeduplicator(documents, new_work_folder(spark, "copies")).catch_up()
    return groups.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "digest AS text_sha256"
    )


def without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that appear in five or more sources from every document."""
    cleaned = remove_boilerplate(Corpus(spark, folder).read("documents"))
    return cleaned.select("doc_id", "text", "n_lines", "removed_lines")


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate sentence spans across all documents, keeping the first occurrence."""
    cleaned = remove_repeated_spans(Corpus(spark, folder).read("documents"))
    return cleaned.select("doc_id", "text", "removed_sentences", "removed_chars")


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Render every conversation as a training sample from each speaker's perspective."""
    return rotate_perspectives(Corpus(spark, folder).read("conversations"))


def temperature_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Sample a mixture the size of the corpus, with nearly equal source weights."""
    return mix_sources(Corpus(spark, folder).read("documents"))


def fit_toxicity_model(corpus: Corpus, docs: DataFrame) -> ToxicityModel:
    """Fit a toxicity model on the corpus labels, excluding the held-out set."""
    return ToxicityModel.fit(docs, corpus.read("labels").where(~_is_held_out()))


def tokenize_documents(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Add the `bpe.round_trip` columns and the digests `ids_sha256` and `decoded_sha256`."""
    tokenizer_folder = tokenizer_folder or os.environ.get(TOKENIZER_FOLDER_VARIABLE)
    if not tokenizer_folder:
        raise SettingsError(
            f"set {TOKENIZER_FOLDER_VARIABLE} to the folder of {TOKENIZER_FILE}"
        )
    digests = {
        "ids_sha256": F.sha2("packed_ids", 256),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return bpe.round_trip(docs, Path(tokenizer_folder, TOKENIZER_FILE)).withColumns(
        digests
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
