"""BPE encoding and decoding of whole texts, using `merge_tree` to apply the merges.

Each function runs in a single pass without a shuffle. `tokenizer_file` is a byte-level
`tokenizer.json` on the machine that submits the job; its contents (a few megabytes) are broadcast.
There is no truncation or padding. Special tokens are not added, but are recognised in the input.

Null text is treated as empty and produces no tokens. Each input row, including duplicates, produces
one output row, and empty input produces none. Other columns pass through unless their names
conflict with an output column.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.rows import wrap_in_struct, text_or_empty
from linkloom.llm.vocabulary import Vocabulary
from linkloom.llm.workers import offsets_of, ship_library, slabs, text_slabs

# Larger chunks have a higher proportion of repeated words.
TEXT_BYTES_PER_CHUNK = 8 * 1024**2
TOKENS_PER_CHUNK = 500_000


def encode(docs: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Encode `text` into a new ARRAY<INT> column, `token_ids`."""
    tokenizer_bc = _broadcast_tokenizer(docs, tokenizer_file)

    @F.arrow_udf("array<int>")
    def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode_batches(_load_vocabulary(tokenizer_bc.value), batches)

    return docs.withColumn("token_ids", bpe_encode(text_or_empty()))


def decode(encoded_df: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Decode `token_ids`, including special tokens, into a new `decoded` column.

    A null array decodes to an empty string, and null or unknown ids are skipped. If the tokenizer
    has no decoder, tokens are joined with spaces.
    """
    tokenizer_bc = _broadcast_tokenizer(encoded_df, tokenizer_file)

    @F.arrow_udf("string")
    def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for token_ids in batches:
            yield from map(
                _load_vocabulary(tokenizer_bc.value).decode, _chunk_token_ids(token_ids)
            )

    return encoded_df.withColumn("decoded", bpe_decode("token_ids"))


def round_trip(docs: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Encode and decode in one pass, adding `n_tokens`, `packed_ids` and `decoded`.

    `packed_ids` stores the ids as little-endian 32-bit integers, the format training loaders read.
    """
    tokenizer_bc = _broadcast_tokenizer(docs, tokenizer_file)
    added_columns = ["n_tokens", "packed_ids", "decoded"]

    @F.arrow_udf("n_tokens long, packed_ids binary, decoded string")
    def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _load_vocabulary(tokenizer_bc.value)
        for ids in _encode_batches(vocabulary, batches):
            counts = ids.value_lengths().cast(pa.int64())
            yield pa.StructArray.from_arrays(
                [counts, _pack_token_ids(ids), vocabulary.decode(ids)], added_columns
            )

    return wrap_in_struct(
        docs, added_columns, coded=bpe_round_trip(text_or_empty())
    ).select("row.*", "coded.*")


def _broadcast_tokenizer(df: DataFrame, tokenizer_file: str | Path) -> Broadcast:
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    # Fail fast on an unsupported tokenizer, before any task runs.
    _load_vocabulary(tokenizer_json)
    ship_library(df.sparkSession)
    return df.sparkSession.sparkContext.broadcast(tokenizer_json)


@lru_cache(maxsize=1)
def _load_vocabulary(description: str) -> Vocabulary:
    """Build the vocabulary from tokenizer JSON, cached per worker process across tasks."""
    return Vocabulary(description)


def _encode_batches(
    vocabulary: Vocabulary, batches: Iterator[pa.Array]
) -> Iterator[pa.ListArray]:
    for texts in batches:
        for chunk in text_slabs(texts, TEXT_BYTES_PER_CHUNK):
            yield from _chunk_token_ids(vocabulary.encode(texts[chunk]))


def _chunk_token_ids(token_ids: pa.ListArray) -> Iterator[pa.ListArray]:
    return (
        token_ids[chunk] for chunk in slabs(token_ids.value_lengths(), TOKENS_PER_CHUNK)
    )


def _pack_token_ids(token_ids: pa.ListArray) -> pa.Array:
    flat_ids = token_ids.flatten().to_numpy().astype("<u4")
    offsets = offsets_of(token_ids.value_lengths().to_numpy() * flat_ids.itemsize)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(flat_ids)]
    return pa.Array.from_buffers(pa.binary(), len(token_ids), buffers)
