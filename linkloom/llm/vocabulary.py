"""A byte-level BPE vocabulary with vectorized encoding and decoding of Arrow arrays."""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkloom.errors import SettingsError
from linkloom.llm.merge_tree import BLANK_ID, Merges
from linkloom.llm.pieces import (
    ADDED_TOKEN_MARKER,
    CHAR_TO_BYTE,
    PreTokenizer,
    token_bytes,
)
from linkloom.llm.workers import offsets_of, text_slabs

# Possible leading bytes of a UTF-8 whitespace character.
WHITESPACE_LEAD_BYTES = [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0xC2, 0xE1, 0xE2, 0xE3]
# Approximate number of bytes converted to Python strings at a time.
WORD_BYTES_PER_CHUNK = 32 * 1024


class Vocabulary:
    """A tokenizer built from the contents of a `tokenizer.json` file."""

    def __init__(self, description: str) -> None:
        spec = json.loads(description)
        model = spec["model"]
        decoder = (spec["decoder"] or {}).get("type")
        unsupported_options = map(
            model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        if (
            model["type"] != "BPE"
            or any(unsupported_options)
            or decoder not in (None, "ByteLevel")
        ):
            raise SettingsError("only plain byte-level BPE tokenizers are supported")
        self._splitter = PreTokenizer(spec)

        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merges = Merges(pairs, vocab)
        alphabet = sorted(CHAR_TO_BYTE, key=CHAR_TO_BYTE.get)
        self._inner_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self._final_ids = np.array(
            [vocab[char + suffix] for char in alphabet], np.int32
        )

        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._added_pieces = pa.array(
            [ADDED_TOKEN_MARKER + token.encode() for token in added_tokens], pa.binary()
        )
        self._added_ids = np.array(list(added_tokens.values()), np.int32)

        self._decodes_bytes = decoder is not None
        to_bytes = token_bytes if self._decodes_bytes else str.encode
        id_to_bytes = {
            token_id: to_bytes(token)
            for token, token_id in (vocab | added_tokens).items()
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids. Texts must not be null."""
        return _encode_distinct_parts(_words(texts), self._encode_words)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, skipping nulls and unknown ids."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        )
        offsets = offsets_of(id_lists.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = offsets_of(tokens.is_valid().to_numpy(zero_copy_only=False))[
                offsets
            ]
            tokens = tokens.drop_null()
        token_lists = pa.ListArray.from_arrays(offsets, tokens)
        if not self._decodes_bytes:
            return pc.binary_join(token_lists, b" ").cast(pa.string())
        joined = pc.binary_join(token_lists, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        list_type = pa.list_(pa.binary())
        pieces = [
            pa.array(self._splitter.split(words[chunk].to_pylist()), list_type)
            for chunk in text_slabs(words, WORD_BYTES_PER_CHUNK)
        ]
        pieces = pa.chunked_array(pieces, list_type).combine_chunks()
        return _encode_distinct_parts(pieces, self._encode_pieces)

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        data, offsets = _get_bytes_and_offsets(pieces)
        lengths = np.diff(offsets)
        last_indices = offsets[1:] - 1
        symbols = self._inner_ids[data]
        symbols[last_indices] = self._final_ids[data[last_indices]]
        added_idx = pc.index_in(pieces, self._added_pieces).fill_null(-1).to_numpy()
        symbols[np.repeat(added_idx >= 0, lengths)] = BLANK_ID
        symbols[offsets[:-1][added_idx >= 0]] = self._added_ids[
            added_idx[added_idx >= 0]
        ]

        merged = self._merges.apply(symbols, lengths)
        is_token = merged != BLANK_ID
        return pa.ListArray.from_arrays(offsets_of(is_token)[offsets], merged[is_token])


def _encode_distinct_parts(
    part_lists: pa.ListArray, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Encode each distinct part once, then concatenate the token ids for each list of parts."""
    parts = part_lists.values.dictionary_encode()
    ids = encode(parts.dictionary).take(parts.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(part_lists.offsets), ids.values)


def _words(texts: pa.Array) -> pa.ListArray:
    """Split each text before every space that is followed by a word."""
    data, text_offsets = _get_bytes_and_offsets(texts.cast(pa.string()))
    begins_word = np.ones(256, bool)
    begins_word[WHITESPACE_LEAD_BYTES] = False
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & begins_word[data[1:]]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(word_offsets, text_offsets).astype(np.int32), words
    )


def _get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated string bytes and zero-based offsets, including the end offset."""
    _, offset_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
