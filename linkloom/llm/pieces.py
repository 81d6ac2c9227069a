"""Pre-tokenization: normalise words and split them into pieces that BPE merges cannot cross."""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import partial

import regex
from tokenizers import Tokenizer

from linkloom.errors import SettingsError

# Bytes that a byte-level vocabulary maps to their own code point. The rest map to U+0100 onwards.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CHAR_TO_BYTE = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
    chr(0x100 + i): byte
    for i, byte in enumerate(sorted(set(range(0x100)) - set(PRINTABLE_BYTES)))
}
# The two common split patterns. Neither matches across the space before a word.
KEEP_WHITESPACE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
DROP_WHITESPACE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Supported steps, in `tokenizer.json` format.
BYTE_LEVEL_STEP = {"type": "ByteLevel", "add_prefix_space": False}
SPLIT_STEP = {
    "type": "Split",
    "pattern": {"Regex": DROP_WHITESPACE_PATTERN},
    "behavior": "Removed",
}
PRE_TOKENIZERS = [
    ([BYTE_LEVEL_STEP | {"use_regex": True}], KEEP_WHITESPACE_PATTERN),
    (
        [SPLIT_STEP | {"invert": True}, BYTE_LEVEL_STEP | {"use_regex": False}],
        DROP_WHITESPACE_PATTERN,
    ),
]
COLLAPSE_WHITESPACE_STEP = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
NORMALIZERS = [
    ({"type": "NFC"}, partial(unicodedata.normalize, "NFC")),
    (COLLAPSE_WHITESPACE_STEP, partial(regex.compile(r"\s\s+|[^\S ]").sub, " ")),
    ({"type": "Lowercase"}, str.lower),
]
# Latin, Cyrillic, common punctuation and Han, which behave the same in all Unicode versions.
STABLE_UNICODE_RANGES = r"\x00-\u0233\u0400-\u045f\u2010-\u2027\u4e00-\u9fa5"
SEPARATOR = "\uffff"
# Prefix that marks a piece as an added token. This byte never occurs in valid UTF-8.
ADDED_TOKEN_MARKER = b"\xff"


class PreTokenizer:
    """Runs a tokenizer's normalizer and pre-tokenizer steps, rejecting unsupported ones.

    Letter classification and lowercasing depend on the Unicode version, so words with characters
    outside `STABLE_UNICODE_RANGES` fall back to the `tokenizers` package.
    """

    def __init__(self, spec: dict) -> None:
        self._normalizers = [
            _lookup_supported_step(NORMALIZERS, step)
            for step in _steps(spec["normalizer"])
        ]
        self._pattern = regex.compile(
            _lookup_supported_step(PRE_TOKENIZERS, _steps(spec["pre_tokenizer"]))
        )
        for token in spec["added_tokens"]:
            options = map(token.get, ("single_word", "lstrip", "rstrip", "normalized"))
            if " " in token["content"] or any(options):
                raise SettingsError(f"the added token {token} is not supported")
        added_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        added_token_pattern = "|".join(map(regex.escape, added_tokens)) or "(?!)"
        self._added = regex.compile(f"({added_token_pattern})")
        self._unusual = regex.compile(
            f"[^{STABLE_UNICODE_RANGES}]|{added_token_pattern}"
        )
        empty_model = {
            "model": spec["model"] | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._library = Tokenizer.from_str(json.dumps(spec | empty_model))

    def split(self, words: list[str]) -> list[list[str | bytes]]:
        """Split each word into pieces, returned as strings or bytes."""
        fallback_words = {
            i: word for i, word in enumerate(words) if self._unusual.search(word)
        }
        joined = SEPARATOR.join(
            "" if i in fallback_words else word for i, word in enumerate(words)
        )
        for normalize in self._normalizers:
            joined = normalize(joined)
        pieces = list(map(self._pattern.findall, joined.split(SEPARATOR)))
        for i, word in fallback_words.items():
            pieces[i] = list(self._split_unusual(word))
        return pieces

    def _split_unusual(self, word: str) -> Iterator[bytes]:
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        for i, part in enumerate(self._added.split(word)):
            if i % 2:
                yield ADDED_TOKEN_MARKER + part.encode()
            else:
                part = normalizer.normalize_str(part) if self._normalizers else part
                yield from (
                    token_bytes(piece)
                    for piece, _ in pre_tokenizer.pre_tokenize_str(part)
                )


def token_bytes(token: str) -> bytes:
    """Convert a byte-level token to its raw bytes. Any other token is encoded as UTF-8."""
    is_byte_level = all(char in CHAR_TO_BYTE for char in token)
    return bytes(map(CHAR_TO_BYTE.get, token)) if is_byte_level else token.encode()


def _steps(stage: dict | None) -> list[dict]:
    steps = (
        stage.get("normalizers", stage.get("pretokenizers", [stage])) if stage else []
    )
    return [
        {name: step[name] for name in step if name != "trim_offsets"} for step in steps
    ]


def _lookup_supported_step(supported_steps: list[tuple], step_spec: object):
    for supported_spec, implementation in supported_steps:
        if step_spec == supported_spec:
            return implementation
    raise SettingsError(f"the tokenizer step {step_spec} is not supported")
