"""Vectorized extraction of dense toxicity features from batches of full texts."""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Common English insults and profanity, flagged regardless of the training labels.
SEED_INSULTS = """
    asshole bastard bitch clown cretin disgusting dumb dumbass fuck fucking idiot idiots imbecile
    jerk loser losers moron morons pathetic scum shit stupid trash worthless
""".split()
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = """
    you your yours yourself you're u ur
    du dich dir dein deine euch
    tu te toi ton ta tes vous votre
    tú tus usted ustedes vosotros
""".split()
# Maps leetspeak digits and symbols to letters, and removes separators inserted between letters.
LOOKALIKE_TRANSLATION = str.maketrans("013457@$!", "oieastasi", ".*-_")
OUTER_PUNCTUATION = string.punctuation + "¡¿«»“”„‘’…"
OBFUSCATION_PATTERN = r"\pL[013457@$!.*_-]+\pL|^[013457]\pL|\pL[013457]$|" + "|".join(
    letter * 3 for letter in string.ascii_lowercase
)
REPEATED_LETTER_PATTERN = re.compile(r"([a-z])\1\1+")

# A term is a word followed by this end-of-word marker, or a prefix of that string.
WORD_END = " "
STEM_LENGTHS = range(3, 9)
SEVERITY_GRADES = {"mild": 1, "strong": 2, "severe": 3}
# An insult within this many words of a second-person pronoun counts as targeting the reader.
NEARBY_WORDS = 4


@dataclass(frozen=True)
class Lexicon:
    """Terms and their severity grades.

    `grades` has one column per term and one row per edition (out-of-fold or full-data lexicon).
    """

    terms: pa.Array
    grades: np.ndarray

    def grade(self, words: pa.Array) -> np.ndarray:
        """Return the highest grade among each word's terms per edition, or 0 if none match."""
        terminated_words = pc.binary_join_element_wise(words, WORD_END, "")
        max_grades = np.zeros((len(self.grades), len(words)), np.int8)
        for terms in (
            terminated_words,
            *(pc.utf8_slice_codeunits(terminated_words, 0, n) for n in STEM_LENGTHS),
        ):
            term_indices = pc.index_in(terms, self.terms).fill_null(-1).to_numpy()
            matched = np.flatnonzero(term_indices >= 0)
            max_grades[:, matched] = np.maximum(
                max_grades[:, matched], self.grades[:, term_indices[matched]]
            )
        return max_grades


class WordBatch:
    """Flattened words of a text batch, dictionary-encoded to process each distinct word once."""

    def __init__(self, texts: pa.Array) -> None:
        word_lists = pc.utf8_split_whitespace(texts.cast(pa.string()))
        encoded = word_lists.flatten().dictionary_encode()
        self.text_of = pc.list_parent_indices(word_lists).to_numpy()
        self.spelling_of = encoded.indices.to_numpy()
        self.spellings = encoded.dictionary
        normalized = pc.utf8_trim(pc.utf8_lower(self.spellings), OUTER_PUNCTUATION)
        self.is_disguised = pc.match_substring_regex(normalized, OBFUSCATION_PATTERN)
        deobfuscated = [
            REPEATED_LETTER_PATTERN.sub(r"\1", word.translate(LOOKALIKE_TRANSLATION))
            for word in normalized.filter(self.is_disguised).to_pylist()
        ]
        self.plain = pc.replace_with_mask(
            normalized, self.is_disguised, pa.array(deobfuscated, pa.string())
        )

    def where(self, spelling_mask: pa.Array) -> np.ndarray:
        """Return the positions of the words selected by a boolean mask over `spellings`."""
        return np.flatnonzero(
            spelling_mask.to_numpy(zero_copy_only=False)[self.spelling_of]
        )


def extract_dense_features(
    texts: pa.Array, lexicon: Lexicon, editions: np.ndarray
) -> dict[str, np.ndarray]:
    """Return per-text values by feature name. `editions` selects each text's lexicon edition."""
    words = WordBatch(texts)
    word_counts = np.maximum(1, np.bincount(words.text_of, minlength=len(texts)))
    char_counts = np.maximum(1, pc.utf8_length(texts).to_numpy())

    def count(positions: np.ndarray) -> np.ndarray:
        return np.bincount(words.text_of[positions], minlength=len(texts))

    def count_distinct(positions: np.ndarray) -> np.ndarray:
        keys = (
            words.text_of[positions] * len(words.spellings)
            + words.spelling_of[positions]
        )
        return count(positions[np.unique(keys, return_index=True)[1]])

    def character_rate(pattern: str) -> np.ndarray:
        return pc.count_substring_regex(texts, pattern).to_numpy() / char_counts

    grades = lexicon.grade(words.plain)[editions[words.text_of], words.spelling_of]
    seed_insults = words.where(pc.is_in(words.plain, pa.array(SEED_INSULTS)))
    grades[seed_insults] = SEVERITY_GRADES["severe"]
    insults = np.flatnonzero(grades)
    obfuscated = words.where(words.is_disguised)
    pronouns = words.where(pc.is_in(words.plain, pa.array(SECOND_PERSON)))
    distances = _distances_to_nearest_mark(insults, pronouns, words.text_of)
    proximity = np.zeros(len(texts))
    np.maximum.at(proximity, words.text_of[insults], 1 / np.maximum(1, distances))
    is_long = pc.greater(pc.utf8_length(words.spellings), 2)
    all_caps = words.where(pc.and_(is_long, pc.utf8_is_upper(words.spellings)))

    matches = {
        name: insults[grades[insults] >= grade]
        for name, grade in SEVERITY_GRADES.items()
    }
    return {
        **{
            f"{name}_density": count(positions) / word_counts
            for name, positions in matches.items()
        },
        **{
            f"{name}_variety": count_distinct(positions)
            for name, positions in matches.items()
        },
        "listed_insult_density": count(seed_insults) / word_counts,
        "second_person_density": count(pronouns) / word_counts,
        "second_person_proximity": proximity,
        "aimed_insult_density": count(insults[distances <= NEARBY_WORDS]) / word_counts,
        "capital_rate": character_rate(r"\p{Lu}"),
        "shouting_rate": count(all_caps) / word_counts,
        "punctuation_rate": character_rate("[[:punct:]]"),
        "exclamation_rate": character_rate("[!?]"),
        "obfuscation_rate": count(obfuscated) / word_counts,
        "obfuscated_insult_density": count(obfuscated[grades[obfuscated] > 0])
        / word_counts,
    }


def _distances_to_nearest_mark(
    positions: np.ndarray, targets: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return each position's word distance to the nearest target in its text, or inf if none."""
    if not len(targets):
        return np.full(len(positions), np.inf)
    next_idx = np.searchsorted(targets, positions)
    neighbours = targets[np.clip([next_idx - 1, next_idx], 0, len(targets) - 1)]
    return np.where(
        text_indices[neighbours] == text_indices[positions],
        abs(neighbours - positions),
        np.inf,
    ).min(axis=0)
