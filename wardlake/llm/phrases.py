"""Detect insults that span adjacent words: multi-word phrases, or single words split by spaces.

Every word n-gram in a sentence is checked, up to the maximum word length. Its letters must match an insult
exactly, because two benign words are often a near match for one, e.g. "block ahead".
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlake.llm.arrays import raw_bytes, mix64
from wardlake.llm.sentences import MAX_WORD_LENGTH, WordOccurrences

_WORDS_PER_BATCH = 1 << 15
_HASH_POWERS = np.cumprod(np.full(MAX_WORD_LENGTH + 1, 0x9E3779B97F4A7C15, np.uint64))


class Runs(NamedTuple):
    """Word n-grams: first and last word index, and hashes that ignore (`spelling`) or include (`form`) word boundaries."""

    first: np.ndarray = np.empty(0, np.int64)
    last: np.ndarray = np.empty(0, np.int64)
    spelling: np.ndarray = np.empty(0, np.uint64)
    form: np.ndarray = np.empty(0, np.uint64)

    def take(self, selector: np.ndarray) -> "Runs":
        return Runs(*(column[selector] for column in self))


def spell(words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's polynomial hash and length, from which those of any n-gram can be derived."""
    if not len(words):
        return np.empty(0, np.uint64), np.empty(0, np.int32)
    content, offsets = raw_bytes(words)
    letters = content.view(np.uint32)
    starts = offsets[:-1] // 4
    lengths = np.diff(offsets) // 4
    position_in_word = np.arange(len(letters), dtype=np.int32) - np.repeat(
        starts, lengths
    )
    return np.add.reduceat(letters * _HASH_POWERS[position_in_word], starts), lengths


def iter_phrases(
    vocabulary: pa.BinaryArray,
    words: WordOccurrences,
    max_length: int = MAX_WORD_LENGTH,
) -> Iterator[Runs]:
    """Yield batches of all n-grams within a sentence that have two or more words and at most `max_length` letters."""
    (word_hashes, word_lengths), num_words = spell(vocabulary), len(words.word)
    has_next_word = np.append(
        (np.diff(words.sentence) == 0) & (np.diff(words.text) == 0), False
    )
    for start in range(0, num_words, _WORDS_PER_BATCH):
        positions = np.arange(start, min(start + _WORDS_PER_BATCH, num_words))
        hashes = word_hashes[words.word[positions]]
        lengths = word_lengths[words.word[positions]]
        ngrams = Runs(positions, positions, hashes, hashes)
        while len(lengths):
            next_words = words.word.take(ngrams.last + 1, mode="clip")
            extendable = np.flatnonzero(
                has_next_word[ngrams.last]
                & (lengths + word_lengths[next_words] <= max_length)
            )
            (first, last, spelling, form), lengths, next_words = (
                ngrams.take(extendable),
                lengths[extendable],
                next_words[extendable],
            )
            hashes = word_hashes[next_words]
            ngrams = Runs(
                first,
                last + 1,
                spelling + hashes * _HASH_POWERS[lengths - 1],
                mix64(form) + hashes,
            )
            lengths = lengths + word_lengths[next_words]
            yield ngrams


def find_matching_phrases(
    target_hashes: np.ndarray,
    vocabulary: pa.BinaryArray,
    words: WordOccurrences,
    max_length: int = MAX_WORD_LENGTH,
) -> Runs:
    """Return the n-grams whose spelling hash is in `target_hashes`."""
    matches = (
        ngrams.take(np.flatnonzero(pc.is_in(ngrams.spelling, pa.array(target_hashes))))
        for ngrams in iter_phrases(vocabulary, words, max_length)
    )
    return (
        Runs(*map(np.concatenate, zip(Runs(), *matches, strict=True)))
        if len(target_hashes)
        else Runs()
    )


class PhraseLexicon(NamedTuple):
    """Sorted spelling hashes of insults, their margins, and an allowlist of benign forms (`ordinary`)."""

    spellings: np.ndarray = np.empty(0, np.uint64)
    margins: np.ndarray = np.empty(0)
    ordinary: np.ndarray = np.empty(0, np.uint64)
    longest: int = 0

    def raised(
        self,
        word_margins: np.ndarray,
        vocabulary: pa.BinaryArray,
        words: WordOccurrences,
    ) -> np.ndarray:
        """Return, for each occurrence, the maximum of its word's margin and that of any insult starting there."""
        matches = find_matching_phrases(self.spellings, vocabulary, words, self.longest)
        margins = word_margins[words.word]
        matches = matches.take(~np.isin(matches.form, self.ordinary))
        np.maximum.at(
            margins,
            matches.first,
            self.margins[np.searchsorted(self.spellings, matches.spelling)],
        )
        return margins
