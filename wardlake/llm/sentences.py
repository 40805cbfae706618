"""Split texts into sentences and words, normalizing simple word obfuscations.

Words are lowercased and stripped of non-letter characters. Consecutive single letters separated by spaces
on the same line are joined into one word, and words longer than `MAX_WORD_LENGTH` are split into chunks.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wardlake.llm.arrays import split_bytes, concat_ranges, run_starts
from wardlake.llm.tasks import release_memory, iter_text_blocks
from wardlake.llm.words import code_points, all_characters, lowered_code_points

MAX_WORD_LENGTH = 32

_INDEX_BYTES = 2 << 20
_SPLIT_BYTES = 256 << 10


class Words(NamedTuple):
    """UTF-32 encoded words in text order, with the sentence index and text index of each."""

    letters: pa.BinaryArray
    sentence: np.ndarray
    text: np.ndarray


class SentenceSplitter:
    def __init__(self):
        self._is_letter = np.strings.isalpha(all_characters())
        self._is_space = np.strings.isspace(all_characters())

    def __call__(self, texts: pa.StringArray) -> Words:
        parts, sentence_offset = [], 0
        for block in iter_text_blocks(texts, _SPLIT_BYTES):
            words, sentence_ids, text_ids = self._split(texts[block])
            parts.append(
                (
                    words,
                    np.stack(
                        [sentence_ids + sentence_offset, text_ids + block.start],
                        dtype=np.int32,
                    ),
                )
            )
            sentence_offset += sentence_ids.max(initial=0)
        words, indices = zip(*parts, strict=True)
        return Words(pa.concat_arrays(words), *np.concatenate(indices, axis=1))

    def _split(self, texts: pa.StringArray) -> Words:
        chars, text_ends = lowered_code_points(texts)
        is_space = self._is_space[chars]
        letter_positions = np.flatnonzero(self._is_letter[chars])
        starts = run_starts(np.cumsum(is_space, dtype=np.int32)[letter_positions])
        line_ids = np.searchsorted(
            np.flatnonzero(chars == ord("\n")), letter_positions[starts]
        )
        is_one_letter = np.diff(starts, append=len(letter_positions)) == 1
        starts = np.delete(
            starts,
            np.flatnonzero(
                is_one_letter[1:] & is_one_letter[:-1] & (line_ids[1:] == line_ids[:-1])
            )
            + 1,
        )
        starts = concat_ranges(
            starts,
            -(-np.diff(starts, append=len(letter_positions)) // MAX_WORD_LENGTH),
            MAX_WORD_LENGTH,
        )
        spaces = np.flatnonzero(is_space)
        sentence_ends = spaces[
            (chars[spaces] == ord("\n"))
            | np.isin(chars[spaces - 1], code_points(".!?"))
        ]
        words = split_bytes(
            chars[letter_positions],
            4 * np.append(starts, len(letter_positions)),
            pa.binary(),
        )
        return Words(
            words,
            np.searchsorted(sentence_ends, letter_positions[starts]),
            np.searchsorted(text_ends, letter_positions[starts]),
        )


class WordOccurrences(NamedTuple):
    """Like `Words`, but with each word dictionary-encoded as a vocabulary index."""

    word: np.ndarray
    sentence: np.ndarray
    text: np.ndarray


def index_words(
    *text_groups: pa.StringArray,
) -> tuple[pa.BinaryArray, list[WordOccurrences]]:
    """Return a shared vocabulary for several groups of texts, and the word occurrences of each group."""
    splitter = SentenceSplitter()
    vocabulary = pa.nulls(0, pa.binary())
    occurrences = []
    for texts in text_groups:
        parts, sentence_offset = [], 0
        for block in iter_text_blocks(texts, _INDEX_BYTES):
            words, sentence_ids, text_ids = splitter(texts[block])
            encoded = pa.concat_arrays([vocabulary, words]).dictionary_encode()
            word_ids = encoded.indices[len(vocabulary) :].to_numpy()
            parts.append(
                np.stack(
                    [word_ids, sentence_ids + sentence_offset, text_ids + block.start],
                    dtype=np.int32,
                )
            )
            vocabulary = encoded.dictionary
            sentence_offset = sentence_offset + sentence_ids.max(initial=0)
            release_memory()
        occurrences.append(WordOccurrences(*np.concatenate(parts, axis=1)))
    return vocabulary, occurrences
