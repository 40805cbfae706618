"""Encode text as token ids using a vocabulary file from the `tokenizers` library."""

import os
import zlib
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wardlake.llm.arrays import (
    to_list_array,
    split_bytes,
    list_lengths,
    lengths_to_offsets,
    raw_bytes,
)
from wardlake.llm.words import WordCache, concat_per_text, split_words
from wardlake.sources.storage import Location

TOKEN_IDS_TYPE = pa.list_(pa.int32())

_WORDS_PER_LINE = 64
_PUNCTUATION = '.,;:!?)"'
_SEPARATOR = "\N{DELETE}"


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return f"{folder}/{name}"


def checksum(ids: np.ndarray) -> int:
    """Compute the CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4"))


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition and the end (EOS) id appended to every document."""

    definition: str
    end_id: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> "Vocabulary":
        return cls(Location(spark, path).read_text(), end_id)

    def greatest_id(self) -> int:
        return max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )


def _normalize_texts(texts: pa.StringArray) -> pa.StringArray:
    """Lowercase word-initial capitals and insert a space before punctuation that follows a lowercase letter."""
    content, offsets = raw_bytes(texts)
    is_lower = (content >= ord("a")) & (content <= ord("z"))
    is_initial_capital = (
        (content[:-2] <= ord(" "))
        & (content[1:-1] >= ord("A"))
        & (content[1:-1] <= ord("Z"))
        & is_lower[2:]
    )
    lowercased = content.copy()
    lowercased[1:-1][is_initial_capital] += ord("a") - ord("A")
    word_ends = np.flatnonzero(is_lower[:-1] & ~is_lower[1:]) + 1
    punctuation_offsets = word_ends[
        np.isin(content[word_ends], list(_PUNCTUATION.encode()))
    ]
    return split_bytes(
        np.insert(lowercased, punctuation_offsets, ord(" ")),
        offsets + np.searchsorted(punctuation_offsets, offsets),
        pa.string(),
    )


class DocumentEncoder:
    """Encodes texts as token ids, without special tokens or truncation, and appends the end id to each.

    If the tokenizer discards whitespace, words can be encoded independently, so ids are cached per
    distinct word. If it is also case-insensitive and splits on punctuation, `Word,` and `word` share a
    cache entry. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str, end_id: int):
        # Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._end_id = end_id
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._drops_white_space = self._ids(" a \t b\r\n\v\fc ") == self._ids(
            "a"
        ) + self._ids("b") + self._ids("c")
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = " ".join(
            ["", *added_tokens, *(f"Word{mark}{mark}s" for mark in _PUNCTUATION)]
        )
        self._ignores_spelling = self._ids(probe) == self._ids(
            _normalize_texts(pa.array([probe]))[0].as_py()
        )
        self._separator_ids = self._ids(_SEPARATOR)
        self._word_ids = WordCache(self._encode_words, TOKEN_IDS_TYPE)

    def __call__(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._drops_white_space:
            words, word_offsets = split_words(
                _normalize_texts(texts) if self._ignores_spelling else texts
            )
            ids_per_text = concat_per_text(self._word_ids(words), word_offsets)
        else:
            ids_per_text = self._encode_each(texts)
        lengths = list_lengths(ids_per_text)
        return np.insert(
            ids_per_text.flatten().to_numpy(), np.cumsum(lengths), self._end_id
        ), lengths_to_offsets(lengths + 1)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_each(self, texts: pa.StringArray) -> pa.ListArray:
        return pa.array(map(self._ids, texts.to_pylist()), TOKEN_IDS_TYPE)

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Encode words in separator-delimited batches, or individually if any word produces the separator id."""
        batches = (
            words[start : start + _WORDS_PER_LINE].to_pylist()
            for start in range(0, len(words), _WORDS_PER_LINE)
        )
        lines = [f" {_SEPARATOR} ".join([*batch, ""]) for batch in batches]
        encoded = self._tokenizer.encode_batch_fast(lines, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(line.ids for line in encoded), np.int32)
        word_ends = np.flatnonzero(np.isin(ids, self._separator_ids))
        if len(word_ends) != len(words):
            return self._encode_each(words)
        return to_list_array(
            np.append(0, word_ends - np.arange(len(word_ends))),
            np.delete(ids, word_ends),
        )
