"""Split batches of texts into words or code points, and cache per-word results."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlake.llm.arrays import to_list_array, list_lengths, lengths_to_offsets
from wardlake.llm.tasks import iter_text_blocks

CODE_POINTS = 0x110000


def all_characters() -> np.ndarray:
    """Return all characters indexed by code point, for building lookup tables with `numpy.strings`."""
    return np.arange(CODE_POINTS, dtype=np.uint32).view("U1")


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def lowered_code_points(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased code points, with a newline before, between and after the texts, and each text's end offset."""
    lowered = pc.utf8_lower(texts)
    return code_points("\n".join(["", *lowered.to_pylist(), ""])), np.cumsum(
        pc.utf8_length(lowered).to_numpy() + 1
    )


def split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and each text's word offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(is_nonempty),
        lengths_to_offsets(is_nonempty)[lengths_to_offsets(list_lengths(word_lists))],
    )


def concat_per_text(per_word: pa.ListArray, word_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate per-word lists into one list per text."""
    return to_list_array(
        lengths_to_offsets(list_lengths(per_word))[word_offsets], per_word.flatten()
    )


class WordCache:
    """Memoize a vectorized function of words so that it runs only on cache misses.

    When the cache exceeds `max_bytes`, its newer half is evicted, since frequent words tend to appear early.
    """

    _BYTES_PER_CALL = 64 << 10

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        return_type: pa.DataType,
        max_bytes: int = 16 << 20,
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.nulls(0)
        self._values = pa.nulls(0, return_type)

    def __call__(self, words: pa.Array) -> pa.Array:
        num_cached = len(self._words)
        encoded = pa.concat_arrays(
            [self._words.cast(words.type), words]
        ).dictionary_encode()
        new_words = encoded.dictionary[num_cached:]
        computed = (
            self._compute(new_words[block])
            for block in iter_text_blocks(new_words, self._BYTES_PER_CALL)
        )
        values = pa.concat_arrays([self._values, *computed])
        self._words, self._values = encoded.dictionary, values
        while (
            len(self._words)
            and self._words.nbytes + self._values.nbytes > self._max_bytes
        ):
            half = len(self._words) // 2
            self._words, self._values = self._words[:half], self._values[:half]
        return values.take(encoded.indices[num_cached:])
