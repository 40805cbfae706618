"""Identify languages by rank-order profiles (Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994).

A profile lists the most frequent n-grams of one to three lowercase letters, with `_` marking a word
boundary. Each document is assigned the language whose profile has the smallest out-of-place distance.

Each row is classified on its full text alone, so ids and duplicate rows have no effect. Text that is
null or has no letters is labelled `und` with score 0, as is all text when there are no profiles. Ties
in n-gram frequency or language distance are broken deterministically. Output columns overwrite input
columns of the same name.
"""

from collections import defaultdict
from collections.abc import Collection
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length, row_number

from wardlake.llm.arrays import run_starts
from wardlake.llm.rows import text_or_empty
from wardlake.llm.tasks import (
    Batches,
    limit_arrow_batch_size,
    map_texts,
    iter_text_blocks,
)
from wardlake.llm.words import all_characters, lowered_code_points

UNDETERMINED = "und"
PROFILE_SIZE = 1000
DOCUMENT_NGRAMS = 300

Profiles = dict[str, list[str]]

# Each 63-bit key packs a text index and up to three symbol ids.
_SYMBOL_BITS = 18
_NGRAM_BITS = 3 * _SYMBOL_BITS
_TEXTS_PER_BATCH = 1 << (63 - _NGRAM_BITS)
_CHARS_PER_BATCH = 1 << 18
_BLOCK_BYTES = _CHARS_PER_BATCH - 2 * _TEXTS_PER_BATCH
_WORD_BOUNDARY = 1


class _NgramEncoder:
    """Encodes n-grams as integers for counting in NumPy. Symbol 1 is the word boundary, followed by the letters."""

    def __init__(self):
        is_letter = np.strings.isalpha(all_characters())
        self._symbols = np.where(
            is_letter, np.cumsum(is_letter) + _WORD_BOUNDARY, _WORD_BOUNDARY
        )
        self._spellings = np.concatenate([["", "_"], all_characters()[is_letter]])

    def number(self, ngram: str) -> int:
        return sum(
            int(self._symbols[ord(char)]) << _SYMBOL_BITS * pos
            for pos, char in enumerate(reversed(ngram))
        )

    def spell(self, ngram_id: int) -> str:
        return "".join(
            self._spellings[(ngram_id >> _SYMBOL_BITS * pos) % (1 << _SYMBOL_BITS)]
            for pos in (2, 1, 0)
        )

    def count(
        self, texts: pa.StringArray, per_text: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted n-gram keys and their counts, either per text or aggregated over all texts."""
        code_points, ends = lowered_code_points(texts)
        keys = counts = np.empty(0, np.int64)
        for start in range(0, len(code_points), _CHARS_PER_BATCH):
            symbols = self._symbols[code_points[start : start + _CHARS_PER_BATCH + 2]]
            positions = np.flatnonzero(symbols[1:-1] != _WORD_BOUNDARY)
            before = symbols[positions]
            letter = symbols[1:][positions]
            after = symbols[2:][positions]
            letters_per_text = np.diff(
                np.searchsorted(positions, ends - start - 1), prepend=0
            )
            prefix = np.repeat(
                np.arange(len(texts)) * per_text << _NGRAM_BITS, letters_per_text
            )
            bigram = before << _SYMBOL_BITS | letter
            end_keys = (prefix | letter << _SYMBOL_BITS | _WORD_BOUNDARY)[
                after == _WORD_BOUNDARY
            ]
            new_keys = np.concatenate(
                [
                    prefix | letter,
                    prefix | bigram,
                    prefix | bigram << _SYMBOL_BITS | after,
                    end_keys,
                ]
            )
            keys, counts = _merge_counts(
                keys, counts, *np.unique(new_keys, return_counts=True)
            )
        return keys, counts


def _merge_counts(keys, counts, new_keys, new_counts) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return new_keys, new_counts
    merged, inverse = np.unique(np.concatenate([keys, new_keys]), return_inverse=True)
    return merged, np.bincount(inverse, np.concatenate([counts, new_counts])).astype(
        np.int64
    )


def _count_ngrams_by_language(batches: Batches) -> Batches:
    encoder = _NgramEncoder()
    totals = defaultdict(lambda: ((), ()))
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for block in iter_text_blocks(texts):
                totals[language] = _merge_counts(
                    *totals[language], *encoder.count(texts[block], per_text=False)
                )
    for language, (keys, counts) in totals.items():
        columns = [
            pa.repeat(language, len(keys)),
            pa.array(map(encoder.spell, keys.tolist()), pa.string()),
            counts,
        ]
        yield pa.record_batch(columns, ["language", "ngram", "count"])


def learn_profiles(
    docs: DataFrame,
    profile_size: int = PROFILE_SIZE,
    text_column: str = "text",
    language_column: str = "lang",
) -> Profiles:
    """Return each language's most frequent n-grams, counted over all documents with a non-null language.

    Counts are pre-aggregated in each task, and only `profile_size` n-grams per language are collected to the driver.
    """
    limit_arrow_batch_size(docs.sparkSession)
    language = col(language_column).cast("string").alias("language")
    labelled = docs.select(language, text_or_empty(text_column).alias("text"))
    task_counts = labelled.dropna().mapInArrow(
        _count_ngrams_by_language, "language string, ngram string, count bigint"
    )
    totals = task_counts.groupBy("language", "ngram").agg(F.sum("count").alias("count"))
    rank = row_number().over(
        Window.partitionBy("language").orderBy(desc("count"), length("ngram"), "ngram")
    )
    top_ngrams = totals.select("language", rank.alias("rank"), "ngram").filter(
        col("rank") <= profile_size
    )
    profiles: Profiles = {}
    for name, _, ngram in sorted(top_ngrams.collect()):
        profiles.setdefault(name, []).append(ngram)
    return profiles


class _LanguageIdentifier:
    def __init__(self, profiles: Profiles, document_ngrams: int):
        self._ngrams = _NgramEncoder()
        self._document_ngrams = document_ngrams
        self._names = pa.array([*sorted(profiles), UNDETERMINED])
        self._penalty = max([document_ngrams, *map(len, profiles.values())])
        encoded_profiles = [
            list(map(self._ngrams.number, profiles[language]))
            for language in sorted(profiles)
        ]
        # The last entry is a sentinel for n-grams that are not in any profile.
        self._known = np.array(sorted({1 << _NGRAM_BITS}.union(*encoded_profiles)))
        self._ranks = np.full(
            (len(profiles), len(self._known)), 2 * self._penalty, np.int32
        )
        for ranks, ngram_ids in zip(self._ranks, encoded_profiles, strict=True):
            ranks[np.searchsorted(self._known, ngram_ids)] = np.arange(len(ngram_ids))

    def __call__(self, texts: pa.StringArray) -> pa.StructArray:
        batch_starts = range(0, len(texts), _TEXTS_PER_BATCH)
        return pa.concat_arrays(
            [
                self._identify(texts[start : start + _TEXTS_PER_BATCH])
                for start in batch_starts
            ]
        )

    def _document_profiles(
        self, texts: pa.StringArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, n-gram id and rank of each text's most frequent n-grams."""
        keys, counts = self._ngrams.count(texts, per_text=True)
        text_idx = keys >> _NGRAM_BITS
        by_frequency = np.argsort((text_idx << 32) - counts, kind="stable")
        starts = run_starts(text_idx)
        rank = np.arange(len(keys)) - np.repeat(
            starts, np.diff(starts, append=len(keys))
        )
        in_top_k = rank < self._document_ngrams
        return (
            text_idx[in_top_k],
            keys[by_frequency[in_top_k]] % (1 << _NGRAM_BITS),
            rank[in_top_k],
        )

    def _identify(self, texts: pa.StringArray) -> pa.StructArray:
        text_idx, ngram_ids, rank = self._document_profiles(texts)
        vocab_idx = np.searchsorted(self._known, ngram_ids)
        vocab_idx[self._known[vocab_idx] != ngram_ids] = -1
        max_distance = np.bincount(text_idx, minlength=len(texts)) * float(
            self._penalty
        )
        nearest = np.full(len(texts), len(self._ranks))
        min_distance = np.where(max_distance > 0, np.inf, 0)
        for language_idx, ranks in enumerate(self._ranks):
            distance = np.bincount(
                text_idx,
                np.minimum(np.abs(ranks[vocab_idx] - rank), self._penalty),
                len(texts),
            )
            nearest[distance < min_distance] = language_idx
            min_distance = np.minimum(min_distance, distance)
        score = np.maximum(max_distance - min_distance, 0) / np.maximum(max_distance, 1)
        return pa.StructArray.from_arrays(
            [self._names.take(nearest), pa.array(score)], ["language", "score"]
        )


def _predict_language(
    docs: DataFrame, profiles: Profiles, text_column: str, document_ngrams: int
) -> Column:
    factory = partial(_LanguageIdentifier, profiles, document_ngrams)
    return map_texts(
        docs.sparkSession,
        factory,
        text_column,
        "struct<language: string, score: double>",
        _BLOCK_BYTES,
    )


def identify_languages(
    docs: DataFrame,
    profiles: Profiles,
    text_column: str = "text",
    document_ngrams: int = DOCUMENT_NGRAMS,
) -> DataFrame:
    """Add `lang_pred` and a `score` from 0 (no n-grams in the profile) to 1 (ranks match the profile exactly)."""
    prediction = _predict_language(docs, profiles, text_column, document_ngrams)
    return docs.withColumns(
        {"lang_pred": prediction["language"], "score": prediction["score"]}
    )


def keep_languages(
    docs: DataFrame,
    profiles: Profiles,
    wanted: Collection[str] | None = None,
    min_score: float = 0.3,
    text_column: str = "text",
) -> DataFrame:
    """Filter to documents scoring at least `min_score` in a `wanted` language (default: any with a profile).

    If there are no profiles to classify against, all documents are returned.
    """
    if not profiles:
        return docs
    prediction = _predict_language(docs, profiles, text_column, DOCUMENT_NGRAMS)
    is_target_language = prediction["language"].isin(
        list(profiles if wanted is None else wanted)
    )
    return docs.filter(is_target_language & (prediction["score"] >= min_score))
