"""Learn the words and phrases that identify toxic sentences from text-level toxicity labels."""

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlake.llm.phrases import (
    PhraseLexicon,
    Runs,
    iter_phrases,
    find_matching_phrases,
    spell,
)
from wardlake.llm.sentences import MAX_WORD_LENGTH, WordOccurrences
from wardlake.llm.tasks import release_memory

_STEM_LETTERS = (3, 4, 5, 6, 7, 8, 10, MAX_WORD_LENGTH)

# Thresholds for a term's toxic-to-clean frequency ratio (lift) and the weighted number of texts its stem covers (gain).
_MIN_LIFT = 15
_MIN_GAIN = 1.0

_MAJORITY_FRACTION = 0.8


def _is_first_in_context(word_ids: np.ndarray, vocab_size: int) -> np.ndarray:
    """Return a mask of the first occurrence of each (previous word, word, next word) trigram."""
    context = word_ids.astype(np.int64)
    for shift in (1, -1):
        context *= vocab_size
        context += np.roll(word_ids, shift)
    order = np.argsort(context, kind="stable")
    is_first = np.zeros(len(word_ids), bool)
    context.sort()
    is_first[order] = np.append(True, context[1:] != context[:-1])
    return is_first


def find_toxic_words(
    vocabulary: pa.BinaryArray, toxic: WordOccurrences, clean: WordOccurrences
) -> np.ndarray:
    """Return the ids of the words that mark a sentence as toxic, most frequent first.

    A toxic text contains at least one toxic sentence, but its label does not say which. A sentence is
    considered toxic if it contains a stem that is very rare in clean texts and covers toxic texts that
    higher-ranked stems do not. Occurrences are deduplicated by context, so copies add no evidence.
    If too few toxic texts are covered, as with very small datasets, the evidence threshold is halved.
    """
    vocab_size = len(vocabulary)
    is_first = _is_first_in_context(toxic.word, len(vocabulary))
    word_ids = toxic.word[is_first]
    text_ids = toxic.text[is_first]
    odds = len(word_ids) / len(clean.word)
    toxic_counts = np.bincount(word_ids, minlength=vocab_size)
    excess = toxic_counts - _MIN_LIFT * odds * np.bincount(
        clean.word, minlength=vocab_size
    )
    significance_threshold = np.log(vocab_size) / np.log1p(1 / odds)
    for min_excess in (significance_threshold, significance_threshold / 2):
        selected = _select_covering_words(
            *_find_discriminative_stems(
                vocabulary, word_ids, text_ids, excess, min_excess
            )
        )
        if len(
            np.unique(text_ids[np.isin(word_ids, selected)])
        ) >= _MAJORITY_FRACTION * len(np.unique(text_ids)):
            break
    return selected[np.argsort(-toxic_counts[selected], kind="stable")]


def _count_occurrences(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.searchsorted(values, keys, "right") - np.searchsorted(values, keys)


def find_toxic_phrases(
    vocabulary: pa.BinaryArray,
    toxic: WordOccurrences,
    clean: WordOccurrences,
    toxic_word_ids: np.ndarray,
) -> pa.BinaryArray:
    """Return the phrases that identify toxic texts containing no toxic word, each with its words concatenated."""
    is_uncovered = ~np.isin(toxic.text, toxic.text[np.isin(toxic.word, toxic_word_ids)])
    uncovered = WordOccurrences(*(column[is_uncovered] for column in toxic))
    odds = len(toxic.word) / len(clean.word)
    spellings = np.concatenate(
        [runs.spelling for runs in chain([Runs()], iter_phrases(vocabulary, uncovered))]
    )
    spellings.sort()
    significance_threshold = np.log1p(len(spellings)) / np.log1p(1 / odds)
    lag = max(int(significance_threshold) - 1, 1)
    runs = find_matching_phrases(
        np.unique(spellings[lag:][spellings[lag:] == spellings[:-lag]]),
        vocabulary,
        uncovered,
    )
    neighbours = (
        uncovered.word.take(indices, mode="wrap")
        for indices in (runs.first - 1, runs.last + 1)
    )
    runs = runs.take(
        np.unique(
            np.stack([runs.spelling.view(np.int64), *neighbours]),
            axis=1,
            return_index=True,
        )[1]
    )
    runs = runs.take(
        _count_occurrences(runs.spelling, runs.spelling) >= significance_threshold
    )
    clean_counts = _count_occurrences(
        runs.spelling,
        find_matching_phrases(np.unique(runs.spelling), vocabulary, clean).spelling,
    )
    runs = runs.take(
        _count_occurrences(runs.spelling, runs.spelling)
        - _MIN_LIFT * odds * clean_counts
        >= significance_threshold
    )
    _, first_indices, phrase_ids = np.unique(
        runs.spelling, return_index=True, return_inverse=True
    )
    selected = runs.take(
        first_indices[
            _select_covering_words(
                phrase_ids,
                np.ones(len(phrase_ids)),
                phrase_ids,
                uncovered.text[runs.first],
            )
        ]
    )
    spans = (
        uncovered.word[first : last + 1]
        for first, last in zip(selected.first, selected.last, strict=True)
    )
    return pa.array(
        [b"".join(vocabulary.take(span).to_pylist()) for span in spans], pa.binary()
    )


def build_toxic_lexicon(
    toxic_terms: pa.BinaryArray,
    margins: np.ndarray,
    vocabulary: pa.BinaryArray,
    toxic: WordOccurrences,
    clean: WordOccurrences,
) -> PhraseLexicon:
    """Build a lexicon of toxic terms, with exceptions for matching word sequences that are too frequent in clean texts."""
    spellings, lengths = spell(toxic_terms)
    order = np.argsort(spellings)
    max_length = int(lengths.max())
    odds = len(toxic.word) / len(clean.word)
    toxic_forms, clean_forms = (
        find_matching_phrases(spellings, vocabulary, corpus, max_length).form
        for corpus in (toxic, clean)
    )
    forms, clean_counts = np.unique(clean_forms, return_counts=True)
    benign_forms = forms[
        _count_occurrences(forms, toxic_forms) <= _MIN_LIFT * odds * clean_counts
    ]
    return PhraseLexicon(spellings[order], margins[order], benign_forms, max_length)


def _find_discriminative_stems(
    vocabulary: pa.BinaryArray,
    word_ids: np.ndarray,
    text_ids: np.ndarray,
    excess: np.ndarray,
    min_excess: float,
) -> np.ndarray:
    """Return the stem id, stem length, word id and text id per occurrence of a stem whose excess reaches `min_excess`."""
    occurrences = []
    for index, prefix_length in enumerate(_STEM_LETTERS):
        prefixes = pc.binary_slice(vocabulary, 0, 4 * prefix_length)
        stem_ids = prefixes.dictionary_encode().indices.to_numpy()
        lengths = pc.binary_length(prefixes).to_numpy()
        is_discriminative = (
            (np.bincount(stem_ids, excess) >= min_excess)[stem_ids] & (excess > 0)
        )[word_ids]
        matches = word_ids[is_discriminative]
        occurrences.append(
            [
                stem_ids[matches] + np.int64(index * len(vocabulary)),
                lengths[matches],
                matches,
                text_ids[is_discriminative],
            ]
        )
        release_memory()
    return np.concatenate(occurrences, axis=1)


def _select_covering_words(
    stem_ids: np.ndarray,
    lengths: np.ndarray,
    word_ids: np.ndarray,
    text_ids: np.ndarray,
) -> np.ndarray:
    """Select words by greedy set cover over their stems, preferring long stems. Each pick halves its texts' weights."""
    _, first_indices, stem_ids = np.unique(
        stem_ids, return_index=True, return_inverse=True
    )
    text_weights = np.ones(text_ids.max(initial=0) + 1)
    selected = word_ids[:0]
    while len(stem_ids):
        pair_stems, pair_texts = np.divmod(
            np.unique(stem_ids * len(text_weights) + text_ids), len(text_weights)
        )
        gains = np.bincount(pair_stems, text_weights[pair_texts], len(first_indices))
        best_stem = np.argmax((gains - _MIN_GAIN) * lengths[first_indices])
        if gains[best_stem] <= _MIN_GAIN:
            break
        text_weights[pair_texts[pair_stems == best_stem]] /= 2
        selected = np.union1d(selected, word_ids[stem_ids == best_stem])
        stem_ids, word_ids, text_ids = np.stack([stem_ids, word_ids, text_ids])[
            :, ~np.isin(word_ids, selected)
        ]
    return selected
