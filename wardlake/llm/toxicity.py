"""Detect toxic text with a string-kernel support vector machine trained on labelled sentences.

Margins are max-pooled from words to sentences, as in the multiple-instance SVM of Andrews et al.
(2002), and from sentences to documents, so a long text does not dilute a toxic term. The weight of an
isolated toxic term is learned from the labels. The kernel tolerates inserted and missing letters.
Non-letters inside a word are skipped, and spaced-out letters are merged into one word. Adjacent
words are also merged if they spell a toxic term, which may be a phrase of otherwise benign words.

Each row's score depends only on its full text, so ids and duplicate rows have no effect. Null texts and
texts without letters score 0. Training drops null labels and texts, deduplicates texts, and returns a
model that flags nothing if no toxic terms are found. Output columns overwrite columns of the same name.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from wardlake.llm.arrays import run_starts
from wardlake.llm.phrases import PhraseLexicon
from wardlake.llm.rows import text_or_empty
from wardlake.llm.sentences import WordOccurrences, SentenceSplitter, index_words
from wardlake.llm.string_kernel import KernelSVM, SubsequenceKernel, fit_kernel_svm
from wardlake.llm.tasks import map_texts, release_memory, iter_text_blocks
from wardlake.llm.witnesses import (
    build_toxic_lexicon,
    find_toxic_phrases,
    find_toxic_words,
)
from wardlake.llm.words import WordCache
from wardlake.operators.frames import union_all
from wardlake.sources.scratch import materialize

THRESHOLD = 0.5

_BLOCK_BYTES = 2 << 20
_DEFAULT_CALIBRATION = (0.0, 6.0, 0.0)
_CALIBRATION_STEPS = 500


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    Each label contributes at most `max_texts` untruncated texts and `max_bytes` in total. Texts longer
    than `max_text_bytes` are excluded so that no single text dominates the sample.
    """

    max_texts: int = 10_000
    max_bytes: int = 16 << 20
    max_text_bytes: int = 1 << 20
    landmarks: int = 1024
    kernel: SubsequenceKernel = SubsequenceKernel()
    cost: float = 20.0
    passes: int = 3


class ToxicityModel(NamedTuple):
    """The SVM, calibration weights that map a text's margins to a probability, and phrases to score as one word."""

    machine: KernelSVM
    calibration: np.ndarray
    phrasebook: PhraseLexicon = PhraseLexicon()


def _sample_training_texts(labelled: DataFrame, config: TrainingConfig) -> pa.Table:
    """Sample distinct texts per label in hash order, up to the configured limits. Only the hashes are sorted."""
    keyed = labelled.withColumns(
        {"draw": xxhash64("text"), "size": octet_length("text")}
    )
    keys = materialize(
        keyed.drop("text")
        .filter(col("size").between(1, config.max_text_bytes))
        .distinct()
    )
    candidates = union_all(
        keys.filter(col("toxic") == label)
        .orderBy("draw", "size")
        .limit(config.max_texts)
        for label in (True, False)
    )
    cumulative_bytes = F.sum("size").over(
        Window.partitionBy("toxic").orderBy("draw", "size")
    )
    sampled_keys = candidates.withColumn("bytes", cumulative_bytes).filter(
        col("bytes") <= config.max_bytes
    )
    sample = keyed.join(
        broadcast(sampled_keys), ["toxic", "draw", "size"], "left_semi"
    ).distinct()
    return sample.toArrow().sort_by("draw")


def _augment_with_insertions(words: pa.BinaryArray) -> pa.BinaryArray:
    """Return two variants of each word, with a noise character inserted at one or two thirds of its length."""
    noise_char = "\N{REPLACEMENT CHARACTER}".encode("utf-32-le")
    insertions = (
        (word, len(word) * third // 12 * 4)
        for word in words.to_pylist()
        for third in (1, 2)
    )
    return pa.array(
        [word[:offset] + noise_char + word[offset:] for word, offset in insertions],
        pa.binary(),
    )


def _mine_hard_negatives(clean: WordOccurrences, margins: np.ndarray) -> np.ndarray:
    """Return the distinct ids of the top-scoring words in each clean sentence, by descending margin."""
    starts = run_starts(clean.sentence)
    word_margins = margins.astype(np.float32)[clean.word]
    is_sentence_max = word_margins == np.repeat(
        np.maximum.reduceat(word_margins, starts),
        np.diff(starts, append=len(word_margins)),
    )
    hard_negatives = np.flatnonzero(np.bincount(clean.word[is_sentence_max]))
    return hard_negatives[np.argsort(-margins[hard_negatives], kind="stable")]


def _fit_sentences(
    vocabulary: pa.BinaryArray,
    positive_ids: np.ndarray,
    clean: WordOccurrences,
    config: TrainingConfig,
) -> tuple[KernelSVM, np.ndarray]:
    """Fit an SVM with toxic terms as positives and the top-scoring word of each clean sentence as negatives.

    The top-scoring words depend on the current model, so each pass mines more hard negatives.
    Returns the SVM and its margins for the vocabulary.
    """
    positives = pa.concat_arrays(
        [
            vocabulary.take(positive_ids),
            _augment_with_insertions(vocabulary.take(positive_ids)),
        ]
    )
    negative_ids = np.setdiff1d(
        np.random.default_rng(0).choice(clean.word, 2 * config.landmarks), positive_ids
    )
    for _ in range(config.passes):
        release_memory()
        landmarks = np.concatenate(
            [positive_ids[: config.landmarks // 2], negative_ids]
        )[: config.landmarks]
        words = pa.concat_arrays([positives, vocabulary.take(negative_ids)])
        labels = np.repeat([1, -1], [len(positives), len(negative_ids)])
        svm = fit_kernel_svm(
            config.kernel, words, labels, vocabulary.take(landmarks), config.cost
        )
        margins = svm.margin_function()(vocabulary)
        hard_negatives = _mine_hard_negatives(clean, margins)
        negative_ids = np.union1d(
            negative_ids,
            hard_negatives[~np.isin(hard_negatives, positive_ids)][
                : 3 * config.landmarks
            ],
        )
        negative_ids = negative_ids[np.argsort(-margins[negative_ids], kind="stable")]
    return svm, margins


def _calibration_features(margins: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return (intercept, max margin, gap between the top two margins) for each text that contains words."""
    starts = run_starts(text_ids)
    margins = np.maximum(margins, -1, dtype=np.float32)
    max_margins = np.maximum.reduceat(margins, starts)
    max_indices = np.flatnonzero(
        margins == np.repeat(max_margins, np.diff(starts, append=len(text_ids)))
    )
    margins[max_indices[run_starts(text_ids[max_indices])]] = -1
    return np.stack(
        [
            np.ones(len(starts)),
            max_margins,
            max_margins - np.maximum.reduceat(margins, starts),
        ],
        axis=1,
    )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _calibrate(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Fit Platt scaling: a logistic regression on the calibration features, regularized toward the defaults."""
    features = np.concatenate([toxic, clean])
    is_toxic = np.repeat([1, 0], [len(toxic), len(clean)])
    weights = np.array(_DEFAULT_CALIBRATION)
    # A fixed upper bound on the Hessian guarantees that every step reduces the loss.
    inverse_hessian = np.linalg.inv(features.T @ features / 4 + np.eye(3))
    for _ in range(_CALIBRATION_STEPS):
        weights -= inverse_hessian @ (
            features.T @ (_logistic(features @ weights) - is_toxic)
            + weights
            - _DEFAULT_CALIBRATION
        )
    return weights


def _fit(
    toxic_texts: pa.StringArray, clean_texts: pa.StringArray, config: TrainingConfig
) -> ToxicityModel:
    empty_svm = KernelSVM(config.kernel, pa.nulls(0, pa.binary()), np.empty(0), -1.0)
    fallback_model = ToxicityModel(empty_svm, np.array(_DEFAULT_CALIBRATION))
    if not (len(toxic_texts) and len(clean_texts)):
        return fallback_model
    vocabulary, (toxic, clean) = index_words(toxic_texts, clean_texts)
    if not (len(toxic.word) and len(clean.word)):
        return fallback_model
    word_ids = find_toxic_words(vocabulary, toxic, clean)
    encoded = pa.concat_arrays(
        [vocabulary, find_toxic_phrases(vocabulary, toxic, clean, word_ids)]
    ).dictionary_encode()
    phrase_ids, vocabulary = (
        encoded.indices[len(vocabulary) :].to_numpy(),
        encoded.dictionary,
    )
    if not len(positive_ids := np.append(word_ids, np.setdiff1d(phrase_ids, word_ids))):
        return fallback_model
    svm, margins = _fit_sentences(vocabulary, positive_ids, clean, config)
    lexicon = build_toxic_lexicon(
        vocabulary.take(positive_ids), margins[positive_ids], vocabulary, toxic, clean
    )
    features = (
        _calibration_features(
            lexicon.raised(margins, vocabulary, occurrences), occurrences.text
        )
        for occurrences in (toxic, clean)
    )
    return ToxicityModel(svm, _calibrate(*features), lexicon)


def train_toxicity(
    labelled: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a model on a bounded sample of sentences or longer texts labelled 1 (toxic) or 0 (clean)."""
    examples = labelled.select(
        text_or_empty(text_column).alias("text"),
        col(label_column).cast("boolean").alias("toxic"),
    )
    sample = _sample_training_texts(examples.dropna(), config)
    texts = sample["text"].cast(pa.string())
    is_toxic = sample["toxic"]
    return _fit(
        texts.filter(is_toxic).combine_chunks(),
        texts.filter(pc.invert(is_toxic)).combine_chunks(),
        config,
    )


class _Scorer:
    def __init__(self, model: ToxicityModel):
        compute_margins = model.machine.margin_function()
        self._split = SentenceSplitter()
        self._calibration = model.calibration
        self._phrasebook = model.phrasebook
        self._margins = WordCache(
            lambda words: pa.array(compute_margins(words)),
            pa.float64(),
            max_bytes=24 << 20,
        )

    def __call__(self, texts: pa.StringArray) -> pa.DoubleArray:
        words = self._split(texts)
        occurrences = WordOccurrences(
            np.arange(len(words.letters)), words.sentence, words.text
        )
        margins = self._phrasebook.raised(
            self._margins(words.letters).to_numpy(), words.letters, occurrences
        )
        scores = np.zeros(len(texts))
        features = _calibration_features(margins, words.text)
        scores[words.text[run_starts(words.text)]] = _logistic(
            features @ self._calibration
        )
        return pa.array(scores)


def _toxicity_score(docs: DataFrame, model: ToxicityModel, text_column: str) -> Column:
    return map_texts(
        docs.sparkSession, partial(_Scorer, model), text_column, "double", _BLOCK_BYTES
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add `score`, the estimated probability of toxicity, and `predicted`, which is 1 if `score >= THRESHOLD`."""
    scored = docs.withColumn("score", _toxicity_score(docs, model, text_column))
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the documents that score below `threshold`, with their columns unchanged."""
    return docs.filter(_toxicity_score(docs, model, text_column) < threshold)
