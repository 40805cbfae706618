"""A support vector machine over words, with a gap-weighted subsequence kernel and Nyström landmarks.

The kernel follows Lodhi et al., "Text Classification using String Kernels" (2002), and the
approximation follows Williams and Seeger, "Using the Nyström Method to Speed Up Kernel Machines"
(2001). Words are UTF-32 encoded Arrow binary values.
"""

from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wardlake.llm.arrays import concat_ranges, raw_bytes, run_starts, mix64

_FEATURE_BITS = 22
_GAP_BITS = 3
_WORDS_PER_BATCH = 512
_ROWS_PER_BATCH = 64
_MAX_NEWTON_STEPS = 30


class Embedding(NamedTuple):
    """Unit vectors in the kernel's feature space, in sparse COO format with one entry per (word, subsequence)."""

    word: np.ndarray
    feature: np.ndarray
    weight: np.ndarray


@dataclass(frozen=True)
class SubsequenceKernel:
    """Measures word similarity by shared subsequences of the given `lengths`, including word boundary markers.

    An occurrence may skip up to `max_gaps` letters in total, and each skip multiplies its weight by `decay`.
    """

    lengths: tuple[int, ...] = (3, 4)
    decay: float = 0.7
    max_gaps: int = 2

    def __post_init__(self):
        if not 0 <= self.max_gaps < 1 << _GAP_BITS:
            raise ValueError(f"max_gaps must be below {1 << _GAP_BITS}.")

    def embed(self, words: pa.BinaryArray) -> Embedding:
        content, offsets = raw_bytes(words)
        sizes = np.diff(offsets) // 4 + 2
        max_span = max(self.lengths) + self.max_gaps
        delimited = np.insert(
            content.view(np.uint32),
            np.repeat(offsets // 4, 2)[1:-1],
            np.tile([1, 2], len(words)),
        )
        symbols = np.pad(delimited, (0, max_span)).astype(np.uint64)
        position_hashes = [
            (
                mix64(symbols + (position << 32)) >> (64 - _FEATURE_BITS) << _GAP_BITS
            ).astype(np.int64)
            for position in range(max(self.lengths))
        ]
        word_ids = np.repeat(np.arange(len(words)), sizes)
        remaining = np.cumsum(sizes)[word_ids] - np.arange(len(word_ids))
        base_keys = (
            word_ids << (_FEATURE_BITS + _GAP_BITS)
            | position_hashes[0][: len(word_ids)]
        )
        occurrences = []
        for length in self.lengths:
            for steps in combinations(range(1, length + self.max_gaps), length - 1):
                keys = base_keys | steps[-1] - len(steps)
                for position, step in enumerate(steps, 1):
                    keys ^= position_hashes[position][step : step + len(word_ids)]
                occurrences.append(keys[remaining > steps[-1]])
        return self._add_up(np.sort(np.concatenate(occurrences)))

    def _add_up(self, occurrences: np.ndarray) -> Embedding:
        """Aggregate sorted, bit-packed (word, subsequence hash, gap count) keys into L2-normalized weights."""
        starts = run_starts(occurrences >> _GAP_BITS)
        gap_weights = self.decay ** np.arange(1 << _GAP_BITS)
        weights = np.add.reduceat(
            gap_weights[occurrences & (1 << _GAP_BITS) - 1], starts
        )
        keys = occurrences[starts] >> _GAP_BITS
        word_ids = keys >> _FEATURE_BITS
        return Embedding(
            word_ids,
            keys & (1 << _FEATURE_BITS) - 1,
            weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
        )

    def matrix(self, words: pa.BinaryArray, landmarks: pa.BinaryArray) -> np.ndarray:
        """Compute the normalized kernel matrix between words and landmarks."""
        landmark_vectors = self.embed(landmarks)
        feature_order = np.argsort(landmark_vectors.feature, kind="stable")
        landmark_vectors = Embedding(
            *(column[feature_order] for column in landmark_vectors)
        )
        result = np.empty((len(words), len(landmarks)), np.float32)
        for start in range(0, len(words), _ROWS_PER_BATCH):
            word_vectors, rows = (
                self.embed(words[start : start + _ROWS_PER_BATCH]),
                result[start : start + _ROWS_PER_BATCH],
            )
            left, right = (
                np.searchsorted(landmark_vectors.feature, word_vectors.feature, side)
                for side in ("left", "right")
            )
            matches = concat_ranges(left, right - left)
            flat_indices = (
                np.repeat(word_vectors.word * len(landmarks), right - left)
                + landmark_vectors.word[matches]
            )
            rows.flat = np.bincount(
                flat_indices,
                np.repeat(word_vectors.weight, right - left)
                * landmark_vectors.weight[matches],
                rows.size,
            )
        return result


@dataclass(frozen=True)
class KernelSVM:
    """A fitted SVM, where margin(word) = bias + sum(coefficient * kernel(word, landmark))."""

    kernel: SubsequenceKernel
    landmarks: pa.BinaryArray
    coefficients: np.ndarray
    bias: float

    def margin_function(self):
        """Build the decision function. Weights are precomputed, so its cost is independent of the landmark count."""
        landmark_vectors = self.kernel.embed(self.landmarks)
        primal_weights = np.zeros(1 << _FEATURE_BITS, np.float32)
        np.add.at(
            primal_weights,
            landmark_vectors.feature,
            landmark_vectors.weight * self.coefficients[landmark_vectors.word],
        )

        def compute_margins(words: pa.BinaryArray) -> np.ndarray:
            result = np.full(len(words), self.bias)
            for start in range(0, len(words), _WORDS_PER_BATCH):
                batch_margins = result[start : start + _WORDS_PER_BATCH]
                word_ids, features, weights = self.kernel.embed(
                    words[start : start + _WORDS_PER_BATCH]
                )
                batch_margins += np.bincount(
                    word_ids, weights * primal_weights[features], len(batch_margins)
                )
            return result

        return compute_margins


def fit_kernel_svm(
    kernel: SubsequenceKernel,
    words: pa.BinaryArray,
    labels: np.ndarray,
    landmarks: pa.BinaryArray,
    cost: float,
) -> KernelSVM:
    """Fit an SVM to words labelled +1 or -1 in the subspace spanned by the landmarks."""
    eigenvalues, eigenvectors = np.linalg.eigh(kernel.matrix(landmarks, landmarks))
    above_tolerance = eigenvalues > 1e-4
    whitening = eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    features = np.pad(
        kernel.matrix(words, landmarks) @ whitening, ((0, 0), (0, 1)), constant_values=1
    )
    weights = _minimise_squared_hinge(features, labels.astype(np.float32), cost)
    return KernelSVM(kernel, landmarks, whitening @ weights[:-1], float(weights[-1]))


def _minimise_squared_hinge(
    features: np.ndarray, labels: np.ndarray, cost: float
) -> np.ndarray:
    """Solve the primal with Newton's method, fitting a ridge regression to the support vectors until convergence."""

    def loss(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + cost * np.square(np.maximum(1 - labels * (features @ weights), 0)).sum()
        )

    weights = np.zeros(features.shape[1], np.float32)
    ridge = np.eye(len(weights)) / cost
    for _ in range(_MAX_NEWTON_STEPS):
        is_support = labels * (features @ weights) < 1
        support = features[is_support]
        step = (
            np.linalg.solve(
                support.T @ support + ridge, support.T @ labels[is_support]
            ).astype(np.float32)
            - weights
        )
        candidate = min(
            (weights + step / 2**halvings for halvings in range(6)), key=loss
        )
        if loss(candidate) > 0.999 * loss(weights):
            break
        weights = candidate
    return weights
