"""Word shingles and their b-bit MinHash sketches (Li and König, "b-Bit Minwise Hashing", 2010)."""

import math
import operator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import bit_count
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from wardlake.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    mix64,
)
from wardlake.llm.words import split_words

SKETCH_SCHEMA = "struct<n_shingles: bigint, set_key: binary, bands: array<bigint>, signature: array<bigint>>"

_SHINGLES_PER_BATCH = 1024


@dataclass(frozen=True)
class MinHashScheme:
    """MinHash LSH scheme that matches texts whose shingle sets have a Jaccard similarity of at least `threshold`.

    Candidate pairs agree on all `rows` MinHash values in one of the `bands`. A signature stores the low
    `bits` of each value and is used to prune candidates whose estimated similarity is too low; a true
    match is pruned with a probability of at most `estimate_risk`. With the defaults, banding has a false
    negative rate of 6e-5 at a similarity of 0.8, and 3e-7 at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows: int = 6
    bits: int = 2
    estimate_risk: float = 1e-7
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.rows, self.bits) < 1
        ):
            raise ValueError(
                "The threshold must lie above 0 and up to 1, and all sizes must be 1 or more."
            )

    @property
    def minima(self) -> int:
        return self.bands * self.rows

    def shingle_sets(self, texts: pa.StringArray) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        Text is lowercased (ASCII only) and split on ASCII whitespace. A text with fewer than `shingle_words`
        words produces one shingle, and a text with no words produces none.
        """
        words, offsets = split_words(pc.ascii_lower(texts))
        encoded = words.cast(pa.binary()).dictionary_encode()
        counts = np.diff(offsets)
        hashes = np.fromiter(
            map(xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
        )
        # Zero-pad each text so that a short one still fills a complete shingle.
        starts = lengths_to_offsets(counts + self.shingle_words)
        padded = np.zeros(starts[-1] + self.shingle_words, np.uint64)
        padded[concat_ranges(starts[:-1], counts)] = hashes[encoded.indices.to_numpy()]
        shingles = np.zeros(starts[-1], np.uint64)
        for step in range(self.shingle_words):
            shingles = mix64(shingles + padded[step : step + starts[-1]])
        ends = starts[:-1] + np.maximum(counts - self.shingle_words + 1, counts > 0)
        sorted_shingles = (
            np.sort(shingles[start:end])
            for start, end in zip(starts[:-1], ends, strict=True)
        )
        return [
            text_shingles[run_starts(text_shingles)]
            for text_shingles in sorted_shingles
        ]

    def sketch(self, texts: pa.StringArray) -> pa.StructArray:
        """Return one `SKETCH_SCHEMA` struct per text. The signature is stored as consecutive packed bit planes."""
        shingle_sets = self.shingle_sets(texts)
        rng = np.random.default_rng(self.seed)
        multipliers = rng.integers(1 << 32, size=self.minima, dtype=np.uint32) | 1
        minhashes = np.full(
            (len(shingle_sets), self.minima), np.iinfo(np.uint32).max, np.uint32
        )
        for text_minhashes, shingles in zip(minhashes, shingle_sets, strict=True):
            for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
                permuted = (
                    shingles[start : start + _SHINGLES_PER_BATCH, None].astype(
                        np.uint32
                    )
                    | 1
                ) * multipliers
                np.minimum(text_minhashes, permuted.min(axis=0), out=text_minhashes)
        # Mixing makes the low bits of different MinHash values independent, which the estimator relies on.
        mixed = mix64(
            minhashes + rng.integers(1 << 64, size=self.minima, dtype=np.uint64)
        )
        bands = mixed.reshape(len(shingle_sets), self.bands, self.rows).sum(axis=2)
        bit_planes = np.stack(
            [mixed & 1 << bit != 0 for bit in range(self.bits)], axis=1
        )
        signatures = np.packbits(
            np.pad(bit_planes, ((0, 0), (0, 0), (0, -self.minima % 64))), axis=2
        )
        columns = {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "set_key": pa.array(map(xxh3_128_digest, shingle_sets), pa.binary()),
            "bands": _matrix_to_list_array(bands),
            "signature": _matrix_to_list_array(signatures),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def estimate(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity from two signatures."""
        width = -(-self.minima // 64)
        mismatches = (
            bit_count(
                reduce(
                    lambda acc, x: acc.bitwiseOR(x),
                    (left[i].bitwiseXOR(right[i]) for i in indices),
                )
            )
            for indices in (
                range(word, width * self.bits, width) for word in range(width)
            )
        )
        return self._corrected(reduce(operator.add, mismatches))

    def estimates(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity between one signature and each column of a signature matrix."""
        bit_planes = (candidates ^ signature[:, None]).reshape(
            self.bits, len(signature) // self.bits, -1
        )
        return self._corrected(
            np.bitwise_count(np.bitwise_or.reduce(bit_planes).view(np.uint64)).sum(
                axis=0
            )
        )

    def least_estimate(self) -> float:
        """Return the estimate cutoff that prunes a pair at `threshold` with probability at most `estimate_risk`."""
        p_diff = (1 - self.threshold) * (1 - 0.5**self.bits)
        tail_prob = 0.0
        for k in range(self.minima, 0, -1):
            tail_prob += (
                math.comb(self.minima, k)
                * p_diff**k
                * (1 - p_diff) ** (self.minima - k)
            )
            if tail_prob > self.estimate_risk:
                return self._corrected(k + 0.5)
        return self._corrected(0.5)

    def are_linked(
        self, shingles: np.ndarray, candidates: list[np.ndarray]
    ) -> np.ndarray:
        """Check in exact arithmetic which candidates meet the Jaccard threshold. All sets must be non-empty."""
        candidate_shingles = np.concatenate(candidates)
        offsets = lengths_to_offsets(list(map(len, candidates)))
        is_shared = (
            shingles.take(shingles.searchsorted(candidate_shingles), mode="clip")
            == candidate_shingles
        )
        intersection = np.add.reduceat(is_shared, offsets[:-1], dtype=np.int64)
        ratio = Fraction(self.threshold).limit_denominator()
        return (
            intersection * ratio.denominator
            >= (len(shingles) + np.diff(offsets) - intersection) * ratio.numerator
        )

    def _corrected(self, mismatches):
        """Convert a mismatch count to a similarity, correcting for chance collisions in the low bits."""
        return 1 - mismatches / (self.minima * (1 - 0.5**self.bits))


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    values = matrix.reshape(len(matrix), -1).view(np.int64)
    return to_list_array(np.arange(len(values) + 1) * values.shape[1], values.ravel())
