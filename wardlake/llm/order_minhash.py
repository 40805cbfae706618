"""Locality-sensitive document fingerprints for edit distance, using only Spark SQL functions.

Implements Order MinHash (Marçais et al., "Locality-sensitive hashing for the edit distance", 2019). Each
k-mer is tagged with its occurrence index so that repeats count. For each of several random permutations,
the first few k-mers are selected, sorted by their position in the text, and hashed as a tuple. Two texts
match on a tuple only if they contain those k-mers in the same order.

The permutations are rotations of a single hash ring. A text with n k-mers therefore costs two sorts plus
one binary search per permutation, rather than n hashes per permutation.

A fingerprint depends only on the full text. Null texts are treated as empty, and a text with fewer than
k tokens produces one k-mer. The output column overwrites any existing column of the same name.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    ceil,
    get,
    greatest,
    least,
    lit,
    log2,
    lpad,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    substring,
    transform,
    when,
    xxhash64,
)

from wardlake.llm.rows import text_or_empty

# Tokenize by word or by character. Long words are split so that scripts without spaces still yield many tokens.
WORD_PATTERN = r"\S{1,12}"
CHARACTER_PATTERN = r"(?s)."

_HEX_DIGITS = 4
_POSITION_BITS = 32


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind `value` so it is evaluated once however often `body` references it, even inside lambdas."""
    return transform(array(value), lambda x: body(x))[0]


def count_below(sorted_values: Column, bound: Column) -> Column:
    """Count the values less than `bound` in an ascending, non-empty array, using binary search."""

    def search_step(count: Column, exponent: Column) -> Column:
        next_count = count + call_function("shiftleft", lit(1), exponent)
        return when(get(sorted_values, next_count - 1) < bound, next_count).otherwise(
            count
        )

    return aggregate(
        sequence(ceil(log2(size(sorted_values))).cast("int"), lit(0)),
        lit(0),
        search_step,
    )


def _hash_part(entry: Column) -> Column:
    return entry.bitwiseAND(-1 << _POSITION_BITS)


def _position_part(entry: Column) -> Column:
    return entry.bitwiseAND((1 << _POSITION_BITS) - 1)


def _pack_entry(kmer_hash: Column, position: Column) -> Column:
    """Pack a k-mer into one bigint that sorts by hash and then by position in the text."""
    return _hash_part(kmer_hash).bitwiseOR(position.cast("bigint"))


def _rehash_with_occurrence_index(kmers: Column) -> Column:
    """Rehash each repeated k-mer in a sorted array with the number of its earlier occurrences in the text."""

    def rehash_entry(entry: Column, index: Column) -> Column:
        is_repeat = get(kmers, index - 1) >= _hash_part(entry)
        occurrence = index - count_below(kmers, _hash_part(entry))
        return when(
            is_repeat,
            _pack_entry(xxhash64(_hash_part(entry), occurrence), _position_part(entry)),
        ).otherwise(entry)

    return sort_array(transform(kmers, rehash_entry))


@dataclass(frozen=True)
class OrderMinHash:
    """Builds fingerprints of `tuples` hashes, each over `tuple_size` k-mers of `k` matches of the `token` regex."""

    k: int = 2
    tuple_size: int = 2
    tuples: int = 64
    token: str = WORD_PATTERN
    seed: int = 0

    def __post_init__(self):
        if min(self.k, self.tuple_size, self.tuples) < 1:
            raise ValueError("k, tuple_size and tuples must be 1 or more.")

    def fingerprint(self, text: Column | str) -> Column:
        """Return the text's fingerprint as a string with four hexadecimal digits per tuple."""
        kmers = _let(
            regexp_extract_all(text_or_empty(text), lit(self.token), 0), self._kmers
        )
        return _let(_let(kmers, _rehash_with_occurrence_index), self._signature)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the fraction of k-mers that two texts share in the same order, given their fingerprints.

        A tuple matches only if all its k-mers do, so this is the `tuple_size`-th root of the tuple match rate.
        """

        def count_matches(pair: Column) -> Column:
            def is_match(start: Column) -> Column:
                return substring(pair[0], start, _HEX_DIGITS) == substring(
                    pair[1], start, _HEX_DIGITS
                )

            return size(
                F.filter(
                    sequence(lit(1), lit(self.tuples * _HEX_DIGITS), lit(_HEX_DIGITS)),
                    is_match,
                )
            )

        match_rate = (
            _let(array(left, right).cast("array<binary>"), count_matches) / self.tuples
        )
        return F.pow(match_rate, 1 / self.tuple_size)

    def _kmers(self, tokens: Column) -> Column:
        def hash_kmer(position: Column) -> Column:
            kmer_tokens = (get(tokens, position + offset) for offset in range(self.k))
            return _pack_entry(xxhash64(lit(self.seed), *kmer_tokens), position)

        return sort_array(
            transform(
                sequence(lit(0), greatest(size(tokens) - self.k, lit(0))), hash_kmer
            )
        )

    def _signature(self, ring: Column) -> Column:
        def to_position_key(entry: Column) -> Column:
            return shiftleft(entry, _POSITION_BITS).bitwiseOR(
                shiftrightunsigned(entry, _POSITION_BITS)
            )

        def hash_tuple(start: Column, permutation: Column) -> Column:
            indices = sequence(
                start, start + least(lit(self.tuple_size), size(ring)) - 1
            )
            in_text_order = sort_array(
                transform(
                    indices, lambda index: to_position_key(ring[index % size(ring)])
                )
            )
            tuple_hash = xxhash64(
                permutation,
                transform(
                    in_text_order, lambda entry: shiftleft(entry, _POSITION_BITS)
                ),
            )
            return lpad(
                F.hex(shiftrightunsigned(tuple_hash, 64 - 4 * _HEX_DIGITS)),
                _HEX_DIGITS,
                "0",
            )

        origins = (
            lit((permutation << 64) // self.tuples - (1 << 63))
            for permutation in range(self.tuples)
        )
        start_indices = transform(
            array(*origins), lambda origin: count_below(ring, _hash_part(origin))
        )
        return array_join(transform(start_indices, hash_tuple), "")


def with_fingerprints(
    docs: DataFrame, scheme: OrderMinHash = OrderMinHash(), text_column: str = "text"
) -> DataFrame:
    """Add a `fingerprint` column with each document's Order MinHash fingerprint."""
    return docs.withColumn("fingerprint", scheme.fingerprint(text_column))
