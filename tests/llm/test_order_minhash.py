"""Test Order MinHash against a pure-Python reference implementation."""

import random
import re
import struct
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql.functions import col, lit
from xxhash import xxh64_intdigest

from tests.helpers import assert_rows_equal, get_executed_plan, make_dataframe
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text
from wardlake.llm.order_minhash import (
    CHARACTER_PATTERN,
    OrderMinHash,
    with_fingerprints,
)


def spark_hash(*parts: bytes) -> int:
    """Compute Spark's multi-column xxhash64 as an unsigned integer, seeding each hash with the previous one."""
    value = 42
    for part in parts:
        value = xxh64_intdigest(part, value)
    return value


def reference_fingerprint(text: str | None, scheme: OrderMinHash) -> str:
    tokens = re.findall(scheme.token, text or "", re.ASCII)
    occurrences = Counter()
    kmers = []
    for position in range(max(len(tokens) - scheme.k + 1, 1)):
        kmer = (
            spark_hash(
                struct.pack("<i", scheme.seed),
                *map(str.encode, tokens[position : position + scheme.k]),
            )
            >> 32
        )
        occurrence_hash = (
            spark_hash(
                struct.pack("<Q", kmer << 32), struct.pack("<i", occurrences[kmer])
            )
            >> 32
        )
        kmers.append(occurrence_hash if occurrences[kmer] else kmer)
        occurrences[kmer] += 1
    tuple_hashes = []
    for tuple_index in range(scheme.tuples):
        origin = (tuple_index << 32) // scheme.tuples + (1 << 31)
        ranked = sorted(
            ((kmer - origin) % (1 << 32), position)
            for position, kmer in enumerate(kmers)
        )
        selected_kmers = (
            kmers[position]
            for position in sorted(
                position for _, position in ranked[: scheme.tuple_size]
            )
        )
        tuple_hashes.append(
            spark_hash(
                struct.pack("<i", tuple_index),
                *(struct.pack("<Q", kmer << 32) for kmer in selected_kmers),
            )
            >> 48
        )
    return "".join(f"{tuple_hash:04X}" for tuple_hash in tuple_hashes)


@pytest.mark.parametrize(
    "scheme",
    [OrderMinHash(tuples=16), OrderMinHash(4, 3, 3, CHARACTER_PATTERN, seed=7)],
)
def test_fingerprints_match_reference(spark, scheme):
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(generate_text(seed, seed, "ab") for seed in range(70)),
        (0, "again " * 5000),
    ]
    result = with_fingerprints(documents(spark, rows), scheme).select(
        "doc_id", "fingerprint"
    )
    assert_rows_equal(
        result, [(doc_id, reference_fingerprint(text, scheme)) for doc_id, text in rows]
    )


def test_similarity_decreases_with_edits_reordering_and_repetition(spark):
    scheme = OrderMinHash()
    rng = random.Random(0)
    rows = []
    for words in (generate_text(seed, 400).split() for seed in range(20)):
        variants = {
            "same": words,
            "few edits": [word if rng.random() > 0.02 else "edit" for word in words],
            "many edits": [word if rng.random() > 0.2 else "edit" for word in words],
            "halves swapped": words[200:] + words[:200],
            "said twice": words * 2,
            "unrelated": generate_text(rng.random(), 400).split(),
        }
        rows += [
            (kind, " ".join(words), " ".join(variant_words))
            for kind, variant_words in variants.items()
        ]
    similarity = scheme.likeness(
        scheme.fingerprint("text"), scheme.fingerprint("other")
    )
    scores = (
        make_dataframe(spark, rows, "kind string, text string, other string")
        .select("kind", similarity)
        .collect()
    )
    actual = {
        kind: mean(score for row_kind, score in scores if row_kind == kind)
        for kind in variants
    }
    expected = {
        "same": 1,
        "few edits": 0.92,
        "many edits": 0.47,
        "halves swapped": 0.71,
        "said twice": 0.5,
        "unrelated": 0,
    }
    assert actual == pytest.approx(expected, abs=0.06) and actual["same"] == 1


def test_fingerprinting_requires_no_python_udf_or_shuffle(spark, no_docs):
    docs = spark.range(3).select(
        col("id").cast("string").alias("text"), lit(0).alias("fingerprint")
    )
    assert not re.search(
        "Python|Arrow|Pandas|Exchange", get_executed_plan(with_fingerprints(docs))
    )
    assert with_fingerprints(docs).dtypes == [
        ("text", "string"),
        ("fingerprint", "string"),
    ]
    assert with_fingerprints(no_docs).isEmpty()
