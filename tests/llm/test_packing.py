"""Tests for vector bin packing. The instruction examples use synthetic token IDs."""

import random
import struct
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.helpers import assert_rows_equal, make_dataframe, records, run_sql
from tests.llm.samples import EDGE_CASE_ROWS
from wardlake.llm import jobs
from wardlake.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    split_documents,
    split_examples,
    pack_pool,
    assign_sequences,
)

EXAMPLES_SCHEMA = "doc_id bigint, token_ids array<int>, loss_mask array<boolean>"
TIGHT_LIMITS = SequenceLimits(tokens=64, segments=5, loss_tokens=24)


def expected_pieces(rows, encode) -> list[tuple]:
    return [
        (
            doc_id,
            start,
            len(piece),
            zlib.crc32(struct.pack(f"<{len(piece)}I", *piece)),
            len(token_ids),
        )
        for doc_id, token_ids in ((doc_id, encode(text)) for doc_id, text in rows)
        for start, piece in (
            (start, token_ids[start : start + 2048])
            for start in range(0, len(token_ids), 2048)
        )
    ]


def sequence_lengths(assignments) -> list[int]:
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    token_counts = defaultdict(int)
    for sequence_id, offset, length in sorted(
        assignments.select("sequence_id", "offset", "length").collect()
    ):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    return list(token_counts.values())


def test_dot_product_heuristic_pairs_complementary_pieces():
    lengths = np.array([50] * 8)
    loss_tokens = np.array([45] * 4 + [5] * 4)
    sequence_ids, _ = pack_pool(
        lengths, loss_tokens, SequenceLimits(tokens=100, segments=8, loss_tokens=50)
    )
    assert sorted(sequence_ids[:4]) == sorted(sequence_ids[4:]) == [0, 1, 2, 3]
    with pytest.raises(ValueError):
        pack_pool(lengths, loss_tokens, TIGHT_LIMITS)


def test_instruction_examples_are_packed_unsplit_within_all_limits(scattered):
    rng, rows = random.Random(0), []
    for doc_id in range(400):
        prompt_len = rng.choice([0, 1, 30])
        response_len = rng.randint(1, 20)
        rows.append(
            (
                doc_id,
                [doc_id] * (prompt_len + response_len),
                [False] * prompt_len + [True] * response_len,
            )
        )
    examples = make_dataframe(scattered, rows, EXAMPLES_SCHEMA)
    assignments = assign_sequences(
        split_examples(examples, TIGHT_LIMITS), TIGHT_LIMITS, pool_pieces=150
    )
    assert_rows_equal(
        assign_sequences(
            split_examples(examples.repartition(4), TIGHT_LIMITS),
            TIGHT_LIMITS,
            pool_pieces=150,
        ),
        assignments,
    )
    sequences = records(assemble_sequences(assignments, TIGHT_LIMITS, pad_id=-1))
    assert sorted(
        doc_id for sequence in sequences for doc_id in sequence["doc_ids"]
    ) == list(range(400))
    for sequence in sequences:
        token_ids, mask = (
            [
                value
                for doc_id in sequence["doc_ids"]
                for value in rows[doc_id][column_index]
            ]
            for column_index in (1, 2)
        )
        assert sequence["token_ids"] == token_ids + [-1] * (
            64 - len(token_ids)
        ) and sequence["loss_mask"] == mask + [False] * (64 - len(token_ids))
        assert (
            len(token_ids) <= 64 and len(sequence["doc_ids"]) <= 5 and sum(mask) <= 24
        )
    assert len(sequences) <= 1.1 * sum(sum(mask) for _, _, mask in rows) / 24


def test_examples_exceeding_a_limit_are_split(spark):
    rows = [
        (1, [1, 2, 3, 4, 5, 6, 7], [False] * 5),
        (None, [8, None, 9], None),
        (2, [], []),
        (3, None, None),
    ]
    pieces = split_examples(
        make_dataframe(spark, rows, EXAMPLES_SCHEMA),
        SequenceLimits(tokens=4, loss_tokens=1),
    )
    assert_rows_equal(
        pieces.select("doc_id", "start", "token_ids", "loss_tokens"),
        [
            (1, 0, (1, 2, 3, 4), 0),
            (1, 4, (5, 6), 1),
            (1, 6, (7,), 1),
            (None, 0, (8,), 1),
            (None, 1, (9,), 1),
        ],
    )


def test_edge_case_document_tokens_are_packed_exactly_once(
    odd_docs, no_docs, vocabulary, library_ids
):
    pieces = split_documents(odd_docs, vocabulary, SequenceLimits()).withColumns(
        {"offset": lit("replaced"), "row": lit("stays")}
    )
    assignments = assign_sequences(pieces, SequenceLimits())
    assert_rows_equal(
        assignments.select("doc_id", "start", "length", "ids_crc32", "doc_tokens"),
        expected_pieces(EDGE_CASE_ROWS, library_ids),
    )
    assert (
        max(sequence_lengths(assignments)) == 2048
        and assignments.first()["row"] == "stays"
    )
    assert jobs.pack_documents(no_docs).isEmpty()


def test_job_produces_at_most_one_percent_padding(spark, data_dir, library_ids):
    assignments = jobs.packed_sequences(spark, data_dir)
    rows = [
        tuple(doc.values())
        for doc in run_sql(data_dir, "SELECT doc_id, text FROM documents").to_pylist()
    ]
    assert_rows_equal(
        assignments.drop("sequence_id", "offset"), expected_pieces(rows, library_ids)
    )
    lengths = sequence_lengths(assignments)
    assert max(lengths) <= 2048 and sum(lengths) >= 0.99 * 2048 * len(lengths)
