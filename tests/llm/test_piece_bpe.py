"""Test the vectorised SentencePiece codec against the reference library, using synthetic and random texts."""

import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.helpers import assert_rows_equal, make_dataframe, run_sql
from tests.llm.samples import EDGE_CASE_ROWS, generate_text
from wardlake.llm import jobs, piece_bpe
from wardlake.llm.tokens import vocabulary_path

FRAGMENTS = [
    " ",
    "  ",
    " " * 15,
    "▁",
    "\n",
    "\r",
    "\t",
    ";",
    "the",
    "ing",
    "a",
    "aa",
    "é",
    "明",
    "😀",
    "\x00",
    "<s>",
    "<0x41>",
    "==",
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=vocabulary_path(jobs.SENTENCEPIECE_MODEL))


@pytest.fixture(scope="module")
def model(spark):
    return piece_bpe.load_piece_model(spark, vocabulary_path(jobs.SENTENCEPIECE_MODEL))


@pytest.fixture(scope="module")
def codec(model):
    return piece_bpe.PieceCodec(model)


def assert_matches_library(codec, library, texts: list[str]) -> None:
    expected = [
        {"token_ids": ids, "decoded": library.decode(ids)}
        for ids in map(library.encode, texts)
    ]
    assert codec.round_trip(pa.array(texts, pa.string())).to_pylist() == expected


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
    )
)
def test_round_trip_matches_library_for_arbitrary_texts(codec, library, texts):
    assert_matches_library(codec, library, texts)


def test_merges_match_library_for_runs_of_any_length(codec, library):
    runs = [
        char * count + suffix
        for char in " a="
        for count in [*range(40), 255, 256, 257, 50_000]
        for suffix in ("", "x")
    ]
    assert_matches_library(
        codec,
        library,
        [*runs, generate_text(1, 20_000).replace(" ", ""), "明天" * 10_000],
    )


def test_decode_matches_library_for_arbitrary_ids(codec, library):
    rng = random.Random(0)
    special_ids = [
        0,
        1,
        2,
        library.piece_to_id("▁"),
        library.piece_to_id("▁▁"),
        3 + ord(" "),
    ]
    id_pools = [special_ids, range(3, 259), range(3 + 0x80, 3 + 0xF5), range(32_000)]
    sequences = [
        [rng.choice(rng.choice(id_pools)) for _ in range(rng.randrange(8))]
        for _ in range(5000)
    ]
    assert codec.decode(pa.array(sequences)).to_pylist() == [
        library.decode(ids) for ids in sequences
    ]
    with pytest.raises(ValueError):
        codec.decode(pa.array([[32_000]]))


def test_edge_case_rows_round_trip(spark, odd_docs, no_docs, model, library):
    decoded = piece_bpe.decode(piece_bpe.encode(odd_docs, model), model).select(
        "doc_id", "token_ids", "decoded", "row"
    )
    assert_rows_equal(
        decoded,
        [
            (doc_id, tuple(library.encode(text or "")), text or "", "theirs")
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )
    assert_rows_equal(
        piece_bpe.decode(
            make_dataframe(spark, [(None,)], "token_ids array<int>"), model
        ),
        [(None, "")],
    )
    assert piece_bpe.round_trip(no_docs, model).isEmpty()


def test_round_trip_job_digests_match_library(spark, data_dir, library):
    def compute_count_and_digests(ids: list[int]) -> tuple:
        texts = ",".join(map(str, ids)), library.decode(ids)
        return len(ids), *(hashlib.sha256(text.encode()).hexdigest() for text in texts)

    docs = run_sql(data_dir, "FROM documents").to_pylist()
    expected = [
        (doc["doc_id"], *compute_count_and_digests(library.encode(doc["text"])))
        for doc in docs
    ]
    assert_rows_equal(jobs.sentencepiece_round_trip(spark, data_dir), expected)
