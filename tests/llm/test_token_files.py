"""Test bit-packed token files and the document encoder."""

import struct
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.helpers import assert_rows_equal, run_sql
from tests.llm.samples import EDGE_CASE_ROWS, documents, nulls_last, generate_text
from wardlake.llm import jobs
from wardlake.llm.token_files import TokenFiles, pack_ids, unpack_ids, write_token_files
from wardlake.llm.tokens import DocumentEncoder, Vocabulary, vocabulary_path
from wardlake.llm.words import WordCache

FRAGMENTS = [
    "Word",
    "J",
    "\x7f",
    ",",
    " ",
    "\n",
    "\x1c",
    "\x85",
    " ",
    "́",
    "e",
    "Σ",
    "'s",
    "'",
    "1",
    ".",
    "<|endoftext|>",
]


@pytest.mark.parametrize("bits", [1, 3, 8, 15, 16, 17, 31])
def test_ids_pack_to_exact_bit_width_and_unpack_from_offset(bits):
    ids = np.random.default_rng(bits).integers(1 << bits, size=70_001)
    packed = pack_ids(ids, bits)
    assert len(packed) == -(-len(ids) * bits // 8)
    assert int.from_bytes(packed[:bits], "little") == sum(
        int(token_id) << bits * i for i, token_id in enumerate(ids[:8])
    )
    assert np.array_equal(unpack_ids(packed, bits, len(ids) - 5, 5 * bits), ids[5:])
    with pytest.raises(ValueError):
        pack_ids(np.array([1 << bits]), bits)


@pytest.fixture(scope="module", params=[jobs.WORD_VOCABULARY, "byte_bpe_50k.json"])
def encoders(request):
    tokenizer = Tokenizer.from_file(vocabulary_path(request.param))
    return tokenizer, DocumentEncoder(tokenizer.to_str(), 1)


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    tokenizer, encoder = encoders
    ids, offsets = encoder(pa.array(texts))
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
    ] == expected


def test_word_cache_stays_correct_after_overflow():
    cache = WordCache(pc.utf8_upper, pa.string(), max_bytes=2000)
    for words in (generate_text(seed % 3, 300).split() for seed in range(6)):
        assert cache(pa.array(words)).to_pylist() == [word.upper() for word in words]


def test_edge_case_documents_are_stored_in_order_and_support_span_reads(
    odd_docs, vocabulary, library_ids, tmp_path
):
    files = write_token_files(
        odd_docs,
        str(tmp_path),
        Vocabulary(vocabulary.definition, end_id=70_000),
        file_bytes=1,
    )
    rows = files.read_documents().orderBy("start").collect()
    assert [row.doc_id for row in rows] == sorted(
        (doc_id for doc_id, _ in EDGE_CASE_ROWS), key=nulls_last
    )
    expected = [
        (doc_id, (*library_ids(text)[:-1], 70_000)) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(files.read_documents().select("doc_id", "token_ids"), expected)
    stream = [token_id for row in rows for token_id in row.token_ids]
    assert [row.start for row in rows] == [
        sum(row.n_tokens for row in rows[:i]) for i in range(len(rows))
    ]
    assert (
        0
        <= sum(path.stat().st_size for path in (tmp_path / "tokens").iterdir())
        - len(stream) * 17 / 8
        < 5
    )
    for start, count in ((3, 50), (99_999, 2), (len(stream) - 20, 100)):
        span = (
            TokenFiles.open(odd_docs.sparkSession, str(tmp_path))
            .read_span(start, count)
            .orderBy("start")
            .collect()
        )
        assert [token_id for row in span for token_id in row.token_ids] == stream[
            start : start + count
        ]


def test_corruption_is_detected_and_does_not_affect_other_documents(
    spark, vocabulary, tmp_path
):
    files = write_token_files(
        documents(spark, [(1, "one"), (2, "two")]), str(tmp_path), vocabulary
    )
    with min((tmp_path / "tokens").iterdir()).open("r+b") as file:
        file.write(b"\xff")
    assert files.read_documents(files.index().filter("doc_id = 2")).count() == 1
    with pytest.raises(PythonException, match="damaged"):
        files.read_documents().collect()


def test_empty_input_produces_empty_index(no_docs, vocabulary, tmp_path):
    assert (
        write_token_files(no_docs, str(tmp_path), vocabulary).read_documents().isEmpty()
    )


def test_round_trip_job_matches_library(scattered, data_dir, library_ids):
    expected, start = [], 0
    for doc in run_sql(data_dir, "FROM documents ORDER BY doc_id").to_pylist():
        ids = library_ids(doc["text"])
        expected.append(
            (
                doc["doc_id"],
                start,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
            )
        )
        start += len(ids)
    assert_rows_equal(jobs.token_file_round_trip(scattered, data_dir), expected)
