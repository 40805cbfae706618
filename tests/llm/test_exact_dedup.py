"""Test merge-tree exact deduplication against a dictionary-based reference implementation."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import length

from tests.helpers import assert_rows_equal, run_sql
from tests.llm.samples import EDGE_CASE_ROWS, documents, nulls_last
from wardlake.llm import exact_dedup, jobs
from wardlake.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    remove_whitespace,
)


def reference_exact_dedup(rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda row: (-len(row[1] or ""), nulls_last(row[0]))
    ):
        groups[
            hashlib.sha256(b"".join((text or "").encode().split())).hexdigest()
        ].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), not rank, digest)
        for digest, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    ]


def find_duplicates_ignoring_whitespace(docs, **options):
    return find_exact_duplicates(
        docs, remove_whitespace("text"), length("text"), **options
    ).drop("text_key")


@pytest.mark.parametrize("fan_in", [2, 3, 8])
def test_merge_tree_matches_reference_for_each_fan_in(scattered, monkeypatch, fan_in):
    monkeypatch.setattr(exact_dedup, "ROWS_PER_RUN", 64)
    rng = random.Random(fan_in)
    texts = (
        rng.choice(["hot", f"t {rng.randrange(900)}", f"t{rng.randrange(900)}"])
        + " " * rng.randrange(3)
        for _ in range(1500)
    )
    rows = list(zip(rng.sample(range(-5000, 5000), 1500), texts, strict=True))
    assert_rows_equal(
        find_duplicates_ignoring_whitespace(documents(scattered, rows), fan_in=fan_in),
        reference_exact_dedup(rows),
    )


def test_edge_cases_deduplicate_to_one_row_per_text(odd_docs, no_docs):
    assert_rows_equal(
        find_duplicates_ignoring_whitespace(odd_docs),
        reference_exact_dedup(EDGE_CASE_ROWS),
    )
    expected = [EDGE_CASE_ROWS[index] for index in (0, 2, 3, 4, 5, 6, 8, 10, 12, 13)]
    assert_rows_equal(
        drop_exact_duplicates(odd_docs), documents(odd_docs.sparkSession, expected)
    )
    assert drop_exact_duplicates(no_docs).isEmpty()


def test_merge_raises_on_hash_collision():
    entries = np.ones(2, exact_dedup._ENTRY_DTYPE)
    entries["witness"] = [1, 2]
    with pytest.raises(ValueError, match="different texts"):
        exact_dedup._merge_sorted_runs(entries)


def test_job_matches_reference_sql(spark, data_dir):
    assert_rows_equal(
        jobs.exact_duplicates(spark, data_dir),
        run_sql(data_dir, jobs.EXACT_DUPLICATES_SQL),
    )
