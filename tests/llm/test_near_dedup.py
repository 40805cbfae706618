"""Test b-bit MinHash against brute-force pairwise comparison, using synthetic texts with deliberate edits."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, sign

from tests.helpers import assert_rows_equal, make_dataframe, run_sql
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    nulls_last,
    generate_text,
)
from wardlake.llm import jobs, links
from wardlake.llm.minhash import MinHashScheme
from wardlake.llm.near_dedup import drop_near_duplicates, find_near_duplicates


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def reference_near_dedup(rows, threshold_pct: int) -> list[tuple]:
    rows = sorted(rows, key=lambda row: nulls_last(row[0]))
    shingle_sets, roots = [shingles(text) for _, text in rows], list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if shingle_sets[i] and 100 * len(
            shingle_sets[i] & shingle_sets[j]
        ) >= threshold_pct * len(shingle_sets[i] | shingle_sets[j]):
            low, high = sorted((roots[i], roots[j]))
            roots = [low if root == high else root for root in roots]
    return [
        (row[0], len(shingle_sets[index]), rows[roots[index]][0], roots[index] == index)
        for index, row in enumerate(rows)
    ]


def run_near_dedup(docs, threshold_pct: int, **options):
    return find_near_duplicates(
        docs, MinHashScheme(threshold_pct / 100), **options
    ).drop("component_size", "text_key")


def variant(words: list[str], rng: random.Random, num_edits: int) -> list[str]:
    edit_indices = rng.sample(range(len(words)), num_edits)
    return [
        f"x{rng.random()}" if index in edit_indices else word
        for index, word in enumerate(words)
    ]


def test_near_threshold_clusters_match_reference_with_small_tiles(scattered):
    rng = random.Random(0)
    variants = [generate_text(1, 150).split()]
    for _ in range(250):
        variants.append(
            variant(rng.choice(variants), rng, rng.choice([0, 1, 2, 3, 3, 4]))
        )
    boilerplate = [
        f"{generate_text(2, 60)} {generate_text(seed, 8)}" for seed in range(40)
    ]
    rows = list(
        zip(
            rng.sample(range(1000), 291),
            [*map(" ".join, variants), *boilerplate],
            strict=True,
        )
    )
    expected = reference_near_dedup(rows, 85)
    assert 80 < sum(is_kept for *_, is_kept in expected) < 200
    assert_rows_equal(
        run_near_dedup(documents(scattered, rows), 85, block_nodes=16), expected
    )


def test_edge_cases_and_pairs_at_threshold_match_reference(spark):
    words = generate_text(3, 24).split()
    other_words = generate_text(4, 24).split()
    boundary_texts = [
        " ".join(tokens)
        for tokens in (words, words[:21], other_words, other_words[:20])
    ]
    texts = [
        *boundary_texts,
        "A Repeated\tROW",
        "É",
        "é",
        "a repeated row",
        f"{LONG_TEXT} and more",
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 10)]
    assert_rows_equal(
        run_near_dedup(documents(spark, rows), 85), reference_near_dedup(rows, 85)
    )


def test_drop_near_duplicates_keeps_one_full_row_per_component(spark, no_docs):
    expected = [
        row for index, row in enumerate(EDGE_CASE_ROWS) if index not in (7, 9, 13)
    ]
    assert_rows_equal(
        drop_near_duplicates(documents(spark, EDGE_CASE_ROWS)),
        documents(spark, expected),
    )
    assert drop_near_duplicates(no_docs).isEmpty()


@pytest.mark.parametrize(
    "scheme", [MinHashScheme(), MinHashScheme(bands=20, rows=5, bits=1)]
)
def test_corrected_jaccard_estimates_are_unbiased_and_match_in_spark_and_numpy(
    spark, scheme
):
    rng = random.Random(0)
    words = generate_text(5, 300).split()
    texts = [" ".join(variant(words, rng, num_edits)) for num_edits in range(120)]
    signatures = scheme.sketch(pa.array(texts)).field("signature").to_pylist()
    estimates = scheme.estimates(np.array(signatures[0]), np.array(signatures).T)
    errors = estimates - [
        len(shingle_set & shingles(texts[0])) / len(shingle_set | shingles(texts[0]))
        for shingle_set in map(shingles, texts)
    ]
    assert abs(errors.mean()) < 0.03 and errors.std() < 0.11
    pairs = make_dataframe(
        spark,
        [(signatures[0], signature) for signature in signatures],
        "ours array<bigint>, theirs array<bigint>",
    )
    assert [
        row[0]
        for row in pairs.select(scheme.estimate(pairs.ours, pairs.theirs)).collect()
    ] == pytest.approx(estimates)


def test_connected_components_are_independent_of_edge_partitioning(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        sorted(pair, reverse=True) for pair in zip(chain, chain[1:], strict=False)
    ] + [(51, 50)]
    for edges_per_task in (20, 100):
        result = links.components(
            make_dataframe(spark, edges, links.EDGES_SCHEMA), edges_per_task
        )
        assert_rows_equal(result, [*((node, 0) for node in range(1, 40)), (51, 50)])


def test_large_component_paired_with_singleton_is_tiled_without_replication(spark):
    members = spark.range(3000).select(
        col("id").alias("node"), lit(0).alias("group"), sign("id").alias("component")
    )
    tile_sizes = [
        tile["count"]
        for tile in links._build_block_pairs(members, lit(1), 100)
        .groupBy("tile")
        .count()
        .collect()
    ]
    assert sum(tile_sizes) == 2999 + 30 and max(tile_sizes) < 150


def test_job_matches_reference_sql(spark, data_dir):
    assert_rows_equal(
        jobs.near_duplicates(spark, data_dir),
        run_sql(data_dir, jobs.NEAR_DUPLICATES_SQL),
    )
