"""Test shard assignment by proportional interleaving of sources."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, array_repeat, flatten, lit, posexplode

from tests.helpers import assert_rows_equal, save_tables
from tests.llm.samples import EDGE_CASE_ROWS
from wardlake.llm import jobs
from wardlake.llm.sharding import assign_shards, write_shards

SOURCE_COUNTS = {"hot": 400, "b": 333, None: 201, "c": 64, "d": 5}


@pytest.fixture
def corpus(scattered):
    sources = flatten(
        array(
            *(array_repeat(lit(name), count) for name, count in SOURCE_COUNTS.items())
        )
    )
    return scattered.range(1).select(posexplode(sources).alias("doc_id", "source"))


def assert_balanced_and_contiguous(rows, num_shards: int) -> None:
    sizes = Counter(dict.fromkeys(range(num_shards), 0))
    sizes.update(row.shard for row in rows)
    assert len(sizes) == num_shards and max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted((row.shard, row.slot) for row in rows) == [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]


def test_shards_and_their_prefixes_preserve_source_proportions(corpus):
    rows = assign_shards(corpus, 8).collect()
    assert sorted(row.doc_id for row in rows) == list(range(1003))
    assert_balanced_and_contiguous(rows, 8)
    for shard in range(8):
        for length in (20, 125):
            prefix_counts = Counter(
                row.source for row in rows if row.shard == shard and row.slot < length
            )
            assert all(
                abs(prefix_counts[source] - count * length / 1003) < 2
                for source, count in SOURCE_COUNTS.items()
            )


def test_order_depends_on_seed_not_partitioning(corpus):
    assigned = assign_shards(corpus, 3)
    assert_rows_equal(assign_shards(corpus.repartition(7), 3), assigned)
    assert assign_shards(corpus, 3, seed=1).intersect(assigned).count() < 50


def test_writes_complete_rows_in_slot_order(odd_docs, tmp_path):
    docs = odd_docs.withColumns(
        {"source": lit(None).cast("string"), "slot": lit("replaced")}
    )
    write_shards(assign_shards(docs, 2), str(tmp_path / "shards"))
    assert_rows_equal(
        docs.sparkSession.read.parquet(str(tmp_path / "shards")).drop("shard", "slot"),
        docs.drop("slot"),
    )
    files = sorted((tmp_path / "shards/shard=1").glob("part-*"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(7))


def test_job_handles_edge_case_rows_and_fewer_rows_than_shards(
    spark, odd_docs, no_docs, tmp_path
):
    result = jobs.mixed_shards(
        spark,
        save_tables(tmp_path, documents=odd_docs.withColumn("source", lit("s"))),
        shards=20,
    )
    contents = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS]
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content), "rows", None)
        for doc_id, content in contents
    ]
    assert_rows_equal(result.drop("shard", "slot", "source"), expected)
    assert_balanced_and_contiguous(result.collect(), 20)
    assert assign_shards(no_docs, 8, source_column="text").isEmpty()
