"""Jobs that run the operators on a directory's `documents`, `labels` and `pages` tables and return audit reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    equal_null,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from wardlake.llm import language_id, packing, piece_bpe, toxicity
from wardlake.llm.exact_dedup import find_exact_duplicates, remove_whitespace
from wardlake.llm.minhash import MinHashScheme
from wardlake.llm.near_dedup import find_near_duplicates
from wardlake.llm.rows import text_or_empty
from wardlake.llm.sharding import assign_shards
from wardlake.llm.token_files import write_token_files
from wardlake.llm.tokens import Vocabulary, vocabulary_path
from wardlake.llm.warc import write_warc
from wardlake.operators.joins import broadcast_if_small, lookup
from wardlake.sources.datasets import read_table
from wardlake.sources.scratch import folder_or_scratch, materialize

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
WORD_VOCABULARY = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def _fold_id(num_folds: int) -> Column:
    """Assign each row to a fold by hashing its `doc_id`. A null id gives a null fold."""
    return crc32(col("doc_id").cast("string")) % num_folds


def join_toxicity_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the `text` and `toxic` label of each labelled document. Conflicting labels resolve to toxic."""
    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    return lookup(
        docs.select("doc_id", "text"),
        broadcast_if_small(materialize(doc_labels)),
        ["doc_id"],
        "inner",
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's position and token id checksum."""
    vocabulary = Vocabulary.load(
        docs.sparkSession, vocabulary_path(WORD_VOCABULARY, tokenizer_dir), EOS_TOKEN_ID
    )
    limits = packing.SequenceLimits()
    chunks = packing.split_documents(docs, vocabulary, limits).drop(
        "token_ids", "loss_mask"
    )
    packed = packing.assign_sequences(chunks, limits)
    return packed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read back each record's metadata."""
    archive = write_warc(
        read_table(spark, data_dir, "pages"), folder_or_scratch(spark, output_root).uri
    )
    records = archive.read_records()
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third of the documents are `held_out` from profile training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold_id(3) == 1
    predictions = language_id.identify_languages(
        docs, language_id.learn_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.eqNullSafe(True).alias("held_out"), "lang_pred", "score"
    )


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    model = piece_bpe.load_piece_model(
        spark, vocabulary_path(SENTENCEPIECE_MODEL, tokenizer_dir)
    )
    return piece_bpe.round_trip(read_table(spark, data_dir, "documents"), model).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def mixed_shards(
    spark: SparkSession, data_dir: str, shards: int = 8, seed: int = 0
) -> DataFrame:
    """Return each document's shard and slot. Shards have equal row counts, so adding one rebalances all of them."""
    text = text_or_empty("text")
    doc_stats = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (octet_length(text).cast("bigint") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    sharded = assign_shards(doc_stats, shards, seed)
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard, "source"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the duplicate to keep, ignoring whitespace. Prefer the longest, then the smallest id."""
    docs = read_table(spark, data_dir, "documents")
    return find_exact_duplicates(docs, remove_whitespace("text"), length("text")).drop(
        "text_key"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return every document chunk with its position in a training sequence."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_dir)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. One fifth of the documents are `held_out` from model training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold_id(5) == 0
    model = toxicity.train_toxicity(
        join_toxicity_labels(
            docs, read_table(spark, data_dir, "labels").filter(~held_out)
        )
    )
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out.eqNullSafe(True).alias("held_out"), "score", "predicted"
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Map each document to the smallest id in its connected component of near duplicates."""
    clusters = find_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHashScheme(threshold)
    )
    return clusters.select(
        "doc_id",
        "n_shingles",
        "component_id",
        equal_null("doc_id", "component_id").alias("kept"),
    )


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as packed token ids, then read back each one's position, length and checksum."""
    vocabulary = Vocabulary.load(
        spark, vocabulary_path(WORD_VOCABULARY, tokenizer_dir), EOS_TOKEN_ID
    )
    output_uri = folder_or_scratch(spark, output_root).uri
    files = write_token_files(
        read_table(spark, data_dir, "documents"), output_uri, vocabulary
    )
    return files.read_documents().drop("token_ids")


# DuckDB reference queries that the tests compare the two deduplication jobs against.
EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER best_first AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER best_first = 1 AS kept, text_sha256
FROM digests
WINDOW best_first AS (PARTITION BY text_sha256 ORDER BY code_points DESC, doc_id NULLS LAST)
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[first:first + 4], ' ') AS shingle
    FROM worded, unnest(range(1, greatest(len(words) - 3, 2))) AS starts(first)
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT ours.doc_id AS one, theirs.doc_id AS other, count(*) AS common
    FROM shingles ours JOIN shingles theirs USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes ours ON ours.doc_id = one JOIN sizes theirs ON theirs.doc_id = other
    WHERE 100 * common >= 85 * (ours.n_shingles + theirs.n_shingles - common)
), reached AS (
    SELECT doc_id, doc_id AS member FROM sizes
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = member
)
SELECT doc_id, n_shingles, min(member) AS component_id, doc_id = min(member) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""
