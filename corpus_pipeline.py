"""Turn raw documents into training sequences: filter by toxicity and language, deduplicate, then pack.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory. All stages except the
last only filter rows and leave every column unchanged. Empty input yields empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from wardlake.llm.exact_dedup import drop_exact_duplicates, remove_whitespace
from wardlake.llm.jobs import join_toxicity_labels, pack_documents
from wardlake.llm.language_id import keep_languages, learn_profiles
from wardlake.llm.near_dedup import drop_near_duplicates
from wardlake.llm.toxicity import drop_toxic, train_toxicity
from wardlake.sources.datasets import read_table
from wardlake.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on `labels.toxic`.

    Null and empty texts are kept. If there are no usable labels, all rows are kept.
    """
    return drop_toxic(
        docs,
        train_toxicity(join_toxicity_labels(docs, read_table(spark, sf_dir, "labels"))),
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that match a language profile learned from the `lang` labels.

    Null texts and texts without letters are dropped. If there are no labels, all rows are kept.
    """
    return keep_languages(docs, learn_profiles(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace and treating null as empty.

    Keeps the longest text in each group, breaking ties by smallest ID.
    """
    return drop_exact_duplicates(docs, remove_whitespace("text"), length("text"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest ID in each connected component.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 0.8.
    Texts without words are kept.
    """
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize, split and pack documents into 2048-token sequences. Null or empty text yields only the EOS token."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
