"""Synthetic test documents that cover edge cases."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import make_dataframe

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "doc",
    "text_key",
    "kept",
    "score",
    "draw",
    "position",
    "content",
    "node",
    "size",
    "length",
    "a.b",
)


def generate_text(
    seed: int, num_words: int, alphabet: str = "aeioubcdfgklmnprst"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


LONG_TEXT = generate_text(0, 60_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (4, "12 34 !?"),
    (5, "Zoë's İstanbul ΟΔΟΣ 明天 😀 é \x00 <|endoftext|>"),
    (6, LONG_TEXT),
    (7, "a repeated row"),
    (7, "a repeated row"),
    (7, "another text under the same id"),
    (None, "a repeated row"),
    (None, "no id"),
    (None, None),
    (-(2**63), "the least id"),
    (2**63 - 1, "the  least id"),
]


def documents(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, adding a constant column for each of `CONFLICTING_COLUMNS`."""
    df = make_dataframe(spark, rows, "doc_id bigint, text string").repartition(
        num_partitions
    )
    return df.select("*", *(lit("theirs").alias(name) for name in CONFLICTING_COLUMNS))


def nulls_last(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id
