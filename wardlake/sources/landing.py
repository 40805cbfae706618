"""Read CSV files as lines of text, with source file metadata for each line."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    min_by,
    monotonically_increasing_id,
    size,
    struct,
)

from wardlake.functions import csv
from wardlake.functions.provenance import FILE_METADATA_SCHEMA, FILE_PATH
from wardlake.operators.frames import cached
from wardlake.sources.file_streams import stream_reader
from wardlake.sources.scratch import materialized
from wardlake.sources.storage import Location


class UnreadableFilesError(RuntimeError):
    """Raised when landing files have names that Spark's file sources ignore."""


def entity_folder(
    spark: SparkSession, landing_root: str, entity: str, sub_path: str | None = None
) -> Location:
    """Return an entity's landing folder, which may not exist yet. An empty `sub_path` is treated as None."""
    root = Location(spark, landing_root)
    if sub_path := (sub_path or "").strip("/"):
        root /= sub_path
    if not root.exists():
        raise FileNotFoundError(f"There is no landing area at {root}.")
    return root / entity


def stream_lines(folder: Location) -> DataFrame:
    """Stream the lines of new CSV files in the folder as `file_metadata`, `ingest_time` and `value`."""
    if hidden_files := folder.names_matching("[_.]*.csv"):
        raise UnreadableFilesError(
            f"Spark skips names that start with _ or a dot. Rename {hidden_files} in {folder}."
        )
    reader = stream_reader(folder.spark).options(
        recursiveFileLookup="true", pathGlobFilter="*.csv"
    )
    metadata = struct(*(f"_metadata.{name}" for name in FILE_METADATA_SCHEMA.names))
    lines = reader.text(folder.as_pattern())
    return lines.select(
        metadata.alias("file_metadata"),
        current_timestamp().alias("ingest_time"),
        "value",
    )


@contextmanager
def split_batch(batch: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Parse and materialize a `stream_lines` micro-batch, for loads that make several passes over it.

    Yields two DataFrames: the lines with their `file`, `fields` and `width`, and each file's first line as `header`.
    """
    indexed_lines = batch.withColumns(
        {"file": col(FILE_PATH), "position": monotonically_increasing_id()}
    )
    parsed_lines = indexed_lines.withColumn("fields", csv.split_fields(col("value")))
    with materialized(parsed_lines.withColumn("width", size("fields"))) as lines:
        first_blocks = lines.filter("file_metadata.file_block_start = 0")
        with cached(
            first_blocks.groupBy("file").agg(
                min_by("value", "position").alias("header")
            )
        ) as headers:
            yield lines, headers
