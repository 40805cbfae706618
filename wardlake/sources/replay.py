"""Replay stored tables as a sequence of deliveries, to backfill or test an incremental load.

Every row is delivered exactly once and unchanged. Each replay function yields after a delivery, so that
the caller can run an update before the next one. A later replay into the same lake delivers only the rows
added to the table since the previous replay.
"""

import json
from collections.abc import Collection, Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    current_timestamp,
    lit,
    percentile_approx,
    struct,
    substring_index,
    unix_millis,
    when,
)

from wardlake.functions import draws, paths
from wardlake.functions.provenance import FILE_METADATA_SCHEMA
from wardlake.operators.frames import union_all
from wardlake.sources.datasets import find_parquet_path, read_table
from wardlake.sources.file_streams import stream_reader
from wardlake.sources.files import write_files
from wardlake.sources.storage import Location
from wardlake.sources.stores import store_for_folder
from wardlake.sources.tables import Lake

_REPLAY_FOLDER = "_replay"


def replay_splits(
    lake: Lake,
    data_dir: str,
    name: str,
    split_filters: Sequence[Column],
    schedule: Iterable[Collection[int]] | None = None,
) -> Iterator[DataFrame]:
    """Yield a stream of a table for each step in `schedule`, which lists the indices of that step's active splits.

    By default, each step adds one split. Every split is a separate streaming source over the table's
    files, so no data is copied, and the consuming query checkpoints its progress per split and file.
    """
    reader = stream_reader(lake.spark).schema(
        read_table(lake.spark, data_dir, name).schema
    )
    if path := find_parquet_path(lake.spark, data_dir, name):
        location = Location(lake.spark, path)
        pattern, reader = location.as_pattern(), (
            reader.option("basePath", path) if location.is_folder() else reader
        )
    else:
        pattern = Lake(lake.spark, data_dir).table(name).batch_pattern()
    empty_source = (lake.root / _REPLAY_FOLDER / "nothing").as_pattern()
    for active_splits in schedule or (
        range(step + 1) for step in range(len(split_filters))
    ):
        sources = (
            pattern if index in active_splits else empty_source
            for index in range(len(split_filters))
        )
        yield union_all(
            reader.parquet(source).filter(condition)
            for source, condition in zip(sources, split_filters, strict=True)
        )


def replay_table(
    lake: Lake,
    data_dir: str,
    name: str,
    in_order_of: str | None = None,
    deliveries: int = 3,
) -> Iterator[DataFrame]:
    """Yield one stream per delivery, each adding a roughly equal split of the table's rows.

    If `in_order_of` names a numeric or timestamp column, splits are ranges of it. Otherwise rows are assigned
    round-robin, so that versions and duplicates of a row arrive in different batches and out of order.
    """
    if in_order_of is None:
        delivery_index = col("_metadata.row_index") % deliveries
    else:
        boundaries = _get_split_boundaries(
            lake, data_dir, name, in_order_of, deliveries
        )
        delivery_index = sum(
            (
                when(col(in_order_of).cast("double") > boundary, 1).otherwise(0)
                for boundary in boundaries
            ),
            lit(0),
        )
    return replay_splits(
        lake, data_dir, name, [delivery_index == index for index in range(deliveries)]
    )


def _get_split_boundaries(
    lake: Lake, data_dir: str, name: str, column: str, deliveries: int
) -> list[float]:
    """Return the split boundaries, persisted in the lake because its checkpoints are valid only for the same splits."""
    boundaries_file = lake.root / _REPLAY_FOLDER / f"{name}-{column}-{deliveries}.json"
    if not boundaries_file.exists():
        probabilities = [index / deliveries for index in range(1, deliveries + 1)]
        order_col = col(column).cast("double")
        quantiles_df = read_table(lake.spark, data_dir, name).agg(
            percentile_approx(order_col, probabilities, 100)
        )
        temp_file = (lake.root / _REPLAY_FOLDER).draft()
        temp_file.write_bytes(json.dumps((quantiles_df.first()[0] or [])[:-1]).encode())
        temp_file.publish_as(boundaries_file)
    return json.loads(boundaries_file.read_text())


def replay_landing(lines: DataFrame, lake: Lake, deliveries: int = 2) -> Iterator[str]:
    """Restore archived runs in batches, regardless of their timestamps, and yield the landing root after each."""
    volume = lake.root / _REPLAY_FOLDER
    (volume / paths.LANDING_DIR).make_folder()
    delivery_index = draws.between(
        0, deliveries - 1, draws.uniform(0, "delivery", "run_name")
    )
    for index in range(deliveries):
        _restore_files(
            lines.filter(delivery_index == index),
            paths.landing_path("run_name", "entity"),
            volume,
        )
        yield (volume / paths.LANDING_DIR).uri


def restore_run_folders(lines: DataFrame, volume: Location) -> None:
    """Restore archived lines to the raw area of a volume, in the exporter's original layout."""
    file_path = paths.run_path(paths.RAW_DIR, "run_name", concat("entity", lit(".csv")))
    write_files(lines.withColumn("file_path", file_path), volume)


def _restore_files(lines: DataFrame, file_path: Column, volume: Location) -> None:
    """Write files with their archived modification times, which loads use to order versions.

    On unmounted storage, only the Hadoop client can set these times, and it is not available in tasks.
    """
    lines_with_paths = lines.withColumn("file_path", file_path)
    write_files(lines_with_paths, volume)
    if not store_for_folder(volume).keeps_times:
        file_times = lines_with_paths.filter("line_no = 1").select(
            "file_path", unix_millis("file_time")
        )
        for path, millis in file_times.toLocalIterator():
            (volume / path).set_modified(millis)


def as_bronze(lines: DataFrame) -> DataFrame:
    """Convert archived lines to the bronze table schema. The archive records no sizes, so those fields are null."""
    path = paths.landing_path("run_name", "entity")
    null_col = lit(None)
    metadata = struct(
        path, substring_index(path, "/", -1), null_col, null_col, null_col, "file_time"
    )
    return lines.select(
        metadata.cast(FILE_METADATA_SCHEMA).alias("file_metadata"),
        current_timestamp().alias("ingest_time"),
        "value",
    )
