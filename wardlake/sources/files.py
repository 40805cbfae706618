"""List, read, write and copy files by exact name, distributing the work across executors.

Spark's built-in sinks generate their own file names, and its sources skip empty files and some names, so
these jobs use Arrow file systems inside tasks. Paths in the DataFrames are relative to a root. Each output
is a single file regardless of size: parallel tasks stage its parts, and one task concatenates them. Each
file is committed atomically, and existing files are never overwritten.

The supplied modification times are preserved if the root is on a mounted file system. On other storage,
a file's modification time is its write time.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    endswith,
    explode,
    get,
    greatest,
    length,
    lit,
    posexplode_outer,
    sequence,
    shiftleft,
    sort_array,
    struct,
    substr,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from wardlake.functions import paths
from wardlake.operators.frames import literal_rows
from wardlake.operators.joins import broadcast_if_small, lookup
from wardlake.sources import file_tasks
from wardlake.sources.scratch import materialize
from wardlake.sources.storage import Draft, Location
from wardlake.sources.stores import store_for_folder

LINES_PER_PART = 100_000
BYTES_PER_PART = 64 << 20

_PART_BITS = 32

# Pickle the task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(file_tasks)


def _repartition_work(work_df: DataFrame, *key: str) -> DataFrame:
    """Repartition small but expensive rows with an explicit partition count, so that AQE does not coalesce them."""
    return work_df.repartition(
        work_df.sparkSession.sparkContext.defaultParallelism, *key
    )


def list_parts(root: Location, folders: Sequence[str] = ("",)) -> DataFrame:
    """Return a snapshot listing of the files under `folders`, without reading their content.

    One row per physical file: `source` is its path, and `file_path` is the logical file it belongs to.
    """
    schema = from_arrow_schema(file_tasks.LISTING_SCHEMA)
    store = store_for_folder(root)
    folders_df = literal_rows(
        root.spark,
        [{"path": folder, "is_folder": True} for folder in folders],
        schema.toDDL(),
    )
    children = folders_df.mapInArrow(
        partial(file_tasks.list_folders, store, False), schema
    )
    entries = _repartition_work(children, "path").mapInArrow(
        partial(file_tasks.list_folders, store, True), schema
    )
    return materialize(
        entries.where("NOT is_folder").select(
            paths.logical_file_path("path").alias("file_path"),
            col("size").alias("file_size"),
            timestamp_micros("micros").alias("modified_at"),
            col("path").alias("source"),
        )
    )


def group_parts_by_file(parts: DataFrame) -> DataFrame:
    """Aggregate `list_parts` rows into logical files: `file_path`, `file_size`, `modified_at` and non-empty `sources`."""
    return parts.groupBy("file_path").agg(
        F.sum("file_size").alias("file_size"),
        F.max("modified_at").alias("modified_at"),
        sort_array(collect_list(when(col("file_size") > 0, col("source")))).alias(
            "sources"
        ),
        F.max("file_size").alias("largest_source"),
    )


def _read_ranges(ranges: DataFrame, root: Location) -> DataFrame:
    """Read the lines in byte ranges of logical files as `value` and `line_break`, keeping the files' other columns.

    `line_no` increases from 1 within a file, but has a gap at the start of each subsequent `part`.
    """
    work_df = ranges.withColumn("first_source", get("sources", 0)).drop(
        "sources", "largest_source", "file_size"
    )
    schema = StructType(
        [
            *work_df.drop(*file_tasks.RANGE_COLUMNS).schema,
            *StructType.fromDDL("index bigint, text binary"),
        ]
    )
    lines = _repartition_work(work_df, "file_path", "part").mapInArrow(
        partial(file_tasks.read_ranges, store_for_folder(root)), schema
    )
    line_endings = (
        when(endswith("text", lit(ending)), lit(ending)) for ending in (b"\r\n", b"\n")
    )
    lines_with_breaks = lines.withColumn(
        "line_break", coalesce(*line_endings, lit(b""))
    )
    value = substr("text", lit(1), length("text") - length("line_break")).cast("string")
    line_no = shiftleft("part", _PART_BITS) + col("index") + 1
    return lines_with_breaks.withColumns({"value": value, "line_no": line_no}).drop(
        "text", "index"
    )


def _byte_ranges(files: DataFrame, bytes_per_part: int) -> DataFrame:
    """Split `group_parts_by_file` rows into one byte range per `part`. An empty file gets one, with a null `source`."""
    ranges_per_source = greatest(ceil(col("largest_source") / bytes_per_part), lit(1))
    sources = files.select("*", posexplode_outer("sources").alias("place", "source"))
    ranges = sources.withColumn(
        "step", explode(sequence(lit(0), ranges_per_source - 1))
    ).withColumns(
        {
            "part": col("place") * ranges_per_source + col("step"),
            "start": col("step") * bytes_per_part,
            "end": (col("step") + 1) * bytes_per_part,
        }
    )
    return ranges.drop("place", "step")


def _read_lines(files: DataFrame, root: Location, bytes_per_part: int) -> DataFrame:
    return _read_ranges(
        _byte_ranges(files, bytes_per_part).where("source IS NOT NULL"), root
    )


def with_headers(files: DataFrame, root: Location) -> DataFrame:
    """Add each file's first line as `header` to the output of `group_parts_by_file`, dropping empty files."""
    first_byte_range = {
        "source": get("sources", 0),
        "part": lit(0),
        "start": lit(0),
        "end": lit(1),
    }
    non_empty_files = files.where("file_size > 0").select(
        "file_path", "sources", struct("*").alias("file")
    )
    first_lines = _read_ranges(non_empty_files.withColumns(first_byte_range), root)
    return materialize(first_lines.select("file.*", col("value").alias("header")))


def read_numbered_lines(
    files: DataFrame, root: Location, bytes_per_part: int = BYTES_PER_PART
) -> DataFrame:
    """Read the files listed by `group_parts_by_file` as (file_path, line_no, file_time, value), numbering from 1."""
    part_keys = ["file_path", "part"]
    file_metadata = files.select(
        "file_path", "modified_at", "sources", "largest_source"
    )
    lines = materialize(_read_lines(file_metadata, root, bytes_per_part))
    part_stats = lines.groupBy(*part_keys).agg(
        count("*").alias("lines"), F.max("line_no").alias("last")
    )
    running_line_count = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("part")
    )
    offsets = materialize(
        part_stats.select(*part_keys, (running_line_count - col("last")).alias("shift"))
    )
    line_no = (col("line_no") + col("shift")).alias("line_no")
    file_time = col("modified_at").alias("file_time")
    return lookup(lines, broadcast_if_small(offsets), part_keys).select(
        "file_path", line_no, file_time, "value"
    )


def _write_and_concat_parts(
    work_df: DataFrame,
    root: Location,
    staging_dir: Draft,
    write_fn: Callable = file_tasks.write_parts,
) -> DataFrame:
    target_args = store_for_folder(root), staging_dir.name
    parts = work_df.mapInArrow(
        partial(write_fn, *target_args), from_arrow_schema(file_tasks.TEMP_PART_SCHEMA)
    )
    # The shuffle acts as a barrier: concatenation starts only after every part is written.
    files = (
        _repartition_work(parts, "file_path")
        .groupBy("file_path")
        .agg(
            sort_array(collect_list(struct("part", "source")))["source"].alias(
                "sources"
            ),
            F.max("micros").alias("micros"),
            *(F.sum(name).alias(name) for name in file_tasks.COUNT_COLUMNS),
        )
    )
    return files.mapInArrow(
        partial(file_tasks.join_parts, *target_args),
        from_arrow_schema(file_tasks.WRITE_RESULT_SCHEMA),
    )


def write_files(
    lines: DataFrame, root: Location, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write (file_path, line_no, value, file_time) rows as text files, using `file_time` as the modification time."""
    part = call_function("div", col("line_no") - 1, lit(lines_per_part))
    sorted_lines = (
        lines.withColumn("part", part)
        .repartition("file_path", "part")
        .sortWithinPartitions(xxhash64("file_path", "part"), "file_path", "line_no")
    )
    text = concat("value", lit("\n")).alias("text")
    micros = unix_micros("file_time").alias("micros")
    work_df = sorted_lines.select(
        "file_path", "part", micros, text, lit(False).alias("is_changed")
    )
    with root.draft() as staging_dir:
        _write_and_concat_parts(work_df, root, staging_dir).write.format("noop").mode(
            "append"
        ).save()


def rewrite_files(
    files: DataFrame,
    root: Location,
    transform: Callable[[DataFrame], DataFrame],
    bytes_per_part: int = BYTES_PER_PART,
) -> DataFrame:
    """Copy the files listed by `group_parts_by_file` from `sources` to `file_path`, transforming each line's `value`.

    `transform` also receives the files' other columns. It must be row-wise, since the lines are not shuffled.
    Returns each file's `line_count`, `byte_count` and `changed_lines`.
    """
    lines = transform(
        _read_lines(files, root, bytes_per_part).withColumn("original", col("value"))
    )
    work_df = lines.select(
        "file_path",
        "part",
        unix_micros("modified_at").alias("micros"),
        concat(col("value").cast("binary"), "line_break").alias("text"),
        (col("value") != col("original")).alias("is_changed"),
    )
    with root.draft() as staging_dir:
        return materialize(_write_and_concat_parts(work_df, root, staging_dir))


def copy_files(
    files: DataFrame,
    origin: Location,
    root: Location,
    bytes_per_part: int = BYTES_PER_PART,
) -> DataFrame:
    """Copy the files listed by `group_parts_by_file` from `sources` under `origin` to `file_path` under `root`.

    Returns each file's `line_count` and `byte_count`, as counted by the tasks that copy its byte ranges.
    """
    first_source = get("sources", 0).alias("first_source")
    micros = unix_micros("modified_at").alias("micros")
    ranges = _byte_ranges(
        files.select("file_path", "sources", "largest_source", first_source, micros),
        bytes_per_part,
    )
    work_df = _repartition_work(
        ranges.select("file_path", "part", "micros", *file_tasks.RANGE_COLUMNS),
        "file_path",
        "part",
    )
    copy_fn = partial(file_tasks.copy_ranges, store_for_folder(origin))
    with root.draft() as staging_dir:
        return materialize(
            _write_and_concat_parts(work_df, root, staging_dir, copy_fn)
        ).drop("changed_lines")
