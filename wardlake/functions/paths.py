"""Column expressions for a volume's directory layout, with paths relative to its root.

    raw/output/csv/<run>/<entity>.csv         raw exporter output
    corrupted/output/csv/<run>/<entity>.csv   the same run with injected faults
    landing/<entity>/<run>_<entity>.csv       the copy that is ingested

An exporter may write a CSV file Spark-style, as a directory of `part-*` files read in name order. Such a
directory is treated as one logical file and written to the corrupted and landing zones as a regular file.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    when,
)

RAW_DIR = "raw/output/csv"
CORRUPTED_DIR = "corrupted/output/csv"
LANDING_DIR = "landing"

# Marker file in a run directory indicating that fault injection is complete.
SUCCESS_MARKER = "data_quality_output/SUCCESS.txt"
SUCCESS_MARKER_TEXT = "This run has its faults."


def run_path(base_dir: str, run_name: Column | str, file_name: Column | str) -> Column:
    """Build the path to a file in a run directory of the raw or corrupted zone."""
    return concat(lit(f"{base_dir}/"), run_name, lit("/"), file_name)


def landing_path(run_name: Column | str, entity: Column | str) -> Column:
    """Build the landing file path for a run and entity."""
    return concat(
        lit(f"{LANDING_DIR}/"),
        entity,
        lit("/"),
        run_name,
        lit("_"),
        entity,
        lit(".csv"),
    )


def run_time(run_name: Column) -> Column:
    """A run name like `2024_12_05T02_33_20Z` as an instant; null for any other name."""
    pattern = r"\A(\d{4})_(\d\d)_(\d\d)T(\d\d)_(\d\d)_(\d\d)Z\z"
    iso_timestamp = regexp_replace(run_name, pattern, "$1-$2-$3T$4:$5:$6Z")
    return when(run_name.rlike(pattern), iso_timestamp.try_cast("timestamp"))


def logical_file_path(path: Column | str) -> Column:
    """Resolve a part file to its parent `.csv` directory; return other paths unchanged."""
    file_name = substring_index(path, "/", -1)
    parent_dir = left(path, length(path) - length(file_name) - 1)
    return coalesce(
        when(file_name.startswith("part-") & parent_dir.endswith(".csv"), parent_dir),
        path,
    )


def decoded(uri: Column | str) -> Column:
    """Decode the percent-encoding that Spark applies to paths in file metadata."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def run_name_from_landing_path(path: Column | str, entity: Column) -> Column:
    """Extract the run name from an entity's landing file path."""
    file_name = substring_index(path, "/", -1)
    return left(file_name, length(file_name) - length(entity) - len("_.csv"))


def run_name_from_uri(uri: Column | str, entity: str) -> Column:
    """Extract the run name from the landing file URI in a row's file metadata."""
    return decoded(run_name_from_landing_path(logical_file_path(uri), lit(entity)))
