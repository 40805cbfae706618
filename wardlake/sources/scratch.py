"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wardlake.sources.storage import Draft, Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. If unset, only local mode falls back to the system temp directory."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    return tempfile.gettempdir()


def scratch_folder(spark: SparkSession) -> Draft:
    """Create an empty scratch folder in shared storage. It is deleted when the application exits."""
    folder = Draft(Location(spark, shared_folder(spark)), "wardlake")
    folder.make_folder()
    folder.discard_on_exit()
    return folder


def folder_or_scratch(spark: SparkSession, path: str | None) -> Location:
    """Return the output folder at `path`, or a new scratch folder if no path is given."""
    return Location(spark, path) if path else scratch_folder(spark)


def materialize_in(folder: Location, rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch folder as Parquet and read it back."""
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame in scratch storage to truncate its lineage and snapshot its content."""
    return materialize_in(scratch_folder(rows.sparkSession), rows)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Context manager version of `materialize` that deletes the scratch data on exit."""
    with scratch_folder(rows.sparkSession) as folder:
        yield materialize_in(folder, rows)
