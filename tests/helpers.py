"""Shared test helpers for comparing results and creating test data."""

import math
import os
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlake.functions.provenance import STAGED_PROVENANCE_SCHEMA
from wardlake.specs import bundled_spec


def at(iso_string: str) -> datetime:
    """Parse an ISO date or timestamp as a UTC datetime."""
    return datetime.fromisoformat(iso_string).replace(tzinfo=UTC)


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.14g}")
    return value


def to_multiset(data: DataFrame | pa.Table) -> Counter:
    """Return the rows as a multiset of tuples, with timestamps in UTC and NaN values comparing equal."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return Counter(
        zip(
            *(map(_normalize_value, column.to_pylist()) for column in table.columns),
            strict=True,
        )
    )


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_rows_equal(actual: DataFrame | pa.Table, expected) -> None:
    """Assert that `actual` matches a DataFrame, Arrow table or list of tuples, ignoring row order."""
    actual_rows = to_multiset(actual)
    expected_rows = (
        to_multiset(expected)
        if isinstance(expected, (DataFrame, pa.Table))
        else Counter(expected)
    )
    assert (
        list((actual_rows - expected_rows).items())[:3]
        == list((expected_rows - actual_rows).items())[:3]
        == []
    )


def make_dataframe(spark: SparkSession, rows, schema_ddl: str) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, so evaluating it does not start Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    row_dicts = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def staged(spark: SparkSession, entity: str, *rows: dict) -> DataFrame:
    """Create a staging DataFrame. Omitted columns are null, and `file_time` sets the file modification time."""
    schema = StructType([*STAGED_PROVENANCE_SCHEMA, *bundled_spec(entity).schema])

    def make_provenance(row_id: int, file_time: str) -> dict:
        metadata = {
            "file_path": f"{file_time}.csv",
            "file_modification_time": at(file_time),
        }
        return {
            "row_id": row_id,
            "file_metadata": metadata,
            "ingest_time": at(file_time),
        }

    staged_rows = [
        make_provenance(row_id, row.get("file_time", "2024-06-01")) | row
        for row_id, row in enumerate(rows)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(staged_rows, to_arrow_schema(schema)), schema
    )


def save_tables(directory: Path, **tables: DataFrame) -> str:
    """Write a job's input tables as Parquet and return their directory."""
    for name, df in tables.items():
        df.write.parquet(str(directory / f"{name}.parquet"))
    return str(directory)


def is_near_expected(count: int, trials: int, probability: float) -> bool:
    """Return whether `count` is within roughly five standard deviations of its expected value."""
    return abs(count - trials * probability) <= 5 * math.sqrt(trials * probability) + 3


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a query in an in-memory DuckDB database with a view for each table in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(query))


def write_file(path: Path, lines: list[str], modified: str = "2024-06-01") -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    os.utime(path, (at(modified).timestamp(),) * 2)
    return path


def write_landing_file(
    root: Path, entity: str, run: str, lines: list[str], modified: str = "2024-06-01"
) -> Path:
    """Write a CSV file to an entity's landing directory."""
    return write_file(root / entity / f"{run}_{entity}.csv", lines, modified)


def snapshot_files(directory: Path | str) -> dict:
    """Return the contents and inode of every file under `directory`, to verify that none was modified or replaced."""
    files = (
        path
        for path in Path(str(directory).removeprefix("file:")).rglob("*")
        if path.is_file()
    )
    return {path: (path.read_bytes(), path.stat().st_ino) for path in files}


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
