import io
import os
import re
from contextlib import redirect_stdout
from pathlib import Path
from threading import Lock

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests.awkward_tables import write_edge_case_tables
from wardlake.session import build_session
from wardlake.sources.storage import Location
from wardlake.sources.tables import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def scattered(spark) -> SparkSession:
    """A non-UTC session with automatic broadcast joins and partition coalescing disabled to mimic large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, data_root, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir, like=data_root / "sf0.001")
    return str(output_dir)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def shuffled_columns(monkeypatch) -> list[str]:
    """Record the input column names of every shuffle planned for a Parquet write."""
    column_names = []
    original_write = DataFrameWriter.parquet
    stdout_lock = Lock()

    def spy_write(writer, *args, **kwargs):
        with stdout_lock, redirect_stdout(io.StringIO()) as plan:
            writer._df.explain("formatted")
        for columns in re.findall(r"\) Exchange\nInput (.*)", plan.getvalue()):
            column_names.extend(re.findall(r"(\w+)#", columns))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return column_names


@pytest.fixture
def landing(tmp_path) -> Path:
    return tmp_path / "landing"


@pytest.fixture
def volume(spark, tmp_path) -> Location:
    """The test's temporary directory, used as the storage root for run directories and `landing`."""
    return Location(spark, str(tmp_path))
