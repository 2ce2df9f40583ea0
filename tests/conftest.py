import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_data import EdgeCaseGenerator, write_history
from weirhouse import Workspace
from weirhouse.session import create_report_df


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local Spark session that retries failed tasks, as a cluster would.

    The session time zone has an unusual UTC offset and DST. No result should depend on it.
    """
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(base_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from tuples and DDL. Naive datetimes are UTC."""
    return lambda rows, schema: create_report_df(spark, list(rows), schema)


@pytest.fixture
def workspace(spark):
    yield Workspace.scratch(spark)
    for query in spark.streams.active:
        query.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_history(tmp_path_factory) -> str:
    return write_history(
        tmp_path_factory.mktemp("odd"), EdgeCaseGenerator(1).tables(), n_files=3
    )


@pytest.fixture(scope="session")
def empty_history(tmp_path_factory) -> str:
    return write_history(tmp_path_factory.mktemp("empty"), {})
