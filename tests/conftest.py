"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cabmeter.session import build_session
from cabmeter.sources.scratch import SHARED_FOLDER_SETTING
from tests.odd_tables import write_data_folder

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local Spark session. Its time zone observes daylight saving time, which must not affect results."""
    session = build_session(
        "cabmeter-tests",
        {
            "spark.master": "local[4]",
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return a directory with about 30,000 generated trips and their message feed, CSV files and zones."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return a directory with ten times as many trips as `data_dir`, for accuracy tests that need more data."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of edge-case tables with nulls, duplicates, boundary values and malformed lines."""
    return write_data_folder(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of empty tables with the same schemas as those in `odd_dir`."""
    return write_data_folder(tmp_path_factory.mktemp("empty"), with_rows=False)


@pytest.fixture(params=["data_dir", "odd_dir"])
def each_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the generated and edge-case datasets."""
    return request.getfixturevalue(request.param)
