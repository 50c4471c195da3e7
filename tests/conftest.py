"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from finmart.session import build_session
from finmart.warehouse.store import Warehouse
from tests.awkward import write_awkward_tables, write_empty_tables

# Query planning dominates test run time, so use only the faster C1 JIT compiler.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
TABLE_WRITERS = {"awkward": write_awkward_tables, "empty": write_empty_tables}


def pytest_addoption(parser):
    help_text = "comma-separated tables to check all jobs on: awkward, empty, folders in TEST_DATA_DIR"
    parser.addoption("--tables", default="awkward", help=help_text)


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("tables", "awkward").split(",")
        metafunc.parametrize("data_dir", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a zone with daylight saving time to verify that results are time zone independent.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sample_data():
    """Return the directory containing the generated tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory):
    """Return the input directory for one of the datasets selected by ``--tables``."""
    if request.param not in TABLE_WRITERS:
        return str(request.getfixturevalue("sample_data") / request.param)
    folder = tmp_path_factory.mktemp(request.param)
    TABLE_WRITERS[request.param](folder)
    return str(folder)
