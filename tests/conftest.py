"""Shared Spark session and dataset fixtures."""

import os

import pytest
from pyspark.sql import SparkSession

from tests.support.odd_dataset import make_edge_case_tables, write_dataset

# "built" and "empty" are generated by fixtures. Any other name is a subdirectory of TEST_DATA_DIR.
DATASETS = os.environ.get("TEST_DATASETS", "built,sf0.01").split(",")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with one task retry and a DST time zone to expose time zone bugs."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return TEST_DATA_DIR, or skip if it is unset. Tests on generated datasets still run."""
    return os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")


@pytest.fixture(params=DATASETS)
def data_dir(request) -> str:
    fixture_by_dataset = {"built": "odd_dir", "empty": "empty_dir"}
    if request.param in fixture_by_dataset:
        return request.getfixturevalue(fixture_by_dataset[request.param])
    return f"{request.getfixturevalue('data_root')}/{request.param}"
