"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from tests.awkward_tables import generate_edge_case_tables
from tests.small_tables import SMALL_TABLES
from tests.support import write_tables
from tieout import Books, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a half-hour UTC offset with DST to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_root():
    """Return the directory containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root):
    return str(sample_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("small"), SMALL_TABLES)


@pytest.fixture(scope="session")
def awkward_rows():
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward_rows):
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward_rows)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def small_books(spark, small_dir):
    return Books.open(spark, small_dir)


@pytest.fixture(scope="session")
def awkward_books(spark, awkward_dir):
    return Books.open(spark, awkward_dir)
