"""Fixtures for the shared Spark session and the sample tables under ``TEST_DATA_DIR``."""

import os

import pytest

from rentledger.session import build_session, local_settings
from tests.helpers import append_source_file, read_source_rows
from tests.odd_rows import EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        **local_settings(cores=4),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        # Use a time zone far from UTC with daylight saving to expose any time zone dependence.
        "spark.sql.session.timeZone": "America/Chicago",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    # Use four cores and retry a failed task once.
    session = build_session("local[4,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    """Return a folder containing the smallest sample tables, with edge-case rows appended to each."""
    folder = str(tmp_path_factory.mktemp("odd"))
    for table, rows in EDGE_CASE_ROWS.items():
        append_source_file(
            folder,
            table,
            read_source_rows(
                os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), table
            ),
        )
        append_source_file(folder, table, rows)
    return folder


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def inputs(tmp_path) -> str:
    """Return a temporary path for source tables written by the test."""
    return str(tmp_path / "inputs")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
