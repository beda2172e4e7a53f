"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from adtally.runtime.session import open_session
from tests.odd_tables import generate_edge_case_rows, with_placeholder_dates
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a local SparkSession in a DST time zone; results must not depend on the zone."""
    session = open_session(
        "adtally-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_tables(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_rows(seed=1)
    )


@pytest.fixture(scope="session")
def placeholder_tables(tmp_path_factory) -> str:
    rows_by_table = with_placeholder_dates(generate_edge_case_rows(seed=2))
    return write_tables(tmp_path_factory.mktemp("placeholders"), **rows_by_table)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
