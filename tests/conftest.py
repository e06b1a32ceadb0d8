"""Shared fixtures for the Spark session and the jobs' input tables."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from clientloom.session import start_session
from clientloom.settings import changed_settings
from clientloom.sinks.workspace import Workspace
from tests.support.odd_tables import write_edge_case_tables
from tests.support.sessions import CONSTRAINED_CONFIG


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )
    yield session
    session.stop()


@pytest.fixture
def cramped(spark) -> Iterator[None]:
    with changed_settings(spark, CONSTRAINED_CONFIG):
        yield


@pytest.fixture(scope="session")
def sample() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_sample() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["sample", "odd"])
def tables(request) -> str:
    """Provide sample tables (default config), then edge-case tables (constrained config)."""
    if request.param == "odd":
        request.getfixturevalue("cramped")
    return request.getfixturevalue(request.param)


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "output"))
