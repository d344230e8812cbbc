"""Shared fixtures: a local Spark session and the test data folders."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from obsflow.session import local_session
from tests.awkward_archive import make_edge_case_tables
from tests.support import write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))}
    session = local_session(cores=4, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the folder containing the sample archives ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data folder containing the edge-case tables from ``tests.awkward_archive``."""
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables()
    )
