"""Shared fixtures: one local Spark session and the folders of the stored test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from lakecurate.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; set by TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root: str) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root: str) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="lakecurate-test-checkpoints-")
    session = build_session("lakecurate-tests", master="local[8]", shuffle_partitions=8,
                            **{"spark.checkpoint.dir": checkpoints,
                               "spark.driver.memory": "8g",
                               "spark.sql.execution.arrow.pyspark.enabled": "true"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(checkpoints)
    yield session
    session.stop()


@pytest.fixture()
def workdir(tmp_path) -> str:
    return str(tmp_path)
