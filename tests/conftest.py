"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from skillgrid.session import build_session


def data_dir(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="skillgrid-tests-")
    session = build_session(
        "skillgrid-tests", master="local[8]", shuffle_partitions=8,
        extra_conf={"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
                    "spark.driver.memory": "8g",
                    "spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="skillgrid-run-")


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return data_dir("odd")
