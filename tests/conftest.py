"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from vigil.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", 2)
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="vigil-tests-")
    session = build_session(
        app="vigil-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g",
              "spark.ui.showConsoleProgress": "false", "spark.checkpoint.dir": f"{scratch}/checkpoints",
              "spark.sql.warehouse.dir": f"{scratch}/warehouse"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="vigil-run-")
