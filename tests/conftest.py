"""Shared fixtures: one local session per test run, the test-data folder and
a DuckDB comparison helper."""

from __future__ import annotations

import os
import tempfile

import pytest

from lakeload.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="lakeload-tests-")
    session = build_session(
        master="local[4]", shuffle_partitions=8, checkpoint_dir=f"{scratch}/checkpoints",
        extra={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return f"{data_root}/odd"
