"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from skyledger.session import build_session


def _data_dir() -> str:
    path = os.environ.get("TEST_DATA_DIR")
    if not path:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return path


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _data_dir()


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="skyledger-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session("local[4]", app_name="skyledger-tests", shuffle_partitions=4,
                            extra={"spark.driver.memory": "8g", "spark.checkpoint.dir": f"{scratch}/checkpoints"})
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set("skyledger.lake.dir", f"{scratch}/lake")
    yield session
    session.stop()
