"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from clutchspark.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="clutchspark-tests-")
    session = build_session(
        master="local[4]", app_name="clutchspark-tests", shuffle_partitions=4,
        extra_conf={"spark.checkpoint.dir": f"{scratch}/checkpoints",
                    "spark.sql.warehouse.dir": f"{scratch}/warehouse",
                    "spark.driver.memory": "4g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{data_root()}/odd"
