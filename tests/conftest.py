"""Shared fixtures: a local Spark session and the test-table folders.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from flowlens.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        app_name="flowlens-tests", master="local[*]", shuffle_partitions=8,
        extra={"spark.driver.memory": "8g"},
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="flowlens-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    path = f"{data_root()}/../odd" if not os.path.isdir(f"{data_root()}/odd") else f"{data_root()}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd-rows table folder beside the scale-factor folders")
    return path


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="flowlens-test-")
