"""Shared fixtures: one local Spark session and the folder of generated tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from tessera.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="tessera-tests-")
    session = build_session("local[4]", app_name="tessera-tests", conf={
        "spark.sql.shuffle.partitions": "4",
        "spark.tessera.workdir": os.path.join(work, "out"),
    })
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(work, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="tessera-case-")
