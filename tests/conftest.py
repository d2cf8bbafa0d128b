"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from rankfolio.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session.sparkContext.setCheckpointDir(f"{run}/checkpoints")
    session.conf.set("spark.rankfolio.warehouse", f"{run}/warehouse")
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(data_root(), "sf0.1")


@pytest.fixture(scope="session")
def odd():
    path = os.path.join(os.path.dirname(os.path.normpath(data_root())), "odd")
    if not os.path.isdir(path):
        path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path
