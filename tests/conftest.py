"""Shared fixtures: one local Spark session and the sample tables folder from TEST_DATA_DIR."""

from __future__ import annotations

import os
import tempfile

import pytest

from adpulse.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(app="adpulse-tests", cores="4", shuffle_partitions=8)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="adpulse-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="adpulse-test-")
