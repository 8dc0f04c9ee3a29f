"""Shared fixtures: one Spark session and the folder of test tables."""

from __future__ import annotations

import os

import pytest

from sweepledger.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and the odd-rows copy)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", shuffle_partitions=8, app_name="sweepledger-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
