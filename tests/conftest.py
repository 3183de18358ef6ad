"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os

import pytest

from incidentflow.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=8, shuffle_partitions=8, app="incidentflow-tests")


@pytest.fixture(scope="session")
def data_root() -> str:
    # The folder holding sf0.001, sf0.01 and sf0.1; deliberately without a default.
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root: str) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root: str) -> str:
    return os.path.join(data_root, "sf0.01")
