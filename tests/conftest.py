"""Shared fixtures: one local Spark session and the test data folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd`` (a small copy with nulls, repeated rows and repeated
keys).
"""

from __future__ import annotations

import os

import pytest

from ledgerflow.session import build_session
from table_comparison import data_root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "ledgerflow-tests", shuffle_partitions=4)
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def data_dir(request) -> str:
    return os.path.join(data_root(), request.param)
