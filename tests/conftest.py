"""Shared fixtures: one local Spark session and the test-data folder.

``TEST_DATA_DIR`` names the folder holding the ``sf0.001``, ``sf0.01``,
``sf0.1`` (and ``odd``) table folders; it has no default.
"""

from __future__ import annotations

import os

import pytest

from balmarket.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = build_session(
        "balmarket-tests",
        master="local[*]",
        shuffle_partitions=8,
        extra={
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(checkpoints),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
