"""Shared fixtures: one local Spark session and the folder of input tables."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from tastelens.session import OUTPUT_DIR_KEY, build_session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tastelens-test-")
    session = build_session(
        "tastelens-tests", master="local[*]",
        extra_conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g",
                    "spark.ui.showConsoleProgress": "false",
                    "spark.sql.warehouse.dir": scratch + "/warehouse"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", scratch + "/checkpoints")
        session.sparkContext.setCheckpointDir(scratch + "/checkpoints")
    session.conf.set(OUTPUT_DIR_KEY, scratch + "/output")
    yield session
    session.stop()
