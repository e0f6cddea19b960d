"""Shared fixtures: one local Spark session and the test-data folder.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the TEST_DATA_DIR
environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from microsurvey.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="microsurvey-tests-")
    session = build_session(
        "local[4]",
        app_name="microsurvey-tests",
        shuffle_partitions=4,
        extra={
            "microsurvey.output.dir": os.path.join(scratch, "out"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]
