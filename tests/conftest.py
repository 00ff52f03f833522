"""Shared Spark session for the tests."""

from __future__ import annotations

import tempfile

import pytest

from labelloop.session import build_session


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="labelloop-tests-")
    session = build_session("local[4]", app_name="labelloop-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "6g",
                                   "spark.checkpoint.dir": checkpoints})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(checkpoints)
    yield session
    session.stop()
