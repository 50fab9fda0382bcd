"""Test session and scratch folders (helpers live in weft_testing)."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from weft.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="weft-test-")
    session = build_session(
        "local[4]",
        "weft-tests",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch() -> str:
    return tempfile.mkdtemp(prefix="weft-case-")
