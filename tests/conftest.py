"""Shared fixtures: one local session for the whole test run, and the data folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tessella.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="tessella-tests-")
    session = build_session(
        "local[8]", app_name="tessella-tests", shuffle_partitions=8,
        extra={"spark.sql.warehouse.dir": f"{scratch}/warehouse",
               "spark.checkpoint.dir": f"{scratch}/checkpoints",
               "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    path = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    candidate = os.path.join(data_root(), "odd")
    return candidate if os.path.isdir(candidate) else path
