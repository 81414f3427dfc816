"""Shared fixtures: one local Spark session and the folders of the test tables.

The folder holding sf0.001, sf0.01, sf0.1 and the odd-rows copy comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from martlake.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="martlake-tests-")
    session = build_session("local[4]", "martlake-tests", shuffle_partitions=4,
                            extra={"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
                                   "spark.checkpoint.dir": os.path.join(scratch, "checkpoints")})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")
