"""Shared fixtures: one local session and the folder of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from tidewater.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]", "tidewater-tests", shuffle_partitions=8,
        extra={"spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="tidewater-warehouse-")},
    )
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-checkpoints-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables(data_root) -> str:
    """The sf0.01 tables, where reports are compared with their SQL."""
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(data_root) -> str:
    """Small tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")
