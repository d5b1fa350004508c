"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os

import pytest

from libreta.session import build_session, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[*]", "libreta-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(tables_root) -> str:
    return os.path.join(tables_root, "sf0.001")


@pytest.fixture(scope="session")
def medium(tables_root) -> str:
    return os.path.join(tables_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(tables_root) -> str:
    """Small tables with nulls, repeated rows and repeated keys."""
    return os.path.join(tables_root, "odd")
