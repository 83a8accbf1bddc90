"""Shared fixtures: one local Spark session and the folder of test tables.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from logweave.session import build_session, ensure_checkpoint_dir, run_folder


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 4, "logweave-tests")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="logweave-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return f"{data_dir}/odd"


@pytest.fixture()
def scratch(spark):
    """A fresh folder under the session's checkpoint folder."""
    return run_folder(spark, "test")
