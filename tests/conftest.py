"""Shared test fixtures: a local Spark session and the test-table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from vaxtrail.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    # A private checkpoint folder for this test run only.
    ckpt = tempfile.mkdtemp(prefix="vaxtrail-test-ckpt-")
    session = build_session("local[4]", shuffle_partitions=4, app="vaxtrail-tests", checkpoint_dir=ckpt)
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")
