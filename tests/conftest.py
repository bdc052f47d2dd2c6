"""Shared fixtures: one local session for the whole run and the test-data folder.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the TEST_DATA_DIR environment
variable; tests that need it are skipped when it is unset.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from tickweb.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app="tickweb-tests", shuffle_partitions=4,
                            extra={"spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tickweb-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="tickweb-test-")
