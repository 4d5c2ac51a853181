"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from
the environment variable ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from netmeter.session import local_session


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01, sf0.1 and odd")
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    session = local_session("netmeter-tests", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    """The smallest scale folder."""
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def medium():
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd():
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    return str(data_root() / "odd")
