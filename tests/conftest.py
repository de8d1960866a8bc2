"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder holding the sf0.001, sf0.01 and sf0.1 data sets.
"""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from moldcost.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[*]", shuffle_partitions=8)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """A small copy of the tables with nulls, repeated rows and repeated keys (falls back to sf0.01)."""
    odd = Path(data_root) / "odd"
    if not odd.exists():
        odd = Path(data_root).parent / "odd"
    return str(odd) if odd.exists() else f"{data_root}/sf0.01"
