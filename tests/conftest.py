"""Shared fixtures: one local Spark session and the test snapshots."""

from __future__ import annotations

import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))
sys.path.insert(0, str(Path(__file__).resolve().parent))

from support import data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from telco_warehouse.session import build_session

    base = tmp_path_factory.mktemp("spark")
    extra = {"spark.sql.warehouse.dir": str(base / "warehouse")}
    session = build_session("local[4]", shuffle_partitions=8, app="telco_warehouse_tests", extra=extra)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_dir() / "sf0.001")


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_dir() / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_dir() / "odd")
