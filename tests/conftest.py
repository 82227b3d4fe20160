"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pytest

from tillroll.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="tillroll-tests", shuffle_partitions=4)
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    folder = os.environ["TEST_DATA_DIR"]
    assert os.path.isdir(folder), f"TEST_DATA_DIR={folder} is not a folder"
    return folder


def duck(root: str):
    con = duckdb.connect()
    for name in os.listdir(root):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{root}/{name}'")
    return con


def norm(value):
    """Comparable form: lists to tuples, aware datetimes to naive UTC, NaN to a marker."""
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return value


def rows(records) -> list:
    """Order-free multiset form of collected rows."""
    return sorted((tuple(norm(v) for v in r) for r in records), key=repr)
