"""Shared fixtures: one local Spark session, the table folders, and a
DuckDB connection with the landed tables registered as views."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
import time

import pytest

os.environ.setdefault("TZ", "UTC")
time.tzset()

LANDED = ["raw_reviews", "review_pages", "raw_metadata", "game_list", "app_details", "fetch_manifest"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    from cohortlens.session import build_session
    s = build_session("cohortlens-tests", master="local[4]", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cohortlens-test-ckpt-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")


def duck(folder: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDED:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    """Comparable form of a value: rounded floats, naive UTC datetimes."""
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) \
            and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(spark_rows, duck_rows, columns) -> tuple[bool, str]:
    left = sorted((tuple(norm(r[c]) for c in columns) for r in spark_rows), key=repr)
    right = sorted((tuple(norm(x) for x in r) for r in duck_rows), key=repr)
    if len(left) != len(right):
        return False, f"row count {len(left)} != {len(right)}"
    for a, b in zip(left, right):
        if not close(a, b):
            return False, f"first difference: spark {a} vs sql {b}"
    return True, ""
