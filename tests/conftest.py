"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB runner."""

from __future__ import annotations

import math
import os
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from runway.session import build_session

    session = build_session("runway-tests", master="local[4]", shuffle_partitions=4, driver_memory="8g")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def folder(request) -> str:
    """The sf0.01 tables and the small copy with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


TABLES = ["airports", "airport_uploads", "flight_records", "weather_payloads", "tracked_flights",
          "prediction_messages", "interactions", "route_requests"]


def duck(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        r = round(v, 6)
        return 0.0 if r == 0 else r
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat") and hasattr(v, "hour"):
        return v.replace(tzinfo=None).isoformat(sep=" ", timespec="microseconds")
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(records) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in records]
    return sorted(out, key=lambda t: tuple("" if x is None else str(x) for x in t))


def _parse_json_cols(records, idx):
    import json

    out = []
    for r in records:
        r = list(r)
        for i in idx:
            if r[i] is not None:
                r[i] = json.dumps(json.loads(r[i]), sort_keys=True)
        out.append(r)
    return out


def assert_same(spark_df, con, sql: str, limit_report: int = 5, json_cols=()):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    idx = [cols.index(c) for c in json_cols]
    got = rows_of(_parse_json_cols(spark_df.collect(), idx))
    want = rows_of(_parse_json_cols(cur.fetchall(), idx))
    assert spark_df.columns == cols, f"columns differ:\n{spark_df.columns}\n{cols}"
    if got != want:
        missing = [r for r in want if r not in set(got)][:limit_report]
        extra = [r for r in got if r not in set(want)][:limit_report]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected\nmissing: {missing}\nextra: {extra}")
