"""Comparison helpers: Spark results against DuckDB statements over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

from edgewise.plans import oracles

TABLES = (
    "accounts identifier_links transfers machines feeds sensors sensor_readings stations "
    "track_links patients procedures procedure_catalog"
).split()


def data_dir(root: str, name: str) -> str:
    return os.path.join(root, name)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def spark_rows(df, digits: int = 6) -> Counter:
    return Counter(tuple(norm(x, digits) for x in r) for r in df.collect())


def duck_rows(source_dir: str, statement: str, digits: int = 6) -> Counter:
    con = duck(source_dir)
    rows = con.execute(statement).fetchall()
    return Counter(tuple(norm(x, digits) for x in r) for r in rows)


def _close(a, b, tol: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol
    return a == b


def assert_matches_oracle(df, source_dir: str, name: str, digits: int = 6) -> None:
    got = spark_rows(df, digits)
    want = duck_rows(source_dir, oracles.sql(name), digits)
    missing = want - got
    extra = got - want
    # Values rounded on either side of a boundary may differ in the last digit.
    tol = 1.5 * 10 ** (-digits)
    for row in list(missing.elements()):
        match = next((e for e in extra.elements() if _close(row, e, tol)), None)
        if match is not None:
            missing[row] -= 1
            extra[match] -= 1
            missing += Counter()
            extra += Counter()
    assert not missing and not extra, (
        f"{name}: {sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing sample {list(missing)[:3]}, extra sample {list(extra)[:3]}"
    )
