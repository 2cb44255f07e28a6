"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "export_events",
    "vital_beacons",
    "client_beacons",
    "raw_errors",
    "console_calls",
    "net_requests",
    "notifications",
    "stored_pages",
    "page_loads",
]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if not isinstance(v, (list, tuple, dict)) and not hasattr(v, "__len__") and pd.isna(v):
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        try:
            return pd.Timestamp(v).isoformat()
        except Exception:
            return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows(df: pd.DataFrame, ignore=()) -> list[tuple]:
    cols = [c for c in df.columns if c not in ignore]
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, _key(x)) for x in r))


def _key(x):
    if isinstance(x, float):
        return f"{x:.5g}"
    return str(x)


def _as_number(v):
    try:
        return float(v)
    except (TypeError, ValueError):
        return v


def _close(x, y, numeric_text=()) -> bool:
    if len(x) != len(y):
        return False
    for i, (a, b) in enumerate(zip(x, y)):
        if i in numeric_text:
            a, b = _as_number(a), _as_number(b)
        if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
            if not math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif a != b:
            return False
    return True


def assert_same(spark_df, root: str, sql: str, ignore=("last_updated",), numeric_text=()):
    """Same rows as the DuckDB statement; ``numeric_text`` columns compare as numbers."""
    left = spark_df.toPandas()
    right = duck(root, sql)
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    a, b = rows(left, ignore), rows(right, ignore)
    assert len(a) == len(b), (len(a), len(b))
    cols = [c for c in left.columns if c not in ignore]
    idx = {cols.index(c) for c in numeric_text}
    for x, y in zip(a, b):
        assert _close(x, y, idx), (x, y)
