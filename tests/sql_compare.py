"""Comparing a DataFrame with reference SQL that DuckDB runs over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["occurrences", "duplicate_labels", "archives", "bottlenecks_wide", "segments", "corridors",
          "legacy_workbook"]


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    return v


def rows_of(records) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in records]


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 4)) for x in row)


def assert_rows_equal(got: list[tuple], want: list[tuple], tol: float = 1e-6):
    assert len(got) == len(want), f"row counts differ: {len(got)} != {len(want)}"
    got_s = sorted(got, key=_key)
    want_s = sorted(want, key=_key)
    for a, b in zip(got_s, want_s):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (a, b)
                else:
                    assert abs(float(x) - float(y)) <= tol * max(1.0, abs(float(y))), (a, b)
            else:
                if hasattr(x, "isoformat") and hasattr(y, "isoformat"):
                    assert x == y, (a, b)
                else:
                    assert x == y, (a, b)


def assert_matches_sql(df, sql: str, folder: str, tol: float = 1e-6):
    con = duck_for(folder)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    raw = cur.fetchall()
    cols = df.columns
    if set(cols) <= set(names):
        idx = [names.index(c) for c in cols]
        raw = [tuple(r[i] for i in idx) for r in raw]
    want = rows_of(raw)
    got = rows_of(tuple(r) for r in df.collect())
    assert_rows_equal(got, want, tol)
