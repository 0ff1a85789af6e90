"""Comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["place_series", "region_lookup", "national_bulletins", "series_lines", "feed_messages"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if v is None:
        return ("n", None)
    return ("v", v)


def _key(row):
    return tuple((k, "" if v is None else str(v)) for k, v in row)


def _close(a, b, rel=1e-9):
    if a[0] == "f" and b[0] in ("f", "v") and b[1] is not None:
        x, y = a[1], float(b[1])
        if math.isnan(x) and math.isnan(y):
            return True
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(p, q, rel) for p, q in zip(a[1], b[1]))
    if a[0] == "v" and b[0] == "f":
        return _close(b, a, rel)
    return a == b


def rows_match(spark_rows, duck_rows, columns) -> tuple[bool, str]:
    """Order-insensitive comparison with a relative tolerance on doubles."""
    left = sorted((tuple(_norm(r[c]) for c in columns) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    if len(left) != len(right):
        return False, f"row counts differ: spark {len(left)} vs sql {len(right)}"
    for a, b in zip(left, right):
        if not all(_close(x, y) for x, y in zip(a, b)):
            return False, f"first difference: spark {a} vs sql {b}"
    return True, ""
