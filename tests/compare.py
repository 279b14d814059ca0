"""Helpers to compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW_TABLES = ("contacts", "service_orders", "seller_segments", "shipments", "stock_readings", "payments", "stock_levels")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per raw table under ``root``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if not isinstance(v, float) else f"{v:.6e}") for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def diff(spark_result, duck_result, limit: int = 5) -> str | None:
    """None when both results hold the same rows (any order), else a short report."""
    scols, srows = spark_result
    dcols, drows = duck_result
    if scols != dcols:
        return f"columns differ: spark {scols} vs sql {dcols}"
    if len(srows) != len(drows):
        return f"row counts differ: spark {len(srows)} vs sql {len(drows)}"
    srows = sorted(srows, key=_key)
    drows = sorted(drows, key=_key)
    bad = [(a, b) for a, b in zip(srows, drows) if not all(_close(x, y) for x, y in zip(a, b))]
    if bad:
        return "rows differ, e.g.: " + "; ".join(f"spark {a} / sql {b}" for a, b in bad[:limit])
    return None
