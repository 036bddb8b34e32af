"""Comparing a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["roster", "fs_entries", "file_blobs", "archive_log", "upload_attempts", "token_responses",
          "notifications", "bucket_inventory", "orders", "documents", "nation", "customer", "lineitem", "events"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if isinstance(v, dict):
        return ("map", tuple(sorted((_norm(k), _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)) and v and isinstance(v[0], tuple) and len(v[0]) == 2 and not hasattr(v, "_fields"):
        return ("map", tuple(sorted((_norm(k), _norm(x)) for k, x in v)))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    if isinstance(v, int) and not isinstance(v, bool):
        return ("f", round(float(v), 6))
    return v


def spark_rows(df) -> list:
    cols = df.columns
    out = []
    for r in df.collect():
        d = r.asDict(recursive=True)
        out.append(tuple(_norm(d[c]) for c in cols))
    return out


def duck_rows(con, sql: str, cols: list[str]) -> list:
    rel = con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM ({sql})")
    return [tuple(_norm(v) for v in row) for row in rel.fetchall()]


def assert_same(df, con, sql: str) -> int:
    """Assert the DataFrame and the SQL give the same multiset of rows; return the row count."""
    cols = df.columns
    got = sorted(spark_rows(df), key=repr)
    want = sorted(duck_rows(con, sql, cols), key=repr)
    if got != want:
        gs, ws = set(got), set(want)
        only_g = [r for r in got if r not in ws][:5]
        only_w = [r for r in want if r not in gs][:5]
        raise AssertionError(
            f"{len(got)} Spark rows vs {len(want)} SQL rows\nonly in Spark: {only_g}\nonly in SQL: {only_w}")
    return len(got)
