"""Helpers that compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["tweet_messages", "bronze_objects", "silver_tweets"]


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("num", float(v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return ("nan", 0)
        return ("num", float(v))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, bytes | bytearray):
        return ("bytes", bytes(v))
    if v is None:
        return ("null", 0)
    return (type(v).__name__, v)


def _key(row):
    return tuple((k[0], round(k[1], 6)) if k[0] == "num" else k for k in row)


def _close(a, b, rel=1e-9):
    if a[0] == "num" and b[0] == "num":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-9)
    if a[0] == "list" and b[0] == "list":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def diff_rows(spark_rows, duck_rows, ordered: bool = False):
    """Empty list when both row sets are equal (as bags, or in order); else a few differences."""
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    if len(left) != len(right):
        return [f"row counts differ: spark {len(left)} vs duckdb {len(right)}"]
    if not ordered:
        left.sort(key=_key)
        right.sort(key=_key)
    problems = []
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"spark {a} != duckdb {b}")
            if len(problems) >= 5:
                break
    return problems


def compare(df, con: duckdb.DuckDBPyConnection, sql: str, ordered: bool = False):
    rows = [tuple(r) for r in df.collect()]
    duck = con.execute(sql).fetchall()
    return diff_rows(rows, duck, ordered)
