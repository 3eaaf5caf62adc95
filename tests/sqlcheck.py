"""Compare a Spark result with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["posts", "newsgroups", "stop_terms", "runs", "deployments", "requests", "vector_requests"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return norm(v.item(), digits)
    return v


def spark_rows(df, columns):
    return Counter(tuple(norm(r[c]) for c in columns) for r in df.collect())


def sql_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    out = Counter()
    for row in rel.fetchall():
        rec = dict(zip(names, row))
        out[tuple(norm(rec[c]) for c in columns)] += 1
    return out


def compare(df, con, sql):
    """Return (ok, message): equal multisets of rows over the Spark columns."""
    cols = df.columns
    a = spark_rows(df, cols)
    b = sql_rows(con, sql, cols)
    if a == b:
        return True, f"{sum(a.values())} rows equal"
    only_a = list((a - b).items())[:3]
    only_b = list((b - a).items())[:3]
    return False, (f"spark {sum(a.values())} rows, sql {sum(b.values())} rows; "
                   f"only spark {only_a}; only sql {only_b}")
