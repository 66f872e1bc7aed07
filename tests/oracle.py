"""Compare a Spark job with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import duckdb

TABLES = ["reading_messages", "trace_runs", "hop_log", "geo_responses", "topology_lines",
          "device_status", "modem_stats", "device_catalog", "probe_targets"]


def duck(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _coarse(x):
    if isinstance(x, float):
        return f"{x:.3g}"
    if isinstance(x, tuple):
        return tuple(_coarse(y) for y in x)
    return x


def _key(row):
    return tuple((x is None, str(_coarse(x))) for x in row)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same(spark_df, sql: str, data_dir: str, columns: list[str] | None = None):
    cols, want = duck(sql, data_dir)
    got_df = spark_df.select(*cols) if columns is None else spark_df.select(*columns)
    got = sorted(rows_of(got_df), key=_key)
    want = sorted([tuple(_norm(x) for x in r) for r in want], key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert _close(g, w), f"first difference:\n spark  {g}\n duckdb {w}"
