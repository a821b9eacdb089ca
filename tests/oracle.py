"""Compare a Spark result with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import datetime
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["exam_frames", "exam_videos", "behaviour_samples", "frame_detections",
          "upload_files", "api_requests"]


def duck(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if a == b:
            return True
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, data_dir: str, sql: str, key: list[str] | None = None,
                rel: float = 1e-9, columns: list[str] | None = None) -> None:
    """Assert the Spark DataFrame and the DuckDB statement return the same rows."""
    got_cols = spark_df.columns
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want_cols, want_rows = duck(data_dir, sql)
    columns = columns or got_cols
    assert set(columns) <= set(want_cols), (got_cols, want_cols)
    gi = [got_cols.index(c) for c in columns]
    wi = [want_cols.index(c) for c in columns]
    g = [tuple(r[i] for i in gi) for r in got]
    w = [tuple(_norm(r[i]) for i in wi) for r in want_rows]
    assert len(g) == len(w), (len(g), len(w))
    if key is None:
        sort_key = lambda r: tuple((x is None, str(x)) for x in r)
    else:
        idx = [columns.index(k) for k in key]
        sort_key = lambda r: tuple((r[i] is None, str(r[i])) for i in idx)
    g.sort(key=sort_key)
    w.sort(key=sort_key)
    for a, b in zip(g, w):
        assert all(_close(x, y, rel) for x, y in zip(a, b)), (columns, a, b)
