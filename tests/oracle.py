"""Compare a Spark job with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["frames", "detections", "zones", "safety_rules", "commands", "messages", "weight_updates",
          "announcements", "topology", "training", "annotations", "predictions"]


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duckdb_result(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    cur = duckdb_connection(data_dir).execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v.is_integer():
            return int(v)
        return round(v, 6)
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        items = list(v)
        if items and all(isinstance(x, tuple) and len(x) == 2 for x in items) and not isinstance(v, np.ndarray):
            return tuple(sorted((str(k), _norm(x)) for k, x in items))
        return tuple(_norm(x) for x in items)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _plain(v):
    if hasattr(v, "asDict"):
        return {k: _plain(x) for k, x in v.asDict().items()}
    if isinstance(v, list):
        return [_plain(x) for x in v]
    if isinstance(v, dict):
        return {k: _plain(x) for k, x in v.items()}
    return v


def _rows(records, idx: list[int]) -> list[tuple]:
    return sorted((tuple(_norm(_plain(rec[i])) for i in idx) for rec in records), key=repr)


def assert_same(spark_df, sql: str, data_dir: str, columns: list[str] | None = None) -> int:
    """Assert equal multisets of rows; return the row count."""
    got = [tuple(r) for r in spark_df.collect()]
    names, want = duckdb_result(sql, data_dir)
    assert names == list(spark_df.columns), (names, spark_df.columns)
    columns = columns or names
    idx = [names.index(c) for c in columns]
    g, w = _rows(got, idx), _rows(want, idx)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    if g != w:
        gs, ws = set(map(repr, g)), set(map(repr, w))
        only_g = sorted(gs - ws)[:3]
        only_w = sorted(ws - gs)[:3]
        raise AssertionError(f"rows differ\nspark only: {only_g}\nsql only: {only_w}")
    return len(g)
