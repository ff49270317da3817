"""Helpers to compare Spark job output with DuckDB statements."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

LANDED = (
    "artist", "album", "genre", "media_type", "track", "playlist", "playlist_track",
    "employee", "customer", "invoice", "invoice_line",
)


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for e in LANDED:
        path = os.path.join(root, f"landed_{e}.parquet")
        con.execute(f"CREATE VIEW landed_{e} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    res = con.execute(sql)
    return [tuple(_norm(v) for v in r) for r in res.fetchall()]


def _py(v):
    import datetime as dt
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def diff(spark_rows: list[tuple], duck_rows: list[tuple], limit: int = 5):
    """Multiset difference in both directions (empty lists when equal)."""
    from collections import Counter

    a = Counter(tuple(_py(x) for x in r) for r in spark_rows)
    b = Counter(tuple(_py(x) for x in r) for r in duck_rows)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return only_a, only_b
