"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("movie_pages", "landed_pages", "page_requests", "published_catalog", "genre_codes", "tv_page_requests", "tv_genre_codes", "synopses")


def tables_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9) if abs(v) < 1e12 else float(f"{v:.12g}")
    if isinstance(v, Decimal):
        return norm(float(v))
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    return v


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _key(r):
    return tuple((x is None, repr(x)) for x in r)


def assert_same_rows(got, want, label=""):
    g = sorted(got, key=_key)
    w = sorted(want, key=_key)
    if g != w:
        missing = [r for r in w if r not in g][:5]
        extra = [r for r in g if r not in w][:5]
        raise AssertionError(f"{label}: {len(g)} rows vs {len(w)} expected\nmissing: {missing}\nextra: {extra}")


def assert_matches_sql(df, con, sql, label=""):
    want_cols = [d[0] for d in con.execute(sql).description]
    assert list(df.columns) == want_cols, f"{label}: columns {df.columns} != {want_cols}"
    assert_same_rows(spark_rows(df), duck_rows(con, sql), label)
