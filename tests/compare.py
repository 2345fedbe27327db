"""Comparison of a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("activity_records", "activity_lines", "cell_grid", "cell_load", "feed_manifest")


def duckdb_rows(data_dir: str, sql: str):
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
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if v is None:
        return ("n", None)
    return ("s", str(v))


def _sort_key(row):
    out = []
    for kind, v in row:
        if kind == "f":
            out.append((kind, 1 if math.isnan(v) else 0, 0.0 if math.isnan(v) else round(v, 6)))
        else:
            out.append((kind, 0, "" if v is None else v))
    return out


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    ka, va = a
    kb, vb = b
    if ka == "f" or kb == "f":
        if va is None or vb is None:
            return va is None and vb is None
        fa, fb = float(va), float(vb)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    return va == vb


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_cols, spark_rows, duck_cols, duck_rows, ordered=False):
    assert list(spark_cols) == list(duck_cols), (spark_cols, duck_cols)
    assert len(spark_rows) == len(duck_rows), (len(spark_rows), len(duck_rows))
    a = [[_norm(v) for v in r] for r in spark_rows]
    b = [[_norm(v) for v in r] for r in duck_rows]
    if not ordered:
        a.sort(key=_sort_key)
        b.sort(key=_sort_key)
    for ra, rb in zip(a, b):
        assert all(_close(x, y) for x, y in zip(ra, rb)), (ra, rb)
