"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("qa_evaluations", "qa_agents", "kpi_targets")


def duck_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, float)):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _sortable(row):
    return tuple((x is None, "" if x is None else (repr(x) if not isinstance(x, (int, float)) else f"{x:+030.10f}")) for x in row)


def assert_same(spark_df, sql: str, data_dir: str, tol: float = 1e-9, ordered: bool = False):
    cols, drows = duck_rows(sql, data_dir)
    assert list(cols) == list(spark_df.columns), (cols, spark_df.columns)
    srows = [tuple(_norm(x) for x in r) for r in spark_df.collect()]
    drows = [tuple(_norm(x) for x in r) for r in drows]
    assert len(srows) == len(drows), (len(srows), len(drows))
    if not ordered:
        srows = sorted(srows, key=_sortable)
        drows = sorted(drows, key=_sortable)
    for i, (a, b) in enumerate(zip(srows, drows)):
        for c, x, y in zip(cols, a, b):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert abs(x - y) <= tol * max(1.0, abs(x)), (i, c, x, y, a, b)
            else:
                assert x == y, (i, c, x, y, a, b)
