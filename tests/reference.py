"""Helpers to compare a Spark result with reference SQL run by DuckDB."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import duckdb
import pandas as pd

TABLES = ("burst_log", "workbook_uploads", "posted_records", "report_requests")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def canonical(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, folder: str, sql: str) -> None:
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duckdb_rows(folder, sql)
    assert s_names == d_names, (s_names, d_names)
    left, right = canonical(s_rows), canonical(d_rows)
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        assert a == b, (a, b)
