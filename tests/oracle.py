"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"create view {name} as select * from read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return float(f"{v:.9g}")
    if isinstance(v, datetime.datetime) and v.time() == datetime.time(0):
        return v.date()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def rows_of_sql(con, sql: str):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def rows_of_df(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(df, con, sql: str, ordered: bool = False) -> None:
    got, want = rows_of_df(df), rows_of_sql(con, sql)
    if ordered:
        assert got == want
        return
    g, w = Counter(got), Counter(want)
    if g != w:
        only_g = list((g - w).items())[:5]
        only_w = list((w - g).items())[:5]
        raise AssertionError(f"{len(got)} vs {len(want)} rows; only in Spark: {only_g}; only in SQL: {only_w}")
