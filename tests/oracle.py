"""Compare Spark results with DuckDB SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.10g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def duck(sql: str, folder: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = [c for c in rel.columns]
    rows = rel.fetchall()
    return cols, [tuple(_norm(v) for v in r) for r in rows]


def spark_rows(df):
    cols = df.columns
    return cols, [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(df, sql: str, folder: str) -> int:
    scols, srows = spark_rows(df)
    dcols, drows = duck(sql, folder)
    assert scols == dcols, (scols, dcols)
    cs, cd = Counter(srows), Counter(drows)
    if cs != cd:
        only_s = list((cs - cd).elements())[:5]
        only_d = list((cd - cs).elements())[:5]
        raise AssertionError(
            f"{len(srows)} spark rows vs {len(drows)} DuckDB rows; "
            f"only spark: {only_s}; only DuckDB: {only_d}"
        )
    return len(srows)
