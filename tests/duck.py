"""Run reference SQL in DuckDB over a folder of Parquet tables and compare with Spark rows."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def run_sql(folder: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same(df, folder: str, sql: str) -> None:
    cols, expected = run_sql(folder, sql)
    got = [tuple(r) for r in df.collect()]
    assert list(df.columns) == list(cols)
    missing, extra = bag(expected) - bag(got), bag(got) - bag(expected)
    assert not missing and not extra, f"missing={list(missing.items())[:3]} extra={list(extra.items())[:3]}"
