"""Compare a Spark DataFrame with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ["retail_lines", "wine_samples", "svm_lines", "people", "relations"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int = 9):
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if v == 0:
            return ("f", 0.0)
        return ("f", float(f"{v:.{digits}g}"))
    if isinstance(v, int):
        return ("f", float(v)) if abs(v) < 2**53 else ("i", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x, digits) for x in v))
    if isinstance(v, datetime.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, datetime.date):
        return ("d", v.isoformat())
    return ("s", str(v))


def normalised(rows, digits: int = 9):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=repr)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def sql_rows(base_dir: str, sql: str):
    con = duck(base_dir)
    try:
        return con.execute(sql).fetchall()
    finally:
        con.close()


def assert_same(df, base_dir: str, sql: str, digits: int = 9):
    got = normalised(spark_rows(df), digits)
    want = normalised(sql_rows(base_dir, sql), digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference: {g} != {w}"
