"""Order-free comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import os

import duckdb

TABLES = ("view_log", "stock_counts", "key_lines", "run_files", "index_catalog", "view_log_versions", "source_transactions", "source_faults")


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def bag(rows):
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)


def duckdb_rows(sf_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.sql(sql).fetchall()


def assert_same(spark_df, sf_dir: str, sql: str):
    got = bag(spark_df.collect())
    want = bag(duckdb_rows(sf_dir, sql))
    assert got == want, (
        f"{sum(got.values())} rows vs {sum(want.values())} expected; "
        f"extra {list((got - want).items())[:3]}, missing {list((want - got).items())[:3]}"
    )
