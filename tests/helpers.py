"""Comparing Spark results with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import os

import duckdb
import pandas as pd


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in glob.glob(f"{root}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM '{f}'")
    return con


def normal(v):
    """A value in a form both engines agree on: numbers rounded, instants in UTC."""
    if v is None or v is pd.NaT or v is pd.NA or (isinstance(v, float) and v != v):
        return None
    if isinstance(v, bool):
        return str(v)
    if hasattr(v, "as_tuple") or isinstance(v, (float, int)) or type(v).__name__.startswith(("int", "float")):
        f = round(float(v), 6)
        return str(int(f)) if f.is_integer() else str(f)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return str(v.date()) if v.time() == dt.time(0) else str(v)
    if isinstance(v, dt.date):
        return str(v)
    return str(v)


def rows(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return sorted((tuple(normal(v) for v in r) for r in pdf[cols].astype(object).values.tolist()), key=str)


def assert_same(spark_df, sql: str, root: str) -> int:
    """Assert that a Spark DataFrame and a SQL statement give the same multiset of rows."""
    cols = spark_df.columns
    got = rows(spark_df.toPandas(), cols)
    want = rows(duckdb_over(root).sql(sql).df(), cols)
    only_spark = [r for r in got if r not in want][:3]
    only_sql = [r for r in want if r not in got][:3]
    assert got == want, f"spark-only {only_spark}, sql-only {only_sql}"
    return len(got)
