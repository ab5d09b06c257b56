"""Comparison helpers: Spark results against DuckDB over the same Parquet feed."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame


def duck(feed_root: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with each feed table registered as a view under its name."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(feed_root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, dt.date):
        return v.strftime("%Y-%m-%d 00:00:00.000000")
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if hasattr(v, "isoformat"):
        return str(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df: DataFrame, drop: tuple[str, ...] = ()) -> list[tuple]:
    cols = [c for c in df.columns if c not in drop]
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=repr)


def rows_of_pandas(pdf: pd.DataFrame, drop: tuple[str, ...] = ()) -> list[tuple]:
    cols = [c for c in pdf.columns if c not in drop]
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=repr)


def assert_same_bag(df: DataFrame, expected: pd.DataFrame, drop: tuple[str, ...] = ()) -> None:
    """Same columns in the same order and the same rows as a bag (order-insensitive)."""
    assert [c for c in df.columns if c not in drop] == [c for c in expected.columns if c not in drop]
    got = rows_of_spark(df, drop)
    want = rows_of_pandas(expected, drop)
    assert len(got) == len(want), (len(got), len(want))
    if got != want:
        have = set(got)
        missing = [r for r in want if r not in have][:5]
        raise AssertionError(f"first differing expected rows: {missing}")
