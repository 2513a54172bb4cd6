"""Multiset comparison of a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import os

import duckdb
import numpy as np
import pandas as pd

DECIMALS = 6


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _rounded(v: float) -> float:
    """To ``DECIMALS`` places; sums of money above 1e9 to two, since a double's last digits depend on the order of rows."""
    return float(round(v, 2 if abs(v) > 1e9 else DECIMALS))


def _plain(v):
    if isinstance(v, float):
        return _rounded(v)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return int(pd.Timestamp(v).value // 1000)
    return tuple(sorted(v.items())) if isinstance(v, dict) else v


def _norm_col(s: pd.Series) -> pd.Series:
    if pd.api.types.is_datetime64_any_dtype(s):
        if getattr(s.dt, "tz", None) is not None:
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        return s.astype("datetime64[us]").astype("int64").where(s.notna(), None).astype(object)
    if pd.api.types.is_float_dtype(s):
        return s.map(_plain).astype(object).where(s.notna(), None)
    if pd.api.types.is_bool_dtype(s):
        return s.astype(object)
    if pd.api.types.is_integer_dtype(s):
        return s.astype("Int64").astype(object).where(s.notna(), None)
    out = s.astype(object).where(s.notna(), None)
    return out.map(_plain)


def normalize(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    df = df[columns].copy()
    for c in columns:
        df[c] = _norm_col(df[c])
    rows = [tuple(None if (isinstance(v, float) and np.isnan(v)) else v for v in r)
            for r in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def spark_frame(df) -> pd.DataFrame:
    return df.toPandas()


def diff_report(spark_df, duck_df: pd.DataFrame, limit: int = 5) -> str:
    """Empty string when equal as multisets (after rounding), else a short report."""
    sp = spark_frame(spark_df)
    cols = list(sp.columns)
    if sorted(cols) != sorted(duck_df.columns):
        return f"columns differ: spark={cols} duckdb={list(duck_df.columns)}"
    a = normalize(sp, cols)
    b = normalize(duck_df, cols)
    if a == b:
        return ""
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return (f"rows spark={len(a)} duckdb={len(b)}; only in spark: {only_a}; "
            f"only in duckdb: {only_b}")
