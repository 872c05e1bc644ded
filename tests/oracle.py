"""Run reference SQL in DuckDB over a data folder and compare with a Spark result."""

from __future__ import annotations

import datetime
import decimal
import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(s: pd.Series) -> pd.Series:
    if s.dtype == object and len(s.dropna()) and isinstance(s.dropna().iloc[0], decimal.Decimal):
        return s.astype(float)
    if s.dtype == object and len(s.dropna()) and isinstance(s.dropna().iloc[0], datetime.date):
        s = pd.to_datetime(s)
    if pd.api.types.is_datetime64_any_dtype(s):
        return s.astype("datetime64[us]")
    if pd.api.types.is_bool_dtype(s) or str(s.dtype) == "boolean":
        return s.astype(object).where(s.notna(), None)
    if pd.api.types.is_integer_dtype(s):
        return s.astype("Float64").astype(float)
    return s


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str], rtol: float = 1e-9,
                atol: float = 1e-9, ordered: bool = False) -> None:
    """Same columns and rows (matched on ``key`` unless ``ordered``), floats within tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = actual.apply(_norm)
    e = expected.apply(_norm)
    if not ordered:
        a = a.sort_values(key, kind="stable").reset_index(drop=True)
        e = e.sort_values(key, kind="stable").reset_index(drop=True)
    else:
        a = a.reset_index(drop=True)
        e = e.reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], e[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv = pd.to_numeric(x, errors="coerce").to_numpy(dtype=float)
            yv = pd.to_numeric(y, errors="coerce").to_numpy(dtype=float)
            bad = ~(np.isclose(xv, yv, rtol=rtol, atol=atol) | (np.isnan(xv) & np.isnan(yv)))
        else:
            xs = x.astype(object).where(x.notna(), None)
            ys = y.astype(object).where(y.notna(), None)
            bad = np.array([not (p == q or (p is None and q is None)) for p, q in zip(xs, ys)])
        assert not bad.any(), f"column {c}: {int(bad.sum())} mismatches, first rows\n{a[bad].head()}\n{e[bad].head()}"


def compare_query(spark_df, data_dir: str, sql: str, key: list[str], **kw) -> None:
    assert_same(spark_df.toPandas(), duck(data_dir, sql), key, **kw)
