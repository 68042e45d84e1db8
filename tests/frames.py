"""Comparing a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import os

import duckdb
import pandas as pd


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime64"):
            df[c] = pd.to_datetime(df[c], utc=True).dt.tz_localize(None).astype("datetime64[us]")
        elif df[c].dtype == object:
            df[c] = df[c].map(lambda x: x.isoformat() if hasattr(x, "isoformat") else bytes(x) if isinstance(x, bytearray) else x)
    return df


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-6) -> None:
    """Same multiset of rows; floats within ``rel`` relative error; nulls equal."""
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    assert len(got.columns) == len(expected.columns)
    expected = expected.copy()
    expected.columns = got.columns
    got, expected = _normalise(got), _normalise(expected)
    keys = list(got.columns)
    g = got.sort_values(keys, na_position="first", kind="stable").reset_index(drop=True)
    e = expected.sort_values(keys, na_position="first", kind="stable").reset_index(drop=True)
    for c in keys:
        a, b = g[c], e[c]
        both_null = a.isna() & b.isna()
        if a.dtype.kind == "f" or b.dtype.kind == "f":
            diff = (a.astype(float) - b.astype(float)).abs() > rel * (1 + b.astype(float).abs())
            bad = diff.fillna(True) & ~both_null
        else:
            bad = ~((a == b).fillna(False) | both_null)
        assert not bad.any(), f"column {c}: {int(bad.sum())} rows differ, e.g. {a[bad].head(3).tolist()} vs {b[bad].head(3).tolist()}"


def compare_with_sql(df, folder: str, sql: str) -> None:
    assert_same_rows(df.toPandas(), duck(folder).execute(sql).df())
