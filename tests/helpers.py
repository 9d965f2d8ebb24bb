"""Shared helpers: DuckDB over the raw tables, and frame comparison."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("trip_records", "trip_csv_lines", "refresh_requests")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{source_dir}/{t}.parquet'")
    return con


def _prep(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime"):
            df[c] = df[c].astype("datetime64[us]")
        elif df[c].dtype == object:
            df[c] = df[c].map(
                lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else str(v)
            )
    cols = list(df.columns)
    return df.sort_values(cols, na_position="first", key=lambda s: s.astype(str)).reset_index(drop=True)


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, tolerances: dict[str, float] | None = None):
    """Equal as multisets of rows; floats within a tolerance per column."""
    tolerances = tolerances or {}
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    a, b = _prep(got), _prep(want)
    for c in a.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv, yv = x.astype(float), y.astype(float)
            tol = tolerances.get(c, 1e-9)
            bad = ~(((xv - yv).abs() <= tol) | (xv.isna() & yv.isna()))
        else:
            bad = ~((x.astype(str) == y.astype(str)) | (x.isna() & y.isna()))
        assert not bad.any(), f"column {c}: {a[bad].head(3).to_dict('records')} vs {b[bad].head(3).to_dict('records')}"
