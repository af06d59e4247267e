"""Helpers to compare Spark results with DuckDB results of the same SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["pool_tapes", "model_configs", "rate_paths", "rate_curves", "projection_runs",
          "market_rates", "behavior_configs", "pages", "embeddings"]


def duck(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over the input tables of ``root`` registered as views.

    Returns column names and rows (nulls as None, NaN as float NaN).
    """
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df, cols: list[str]) -> list[tuple]:
    """Rows of a Spark DataFrame in column order ``cols``."""
    return [tuple(r) for r in df.select(*cols).collect()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    return v


def _close(a, b, rtol, atol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rtol, atol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rtol, abs_tol=atol) or (
            math.isinf(float(a)) and a == b)
    return a == b


def _sort_key(row):
    def k(x):
        if x is None:
            return (0, "")
        if isinstance(x, float):
            return (1, f"{x:.6e}")
        if isinstance(x, tuple):
            return (2, str(tuple(k(y) for y in x)))
        return (3, str(x))
    return tuple(k(x) for x in row)


def assert_same(spark_df, duck_result, rtol: float = 1e-9, atol: float = 1e-9) -> None:
    """Rows of a Spark DataFrame and a DuckDB result match as multisets.

    Floats match within tolerance; NaN equals NaN; nulls equal nulls.
    """
    cols, drows = duck_result
    a = sorted([tuple(_norm(x) for x in r) for r in spark_rows(spark_df, cols)], key=_sort_key)
    b = sorted([tuple(_norm(x) for x in r) for r in drows], key=_sort_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, rtol, atol)]
    assert not bad, f"{len(bad)} rows differ, e.g. spark {bad[0][0]} vs duckdb {bad[0][1]}"
