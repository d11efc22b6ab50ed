"""Comparison of Spark results with check SQL run on DuckDB."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["shop_click_log", "form_entries", "click_uploads", "code_labels"]


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duck_connection(tables_dir)
    try:
        return con.execute(sql).df()
    finally:
        con.close()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, datetime.datetime):
        if value.time() == datetime.time(0):
            return value.date()
        return value
    if isinstance(value, np.ndarray):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def _key(value, digits: int):
    if isinstance(value, float):
        return (False, f"{round(value, digits):.{digits}f}")
    if isinstance(value, tuple):
        return (False, str(tuple(_key(v, digits) for v in value)))
    return (value is None, str(value))


def rows_of(frame: pd.DataFrame, digits: int = 6) -> list[tuple]:
    rows = [tuple(_norm(v) for v in rec) for rec in frame.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple(_key(v, digits) for v in r))


def same_value(a, b, tol: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    return a == b


def assert_matches_sql(df, tables_dir: str, sql: str, digits: int = 6, tol: float = 1e-9) -> None:
    """The Spark DataFrame equals the SQL result: columns, rows, values."""
    expected = run_sql(tables_dir, sql)
    actual = df.toPandas()
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected), (len(actual), len(expected))
    got, want = rows_of(actual, digits), rows_of(expected, digits)
    for g, w in zip(got, want):
        assert same_value(g, w, tol), (g, w)
