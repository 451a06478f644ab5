"""Helpers to compare a Spark result with a DuckDB result of the same SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

PORTFOLIO_TABLES = ("asset_transactions", "asset_ids", "asset_info", "asset_owner", "quotes", "fx_rates")


def duck_query(folder: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with the portfolio tables of ``folder`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in PORTFOLIO_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    """Rows as tuples of plain Python values, sorted; NaN read as None."""
    out = [tuple(_cell(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _same(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, dt.datetime) or isinstance(b, dt.datetime):
        return pd.Timestamp(a) == pd.Timestamp(b)
    if isinstance(a, dt.date) or isinstance(b, dt.date):
        return pd.Timestamp(a).date() == pd.Timestamp(b).date()
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(float(a) - float(b)) <= tol * (1 + abs(float(b)))
    return str(a) == str(b)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-9) -> None:
    """Equal as multisets of rows over the actual frame's columns, floats within ``tol``."""
    columns = list(actual.columns)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a, b = rows(actual, columns), rows(expected, columns)
    for i, (ra, rb) in enumerate(zip(a, b)):
        assert all(_same(x, y, tol) for x, y in zip(ra, rb)), f"row {i}: {ra} != {rb}"
