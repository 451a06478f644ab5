"""Numeric column helpers with the rounding and exactness rules of the reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quantities are summed exactly as decimals with 8 places, so a position sold
# down to zero is zero and not a float residue.
QTY_TYPE = "decimal(28,8)"
# Values are summed as decimals so the total does not depend on summation order.
VALUE_TYPE = "decimal(30,10)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN read as null; other values unchanged."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def exact_qty(c: str | Column = "quantity") -> Column:
    """A quantity taken to 8 decimal places, for exact sums."""
    return col(c).cast(QTY_TYPE)


def r2(c: str | Column) -> Column:
    """Round to two decimals, halves away from zero: round(x * 100) / 100.

    Rounding the scaled value, not ``round(x, 2)``, matches how the reports
    have always rounded doubles such as 1.005.
    """
    return F.round(col(c) * 100, 0) / 100


def r2_decimal(c: str | Column) -> Column:
    """Round an exact decimal sum to two places, halves away from zero, as a double.

    Rounding the decimal itself, before any conversion to double, keeps sums such
    as 39122.005 from turning into 39122.004999... and rounding down.
    """
    return F.round(col(c), 2).cast("double")


def safe_div(num: str | Column, den: str | Column) -> Column:
    """num / den, null when den is 0 or null."""
    return F.try_divide(col(num), col(den))


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def in_range(c: str | Column, start: str | dt.date | None, end: str | dt.date | None) -> Column:
    """start <= c < end, for the bounds given."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (col(c) >= F.lit(as_date(start)))
    if end is not None:
        cond = cond & (col(c) < F.lit(as_date(end)))
    return cond


def dates_between(start: str | dt.date, end: str | dt.date) -> Column:
    """Array of every day with start <= day < end (empty when end <= start)."""
    s, e = as_date(start), as_date(end)
    if e <= s:
        return F.array().cast("array<date>")
    return F.sequence(F.lit(s), F.lit(e - dt.timedelta(days=1)), F.expr("interval 1 day"))
