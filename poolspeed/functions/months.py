"""Calendar-month helpers on zone-free timestamps."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts(value: str | _dt.date | _dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal, e.g. ``ts("2026-12-01")``."""
    if isinstance(value, (_dt.date, _dt.datetime)):
        value = value.isoformat(sep=" ") if isinstance(value, _dt.datetime) else value.isoformat()
    return F.to_timestamp_ntz(F.lit(str(value)))


def month_start(c) -> Column:
    """First day of the column's calendar month at 00:00, as ``timestamp_ntz``."""
    return F.date_trunc("month", _col(c)).cast("timestamp_ntz")


def month_index(c) -> Column:
    """Months since year 0: year * 12 + month - 1, for month arithmetic."""
    x = _col(c)
    return F.year(x) * F.lit(12) + F.month(x) - F.lit(1)


def add_months_ts(c, n) -> Column:
    """Shift a month-start timestamp by ``n`` calendar months (stays ntz)."""
    n = n if isinstance(n, Column) else F.lit(int(n))
    return F.add_months(F.to_date(_col(c)), n).cast("timestamp_ntz")
