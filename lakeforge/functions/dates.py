"""Calendar buckets and time arithmetic as column expressions (session zone is UTC)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The default as-of time: 2026-07-01 00:00:00 UTC.
DEFAULT_AS_OF = dt.datetime(2026, 7, 1, 0, 0, 0)


def as_of_ts(as_of: dt.datetime | str | None = None) -> Column:
    """The as-of time as a UTC timestamp literal."""
    value = as_of or DEFAULT_AS_OF
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def as_of_ntz(as_of: dt.datetime | str | None = None) -> Column:
    """The as-of time as a wall-clock (no zone) timestamp, for audit columns."""
    return as_of_ts(as_of).cast("timestamp_ntz")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def day_start(ts: str | Column) -> Column:
    """Midnight starting the timestamp's day."""
    return F.date_trunc("day", F.col(ts) if isinstance(ts, str) else ts)


def hour_start(ts: str | Column) -> Column:
    return F.date_trunc("hour", F.col(ts) if isinstance(ts, str) else ts)


def year_month(ts: str | Column) -> Column:
    """``year * 100 + month``, e.g. 202603."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (F.year(c) * 100 + F.month(c)).cast("int")


def status_class(code: str = "status_code") -> Column:
    """HTTP status class: the status code divided by 100, fraction dropped."""
    return F.expr(f"`{code}` div 100").cast("int")
