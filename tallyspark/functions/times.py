"""Time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(
        F.floor(F.unix_micros(col) / F.lit(_MICROS_PER_DAY)).cast("int")
    )


def utc_week(ts: str | Column) -> Column:
    """The Monday of a timestamp's week, in UTC."""
    return F.trunc(utc_day(ts), "week")
