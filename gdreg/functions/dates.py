"""Calendar buckets in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86400


def utc_day(ts) -> Column:
    """The UTC calendar day of a timestamp, as a date."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_seconds(ts) / F.lit(_SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_month(ts) -> Column:
    """The first day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_day(ts), "month")
