"""Calendar parts of an instant, computed in UTC whatever the session zone.

Event times are wall-clock UTC.  ``hour()``/``year()`` on a timestamp follow
the session time zone, so these helpers derive the parts from epoch seconds
instead, which keeps results identical on every cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 UTC (sub-seconds truncated)."""
    ts = _col(ts)
    return F.unix_seconds(ts)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    days = F.floor(epoch_seconds(ts) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: Column | str) -> Column:
    """Hour of day (0-23) of an instant in UTC."""
    return F.floor(F.pmod(epoch_seconds(ts), F.lit(SECONDS_PER_DAY)) / F.lit(3600)).cast("int")


def utc_year(ts: Column | str) -> Column:
    return F.year(utc_date(ts))


def utc_month(ts: Column | str) -> Column:
    return F.month(utc_date(ts))


def utc_day_of_week(ts: Column | str) -> Column:
    """1 for Sunday to 7 for Saturday, in UTC."""
    return F.dayofweek(utc_date(ts))


def ntz_epoch_micros(ts_ntz: Column | str) -> Column:
    """Microseconds since the epoch of a zone-free timestamp read as UTC."""
    epoch = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
    return F.timestamp_diff("MICROSECOND", epoch, _col(ts_ntz))
