"""UTC calendar parts of timestamps, independent of the session time zone.

Timestamps are instants; the day, hour or week they fall in is computed
from seconds since the epoch, so the result is UTC whatever
``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = 86_400


def _epoch_days(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(_DAY * 1_000_000)).cast("int")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of ``ts``."""
    return F.date_from_unix_date(_epoch_days(ts))


def utc_week_start(ts: Column) -> Column:
    """The Monday (UTC date) that starts the ISO week of ``ts``."""
    days = _epoch_days(ts)
    # 1970-01-01 was a Thursday, three days after a Monday.
    return F.date_from_unix_date(days - F.pmod(days + F.lit(3), F.lit(7)))


def utc_hour_start(ts: Column) -> Column:
    """``ts`` truncated to its whole UTC hour."""
    hour_us = 3_600 * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(hour_us)) * F.lit(hour_us))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
