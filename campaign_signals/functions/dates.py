"""Date expressions used by the reports and the digest.

All of them are independent of the session time zone: UTC dates of timestamps
are computed from epoch microseconds, not through the session's zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def week_start(d: Column) -> Column:
    """The Sunday on or before ``d`` (weeks start on Sunday)."""
    return F.date_sub(d, F.dayofweek(d) - F.lit(1))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def to_date_value(value: dt.date | str) -> dt.date:
    """Accept a ``date`` or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def to_utc_instant(value: dt.datetime | str) -> dt.datetime:
    """Accept an aware ``datetime`` or ISO text; naive values are taken as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def end_of_day_utc(day: dt.date) -> dt.datetime:
    """The last microsecond of ``day`` in UTC."""
    return dt.datetime.combine(day, dt.time.max, tzinfo=dt.timezone.utc)


def sunday_on_or_before(day: dt.date) -> dt.date:
    """Python-side twin of :func:`week_start` for literal dates."""
    return day - dt.timedelta(days=(day.weekday() + 1) % 7)


def ts_lit(value: dt.datetime) -> Column:
    """A timestamp literal for an instant, exact to the microsecond."""
    inst = to_utc_instant(value)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (inst - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))
