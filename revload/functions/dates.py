"""UTC calendar arithmetic that does not depend on the session time zone.

Timestamps are instants; their UTC day is taken from the epoch microseconds,
so a month boundary is the same on every cluster whatever its time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, as a date."""
    days = F.floor(F.unix_micros(F.col(ts) if isinstance(ts, str) else ts) / F.lit(_MICROS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC month of a timestamp, as a date."""
    return F.trunc(utc_date(ts), "month")


def month_of(d: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(F.col(d) if isinstance(d, str) else d, "month")


def month_start_instant(month: Column | str) -> Column:
    """The first instant (00:00 UTC) of a day, as a timestamp."""
    m = F.col(month) if isinstance(month, str) else month
    return F.timestamp_seconds(F.unix_date(m).cast("long") * F.lit(86_400))


def utc_instant(value: _dt.date | _dt.datetime) -> Column:
    """A literal instant: midnight UTC of a date, or a naive datetime read as UTC."""
    if not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is not None:
        value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    epoch = _dt.datetime(1970, 1, 1)
    micros = (value - epoch) // _dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def to_date(value: _dt.date | str) -> _dt.date:
    """Accept a date or an ISO ``yyyy-MM-dd`` text."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(value)
