"""Time helpers.

Instants are stored in UTC; business dates and months are judged in a local
zone.  Column helpers use the two-argument ``convert_timezone``, whose result
does not depend on the session time zone.  Driver-side helpers turn a run
timestamp into the literal months or dates a job filters on, so Catalyst can
push them into the scan.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UTC = dt.timezone.utc
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)


def instant(value: dt.datetime | str) -> dt.datetime:
    """Parse a run timestamp into an aware UTC datetime.

    Strings are ISO-8601; a string or datetime without an offset is taken as UTC.
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def from_micros(value: int) -> dt.datetime:
    """The instant of a number of microseconds since 1970.

    Rows collected from Spark hold timestamps without a zone, in the zone of the machine that asks.  Jobs
    therefore collect ``unix_micros`` and come back through here, which gives the same instant everywhere.
    """
    return _EPOCH + dt.timedelta(microseconds=value)


def to_micros(value: dt.datetime | str) -> int:
    """Microseconds since 1970 of an instant."""
    return (instant(value) - _EPOCH) // dt.timedelta(microseconds=1)


def latest_instant(rows: DataFrame, column: str) -> dt.datetime | None:
    """The largest timestamp of a column, or None if it has none."""
    last = rows.agg(F.max(F.unix_micros(column))).first()[0]
    return None if last is None else from_micros(last)


def ts_lit(value: dt.datetime | str) -> Column:
    """A timestamp literal for an instant."""
    return F.lit(instant(value)).cast("timestamp")


def local_wall_time(ts: Column | str, tz: str) -> Column:
    """Wall-clock time of an instant in ``tz`` as TIMESTAMP_NTZ."""
    return F.convert_timezone(None, F.lit(tz), F.col(ts) if isinstance(ts, str) else ts)


def local_date(ts: Column | str, tz: str) -> Column:
    """Calendar date of an instant in ``tz``."""
    return F.to_date(local_wall_time(ts, tz))


def local_day_text(ts: Column | str, tz: str) -> Column:
    """``yyyy-MM-dd`` of an instant in ``tz``."""
    return F.date_format(local_date(ts, tz), "yyyy-MM-dd")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    return local_date(ts, "UTC")


def local_date_of(value: dt.datetime | str, tz: str) -> dt.date:
    """Calendar date of an instant in ``tz``, on the driver."""
    return instant(value).astimezone(ZoneInfo(tz)).date()


def month_text(day: dt.date) -> str:
    """``yyyyMM`` of a date."""
    return f"{day.year:04d}{day.month:02d}"


def months_before(value: dt.datetime | str, n: int, tz: str = "UTC") -> str:
    """``yyyyMM`` of the calendar month ``n`` months before the one holding the instant in ``tz``."""
    day = local_date_of(value, tz)
    index = day.year * 12 + (day.month - 1) - n
    return f"{index // 12:04d}{index % 12 + 1:02d}"


def previous_month(value: dt.datetime | str, tz: str = "UTC") -> str:
    """The calendar month before the instant's month, as ``yyyyMM`` (year rollover included)."""
    return months_before(value, 1, tz)


def at_local_hour(value: dt.datetime | str, hour: int, tz: str) -> dt.datetime:
    """The instant of ``hour``:00 local time on the local date of ``value``."""
    day = local_date_of(value, tz)
    local = dt.datetime(day.year, day.month, day.day, hour, tzinfo=ZoneInfo(tz))
    return local.astimezone(UTC)
