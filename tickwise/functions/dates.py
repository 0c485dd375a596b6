"""Date parsing and UTC day arithmetic.

Dates are typed by people and vendors as ``yyyyMMdd`` or ``yyyy-MM-dd``;
both are accepted everywhere.  Days of timestamps are UTC days computed from
the instant itself, so results never depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Either accepted form of a typed date.
DATE_TEXT = r"^([0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2})$"


def compact_day(text: Column) -> Column:
    """Date from text already known to be ``yyyyMMdd`` or ``yyyy-MM-dd``."""
    return F.try_to_date(F.translate(text, "-", ""), "yyyyMMdd")


def parse_day(text: Column | str) -> Column:
    """Calendar date from ``yyyyMMdd`` or ``yyyy-MM-dd``; NULL when invalid."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(DATE_TEXT), compact_day(t))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp, independent of the session zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(
        F.floor(F.unix_micros(t) / F.lit(MICROS_PER_DAY)).cast("int")
    )


def utc_midnight(day: dt.date) -> dt.datetime:
    """Start of a UTC day as an aware datetime, for pushed-down ranges."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def as_date(value: dt.date | str) -> dt.date:
    """Accept a date or a ``yyyyMMdd`` / ``yyyy-MM-dd`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    s = str(value).strip()
    for fmt in ("%Y%m%d", "%Y-%m-%d"):
        try:
            return dt.datetime.strptime(s, fmt).date()
        except ValueError:
            continue
    raise ValueError(f"not a yyyyMMdd or yyyy-MM-dd date: {value!r}")
