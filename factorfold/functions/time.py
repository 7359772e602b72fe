"""Calendar arithmetic on instants and dates.

A month is identified by the consecutive index ``year * 12 + month - 1`` so
that neighbouring months differ by one and window range frames can address
"the month before" without counting rows.  Instants are mapped to UTC dates
through epoch microseconds, which keeps results independent of the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_MINUTE = 60_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def date_month_period(d: Column | str) -> Column:
    """Month index ``year * 12 + month - 1`` of a date, as a long."""
    d = _col(d)
    return (F.year(d).cast("long") * 12 + F.month(d) - 1).cast("long")


def instant_month_period(ts: Column | str) -> Column:
    """Month index of an instant, taking its calendar month in UTC."""
    return date_month_period(utc_date(ts))


def period_month_start(p: Column | str) -> Column:
    """First calendar day of month index `p`."""
    p = _col(p)
    year = F.floor(p / 12).cast("int")
    month = (F.pmod(p, F.lit(12)) + 1).cast("int")
    return F.make_date(year, month, F.lit(1))


def month_end_instant(p: Column | str) -> Column:
    """First instant (UTC) of the month after month index `p`."""
    nxt = period_month_start(_col(p) + 1)
    return F.timestamp_micros(F.unix_date(nxt).cast("long") * F.lit(MICROS_PER_DAY))
