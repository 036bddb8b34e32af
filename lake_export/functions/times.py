"""Time and status expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(ts)
    days = ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_hour_of_day(ts: Column) -> Column:
    return (F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def utc_weekday(ts: Column) -> Column:
    """Day of week in UTC, 0 = Monday."""
    micros = F.unix_micros(ts)
    days = ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("long")
    # 1970-01-01 was a Thursday (3 when Monday is 0).
    return F.pmod(days + F.lit(3), F.lit(7)).cast("int")


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds with microseconds, as a double."""
    return (F.unix_micros(end) - F.unix_micros(start)).cast("double") / F.lit(1_000_000.0)


def floor_days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded down (negative when end is earlier)."""
    diff = F.unix_micros(end) - F.unix_micros(start)
    return ((diff - F.pmod(diff, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")


def is_2xx(status: Column) -> Column:
    """True for HTTP statuses 200 to 299; false for others and for null."""
    return F.coalesce(status.between(200, 299), F.lit(False))
