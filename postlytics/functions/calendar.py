"""UTC calendar fields of timestamps, independent of the session time zone.

Spark renders ``year()`` or ``hour()`` in the session zone. The reports count
by UTC calendar units, so these helpers derive them from epoch microseconds.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("int"))


def utc_year(ts: Column | str) -> Column:
    return F.year(utc_date(ts))


def utc_month_start(ts: Column | str) -> Column:
    """First day of the UTC month, as a date."""
    return F.trunc(utc_date(ts), "month")


def utc_hour(ts: Column | str) -> Column:
    """Hour of the day, 0 to 23, in UTC."""
    return (F.pmod(F.unix_micros(_col(ts)), F.lit(MICROS_PER_DAY)) / MICROS_PER_HOUR).cast("int")


def utc_hour_start(ts: Column | str) -> Column:
    """The instant truncated to the whole UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def iso_day_of_week(ts: Column | str) -> Column:
    """ISO day of week of the UTC date: 1 Monday to 7 Sunday."""
    return F.weekday(utc_date(ts)) + 1


def utc_timestamp(year: int, month: int = 1, day: int = 1) -> Column:
    """Literal timestamp at UTC midnight of the given day."""
    moment = datetime(year, month, day, tzinfo=timezone.utc)
    micros = int((moment - _EPOCH).total_seconds()) * 1_000_000
    return F.timestamp_micros(F.lit(micros))


def in_years(ts: Column | str, first: int, last: int) -> Column:
    """UTC year of ``ts`` within ``[first, last]``; NULL times drop out.

    Written as a half-open range of instants so that a stored timestamp
    column can use it for Parquet row-group skipping.
    """
    ts = _col(ts)
    return (ts >= utc_timestamp(first)) & (ts < utc_timestamp(last + 1))
