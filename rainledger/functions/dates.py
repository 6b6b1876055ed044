"""Calendar arithmetic on the archive's ``yyyyMMdd`` integers, which may be invalid dates.

A *month index* is ``year * 12 + month of year - 1``, so consecutive months differ by one across
year boundaries. None of these expressions raises an error on an invalid date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_DATE = 1700_01_01
MAX_DATE = 2999_12_31
SECONDS_PER_DAY = 86_400


def year_of(date: Column) -> Column:
    """Extract the year from a ``yyyyMMdd`` integer without validating the date."""
    return F.floor(date / 10_000).cast("int")


def to_month_index(date: Column) -> Column:
    """Convert a valid ``yyyyMMdd`` integer to a month index."""
    return year_of(date) * 12 + F.floor(date / 100).cast("int") % 100 - 1


def day_of_month(date: Column) -> Column:
    """Extract the day from a ``yyyyMMdd`` integer without validating the date."""
    return date % 100


def month_index_from_date(date: Column) -> Column:
    """Convert a column of type ``date`` to a month index."""
    return F.year(date) * 12 + F.month(date) - 1


def calendar_year(month_index: Column) -> Column:
    """Return the year of a month index."""
    return F.floor(month_index / 12).cast("int")


def calendar_month(month_index: Column) -> Column:
    """Return the calendar month (1 to 12) of a month index."""
    return month_index % 12 + 1


def year_month_columns(month_index: Column) -> list[Column]:
    """Split a month index into the columns ``yy`` and ``mm``."""
    return [
        calendar_year(month_index).alias("yy"),
        calendar_month(month_index).alias("mm"),
    ]


def to_yyyymm(month_index: Column) -> Column:
    """Convert a month index to a ``yyyyMM`` integer."""
    return calendar_year(month_index) * 100 + calendar_month(month_index)


def month_start(month_index: Column) -> Column:
    """Return the first day of the month as a ``date``."""
    return F.add_months(F.date_from_unix_date(F.lit(0)), month_index - 1970 * 12)


def date_from_month_index(month_index: Column, day: Column) -> Column:
    """Build a ``date`` from a month index and a 1-based day of the month."""
    return F.date_add(month_start(month_index), day - 1)


def days_in_month(month_index: Column) -> Column:
    """Return the number of days in the month."""
    return F.dayofmonth(F.last_day(month_start(month_index)))


def is_valid_date(date: Column) -> Column:
    """Return whether the value is a valid Gregorian date in the years 1700 to 2999."""
    day = day_of_month(date)
    is_in_range = date.between(MIN_DATE, MAX_DATE) & (date % 10_000).between(101, 1231)
    # Most rows short-circuit on day <= 28 and skip the month-length calculation.
    return (
        is_in_range
        & (day >= 1)
        & ((day <= 28) | (day <= days_in_month(to_month_index(date))))
    )


def real_date(date: Column) -> Column:
    """Convert a ``yyyyMMdd`` integer to a ``date``, or null if it is invalid."""
    return F.when(
        is_valid_date(date),
        date_from_month_index(to_month_index(date), day_of_month(date)),
    )


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
