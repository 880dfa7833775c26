"""Calendar attributes of a date, independent of the session's locale and time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()
WEEKDAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()


def is_pre_gregorian(day: Column) -> Column:
    """Return whether the date is before 1583. Filters used only for pruning should keep such dates.

    Spark pushes predicates down to Parquet using a calendar that omits ten days of October 1582.
    """
    return day < F.expr("DATE '1583-01-01'")


def month_key(day: Column) -> Column:
    """Return the month as a yyyyMM integer."""
    return F.year(day) * 100 + F.month(day)


def date_key(day: Column) -> Column:
    """Return the date as a yyyyMMdd integer."""
    return month_key(day) * 100 + F.dayofmonth(day)


def monday_week(day: Column) -> Column:
    """Return the week of the year (0 to 53), where week 1 starts on the first Monday.

    Unlike the ISO weeks of `weekofyear`, these never span a year boundary.
    """
    return F.floor((F.dayofyear(day) + 6 - F.weekday(day)) / 7).cast("int")


def month_name(day: Column) -> Column:
    """Return the full English month name."""
    return F.element_at(F.lit(MONTH_NAMES), F.month(day))


def weekday_name(day: Column) -> Column:
    """Return the full English weekday name."""
    return F.element_at(F.lit(WEEKDAY_NAMES), F.weekday(day) + 1)
