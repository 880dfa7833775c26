"""Exact decimal arithmetic for report metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600


def to_report_decimal(value: Column, scale: int = 2) -> Column:
    """Cast to the decimal type used for all report metrics, rounding half away from zero."""
    return value.cast(DecimalType(28, scale))


def rounded_ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """Return the exact quotient rounded once, half away from zero, or null for a zero denominator.

    Decimal division already rounds, and double rounding can give the wrong result near a midpoint.
    Integer division avoids this by truncating the quotient after one guard digit.
    """
    multiplier = F.lit(10 ** (scale + 1))
    divisor = F.when(denominator != 0, to_report_decimal(denominator, 4))
    scaled_quotient = F.call_function(
        "div", to_report_decimal(numerator, 4) * multiplier, divisor
    )
    return to_report_decimal(
        scaled_quotient.cast(DecimalType(19, 0)) / multiplier, scale
    )


def hours(seconds: Column) -> Column:
    """Convert seconds to hours, rounded to two decimal places."""
    return rounded_ratio(seconds, F.lit(SECONDS_PER_HOUR))


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))
