"""Strict parsers for dirty string columns. Unparseable values yield null instead of an error.

Spark's casts accept formats that are invalid in the extracts (`1e3`, `+5`, `y`, a bare year), so
each parser validates the format first. This also avoids the cost of an exception per bad value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_NUMBER = r"^ *-?[0-9]+(?:\.[0-9]+)? *\z"
_YEAR = r"(?!0000)[0-9]{4}"
_ISO_DATE = rf"^{_YEAR}-[0-9][0-9]?-[0-9][0-9]?(?![0-9])"
# A leading number from 1 to 12 is parsed as the month. If that date is invalid, the day-first
# interpretation is invalid too, so the regex alone determines the field order.
_SLASH_DATE = (
    r"^(?:(0?[1-9]|1[0-2])/([0-9][0-9]?)|([0-9][0-9])/([0-9][0-9]?))"
    rf"/({_YEAR})(?![0-9])"
)
_SLASH_DATE_AS_ISO = "$5-$1$4-$2$3"
_TIME_OF_DAY = r"^(?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?\z"


def null_if_in(text: Column, *placeholders: str) -> Column:
    """Replace values that exactly match one of the placeholders with null."""
    return F.when(~text.isin(*placeholders), text)


def parse_decimal(text: Column, decimal_type: DecimalType) -> Column:
    """Parse a plain decimal number, rounding half away from zero. Return null on overflow."""
    return F.when(text.rlike(_NUMBER), text.try_cast(decimal_type))


def parse_whole_number(text: Column) -> Column:
    """Parse a plain decimal number as an int, truncating the fraction. Return null on overflow."""
    return F.when(text.rlike(_NUMBER), F.substring_index(text, ".", 1).try_cast("int"))


def parse_flag(text: Column, *true_values: str) -> Column:
    """Return whether the lowercased text is in the lowercase `true_values`. Null yields false."""
    return F.coalesce(F.lower(text).isin(*true_values), F.lit(False))


def parse_iso_date(text: Column) -> Column:
    """Parse a leading year-month-day date, ignoring any trailing text such as a time."""
    return F.regexp_substr(text, F.lit(_ISO_DATE)).try_cast("date")


def parse_mixed_date(text: Column) -> Column:
    """Parse text with a slash as M/d/yyyy, falling back to d/M/yyyy, and other text as yyyy-M-d."""
    slash_date = F.regexp_substr(text, F.lit(_SLASH_DATE))
    iso_date = F.regexp_replace(slash_date, _SLASH_DATE, _SLASH_DATE_AS_ISO)
    return F.when(text.contains("/"), iso_date.try_cast("date")).otherwise(
        parse_iso_date(text)
    )


def parse_time_of_day(text: Column) -> Column:
    """Normalise H:mm or HH:mm, with optional seconds, to an HH:mm:ss string."""
    with_seconds = F.when(F.length(text) > 5, text).otherwise(
        F.concat(text, F.lit(":00"))
    )
    return F.when(text.rlike(_TIME_OF_DAY), F.lpad(with_seconds, 8, "0"))
