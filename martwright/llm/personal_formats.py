"""PII formats: how to match and validate a value, parse it into numbers and format it again."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.llm.expressions import extract_matches, let, replace_matches

# The first and last character of each range. A character is only substituted within its range.
_ALPHABETS = "09 az AZ àö ÀÖ øþ ØÞ αρ ΑΡ σω ΣΩ ая АЯ ぁゖ ァヺ 一龥 가힣".split()
_LETTER = f"[{''.join(f'{first}-{last}' for first, last in _ALPHABETS)}]"
_ALPHABET_RANGES = [[(ord(first), ord(last)) for first, last in _ALPHABETS]]
# Hexadecimal digits map to hexadecimal digits.
_KEY_CHARACTER_RANGES = [
    [(ord(first), ord(last)) for first, last in "09 af gz AF GZ".split()]
]
# Zeros are preserved, so compressed and expanded forms of an IPv6 address get the same pseudonym.
_NONZERO_HEX_RANGES = [[(ord(first), ord(last)) for first, last in "19 af AF".split()]]
_DIGIT_RANGES = [[(0, 9)]]

# Country codes by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    20: "AT|LU",
    21: "CH",
    22: "DE|GB|IE",
    24: "CZ|ES|RO|SE",
    25: "PT",
    27: "FR|GR|IT",
    28: "HU|PL",
}

# The 73,049 days from 1900 to 2099 factor exactly into 17 * 4,297.
_FIRST_DAY = "1900-01-01"
_DAY_GROUPS = 17
_DAYS_PER_GROUP = 4297
_DAY_RANGES = [[(0, _DAY_GROUPS - 1)], [(0, _DAYS_PER_GROUP - 1)]]
_MONTHS = (
    "January February March April May June July August September October November December"
).split()

_END_BOUNDARY = r"(?![\p{L}\p{N}]|\.\d)"


@dataclass(frozen=True)
class PiiFormat:
    """A PII format whose `field` pattern matches fixed-width decimal numbers.

    `ranges` lists the valid ranges per field; the last entry also applies to any remaining fields.
    A number is permuted within its range, and a value with an out-of-range number is invalid.
    """

    name: str
    pattern: str
    field: str
    ranges: Sequence[Sequence[tuple[int, int]]]

    def numbers(self, value: Column) -> Column:
        """Return the numbers to permute, or null if the value fails validation."""
        return F.transform(
            extract_matches(value, self.field), lambda field: field.cast("bigint")
        )

    def written(self, value: Column, numbers: Column) -> Column:
        """Return `value` with its fields replaced by `numbers`."""
        fields = F.zip_with(extract_matches(value, self.field), numbers, _zero_pad)
        return replace_matches(value, self.field, fields)


class CharacterFormat(PiiFormat):
    """A format whose fields are single characters, each permuted within its own alphabet."""

    def numbers(self, value: Column) -> Column:
        return F.transform(
            extract_matches(value, self.field), lambda c: F.ascii(c).cast("bigint")
        )

    def written(self, value: Column, numbers: Column) -> Column:
        def decode_code_point(number: Column) -> Column:
            return F.decode(F.unhex(F.lpad(F.hex(number), 4, "0")), "UTF-16BE")

        return replace_matches(
            value, self.field, F.transform(numbers, decode_code_point)
        )


class CardFormat(PiiFormat):
    """A payment card number. The first digit and Luhn remainder are kept, preserving validity.

    Sixteen-digit numbers match even with a wrong check digit, since a mistyped number still exposes
    the card. Of these, only four groups that could be a list of years must pass the Luhn check.
    """

    def numbers(self, value: Column) -> Column:
        is_card = (_luhn_remainder(value) == 0) | value.rlike(
            r"^(\d{16}|[3-6]\d{3}(\D\d{4}){3})$"
        )
        return F.when(is_card, super().numbers(value))

    def written(self, value: Column, numbers: Column) -> Column:
        def append_check_digit(payload: Column) -> Column:
            remainder_diff = _luhn_remainder(value) - _luhn_remainder(
                F.concat(payload, F.lit("0"))
            )
            return F.concat(payload, F.pmod(remainder_diff, 10).cast("string"))

        return let(
            F.left(super().written(value, numbers), F.length(value) - 1),
            append_check_digit,
        )


class IbanFormat(CharacterFormat):
    """An IBAN that passes the mod-97 check. Its pseudonym keeps the country code and also passes."""

    def numbers(self, value: Column) -> Column:
        return F.when(_iban_remainder(value) == 1, super().numbers(value))

    def written(self, value: Column, numbers: Column) -> Column:
        def set_check_digits(iban: Column) -> Column:
            return F.overlay(
                iban, _zero_pad(F.lit("00"), 98 - _iban_remainder(iban)), 3
            )

        return let(
            F.overlay(super().written(value, numbers), F.lit("00"), 3), set_check_digits
        )


class DateFormat(PiiFormat):
    """A valid date from 1900 to 2099, mapped to another such date regardless of its format.

    Slash-separated dates are parsed month first, unless that is invalid, and dot-separated dates
    day first. A slash-separated pseudonym that would be misread if day first is written month first.
    """

    def numbers(self, value: Column) -> Column:
        date = F.concat_ws("-", *self._year_month_day(value)).try_cast("date")
        return let(
            F.datediff(date, F.lit(_FIRST_DAY)).cast("bigint"),
            lambda days: F.array(
                F.floor(days / _DAYS_PER_GROUP), days % _DAYS_PER_GROUP
            ),
        )

    def written(self, value: Column, numbers: Column) -> Column:
        date = F.date_add(
            F.lit(_FIRST_DAY), (numbers[0] * _DAYS_PER_GROUP + numbers[1]).cast("int")
        )
        return replace_matches(
            value, self.field, let(date, lambda new_date: self._fields(value, new_date))
        )

    def _year_month_day(self, value: Column) -> list[Column]:
        parts = extract_matches(value, self.field)
        field_order = self._roles(value)
        return [parts[F.instr(field_order, unit) - 1] for unit in "ymd"]

    def _fields(self, value: Column, date: Column) -> Column:
        parts = F.split(date.cast("string"), "-")
        is_unpadded = value.rlike(r"\b\d\b")
        parses_month_first = value.rlike(r"^\d\d?/") & (F.day(date) <= 12)
        field_order = F.when(parses_month_first, "mdy").otherwise(self._roles(value))

        def format_field(unit: Column) -> Column:
            part = parts[F.instr(F.lit("ymd"), unit) - 1]
            return F.when(is_unpadded, F.ltrim(part, F.lit("0"))).otherwise(part)

        return F.transform(extract_matches(field_order, "."), format_field)

    @staticmethod
    def _roles(value: Column) -> Column:
        is_month_first = value.rlike("^(0?[1-9]|1[0-2])/")
        return (
            F.when(value.rlike(r"^\d{4}"), "ymd")
            .when(is_month_first, "mdy")
            .otherwise("dmy")
        )


class MonthNameDateFormat(DateFormat):
    """A date with a full or three-letter English month name, before or after the day."""

    def _year_month_day(self, value: Column) -> list[Column]:
        short_names = F.lit([name[:3] for name in _MONTHS])
        month = F.array_position(short_names, F.regexp_extract(value, "[A-Z]..", 0))
        return [
            F.right(value, F.lit(4)),
            month.cast("string"),
            F.regexp_extract(value, r"\d+", 0),
        ]

    def _fields(self, value: Column, date: Column) -> Column:
        month = F.lit(_MONTHS)[F.month(date) - 1]
        day = F.day(date).cast("string")
        ordinal_suffix = F.when(day.isin("1", "21", "31"), "st").when(
            day.isin("2", "22"), "nd"
        )

        def format_field(original: Column) -> Column:
            return (
                F.when(original.rlike(r"\d{4}"), F.year(date).cast("string"))
                .when(original.startswith("0"), F.lpad(day, 2, "0"))
                .when(original.rlike(r"\d"), day)
                .when(original.isin(_MONTHS), month)
                .when(original.rlike("[A-Z]"), F.left(month, F.lit(3)))
                .otherwise(
                    ordinal_suffix.when(day.isin("3", "23"), "rd").otherwise("th")
                )
            )

        return F.transform(extract_matches(value, self.field), format_field)


def _zero_pad(field: Column, number: Column) -> Column:
    return F.lpad(number.cast("string"), F.length(field), F.lit("0"))


def _luhn_remainder(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = F.transform(F.reverse(extract_matches(value, r"\d")), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10


def _iban_remainder(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    rotated = F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4)))
    return F.aggregate(extract_matches(rotated, r"\w"), F.lit(0), update_remainder)


_CARD_GROUPS = r"(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5}"
_SECRET_NAME = r"(?i:token|secret|key|password)[\"']? ?[=:] ?[\"']?"
_MONTH = rf"(?=[A-S])(?:{'|'.join([*_MONTHS, *(name[:3] for name in _MONTHS)])})\.?"
_DAY = r"\d\d?(?:st|nd|rd|th)?"
_DATE_FIELD = r"\d+|[A-Z][a-z]+|(?<=\d)[a-z]{2}"
_HEX = "[0-9A-Fa-f]"
_IPV6_GROUP = f"(?::{_HEX}{{1,4}})"
_IPV6_REST = f"{_IPV6_GROUP}{{7}}|{_IPV6_GROUP}{{0,5}}:{_IPV6_GROUP}{{1,6}}"
_IBAN = "|".join(
    rf"(?:{countries})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)

# Formats that may begin with a letter. If several match at a position, the first takes precedence.
WORD_FORMATS = (
    CharacterFormat(
        "email",
        r"[\p{L}\p{N}._%+-]{1,128}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
        f"{_LETTER}(?=.*@)",
        _ALPHABET_RANGES,
    ),
    IbanFormat(
        "iban",
        rf"(?=[A-Z]{{2}}\d)(?:{_IBAN}){_END_BOUNDARY}",
        r"(?<=.{4})\w",
        _ALPHABET_RANGES,
    ),
    CharacterFormat(
        "secret",
        r"(?:AKIA|gh[pousr]_|xox[abps]-|sk_live_)[\w-]{16,}+",
        "(?<=.{8})[0-9A-Za-z]",
        _KEY_CHARACTER_RANGES,
    ),
    MonthNameDateFormat(
        "date", rf"{_MONTH} {_DAY},? \d{{4}}{_END_BOUNDARY}", _DATE_FIELD, _DAY_RANGES
    ),
    CharacterFormat(
        "mac",
        rf"{_HEX}{{2}}(?::{_HEX}{{2}}){{5}}{_END_BOUNDARY}",
        _HEX,
        _KEY_CHARACTER_RANGES,
    ),
)

# Formats that begin with a digit, an opening parenthesis or a plus sign.
NUMBER_FORMATS = (
    CardFormat(
        "card",
        rf"(?:\d{{16}}|[2-6]\d{{3}}(?:\d{{9,15}}|{_CARD_GROUPS})){_END_BOUNDARY}",
        r"(?<=.)\d(?=.)",
        _DIGIT_RANGES,
    ),
    PiiFormat(
        "ssn",
        rf"\d{{3}}-\d\d-\d{{4}}{_END_BOUNDARY}",
        r"\d+",
        [[(1, 665), (667, 899)], [(1, 99)], [(1, 9999)]],
    ),
    DateFormat(
        "date",
        r"(?:\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d?/\d\d?/\d{4}|\d\d?\.\d\d?\.\d{4})(?!\.?\d)",
        r"\d+",
        _DAY_RANGES,
    ),
    MonthNameDateFormat(
        "date",
        rf"{_DAY}(?: of |[ -]){_MONTH}(?:, |[ -])\d{{4}}{_END_BOUNDARY}",
        _DATE_FIELD,
        _DAY_RANGES,
    ),
    CharacterFormat(
        "ip",
        f"[23]{_HEX}{{3}}(?:{_IPV6_REST}){_END_BOUNDARY}",
        "(?<=.{4})[^0:]",
        _NONZERO_HEX_RANGES,
    ),
    PiiFormat(
        "ip",
        rf"(?:(?:0|[1-9]\d{{0,2}})\.){{3}}(?:0|[1-9]\d{{0,2}}){_END_BOUNDARY}",
        r"\d+",
        [[(0, 9), (10, 99), (100, 255)]],
    ),
    PiiFormat(
        "phone",
        rf"(?:\+1\d{{10}}|(?:\+?1[ .-]?)?(?:\(\d{{3}}\) ?|\d{{3}}[ .-])\d{{3}}[ .-]\d{{4}}){_END_BOUNDARY}",
        r"\d{4}$|\d{3}(?=\D*(?:\d{3}\D*)?\d{4}$)",
        [[(0, 199), (200, 999)], [(0, 199), (200, 999)], [(0, 9999)]],
    ),
    PiiFormat(
        "phone",
        rf"\+[2-9](?:[ .()-]{{0,2}}\d){{8,14}}{_END_BOUNDARY}",
        r"\d(?!(?:\D*\d){7})",
        _DIGIT_RANGES,
    ),
)

# A credential without an issuer prefix can only be detected by the name it is assigned to.
SECRET_FORMAT = CharacterFormat(
    "secret", r"[\w+/-]{16,}+", "[0-9A-Za-z]", _KEY_CHARACTER_RANGES
)
SECRET_CONTEXT = rf"(?=[\w+/-]{{16}})(?<={_SECRET_NAME})"
