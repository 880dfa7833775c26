"""Unit tests for the column functions. All malformed inputs are synthetic."""

import unicodedata
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.functions import dates, parsing, text
from martwright.functions.measures import hours, rounded_ratio
from martwright.schema import MONEY
from tests.support import evaluate


def assert_function_results(spark, function, expected):
    assert (
        dict(zip(expected, evaluate(spark, function, expected), strict=True))
        == expected
    )


def test_parse_mixed_date_prefers_month_first_and_ignores_trailing_time(spark):
    valid = {
        "3/4/2020": date(2020, 3, 4),
        "13/4/2020": date(2020, 4, 13),
        "02/29/2024 10:00": date(2024, 2, 29),
        "2020-1-5": date(2020, 1, 5),
        "2020-01-05T10:00": date(2020, 1, 5),
        "0001-01-01": date(1, 1, 1),
    }
    invalid = [
        *(
            None,
            "",
            "0000-00-00",
            "0000-01-01",
            "2/30/2020",
            "13/13/2020",
            "0/5/2020",
            "3/4/95",
        ),
        *(
            "20200105",
            "2020-01",
            " 2020-01-05",
            "2020-01-123",
            "3/4/20201",
            "2020-01-05 a/b",
        ),
    ]
    assert_function_results(
        spark, parsing.parse_mixed_date, valid | dict.fromkeys(invalid)
    )


def test_slash_dates_parse_month_first_with_day_first_fallback(spark):
    def first_valid_date(first, second):
        for month, day in ((first, second), (second, first)):
            try:
                return date(2023, month, day)
            except ValueError:
                continue
        return None

    pairs = [(first, second) for first in range(34) for second in range(34)]
    expected = {f"{a}/{b:02}/2023": first_valid_date(a, b) for a, b in pairs}
    assert_function_results(spark, parsing.parse_mixed_date, expected)


def test_parse_time_of_day(spark):
    valid = {"9:05": "09:05:00", "23:59": "23:59:00", "0:00:07": "00:00:07"}
    invalid = [None, "", "24:00", "9:60", "9:5", "9:05:60", "9:05 pm", "9:05\n"]
    assert_function_results(
        spark, parsing.parse_time_of_day, valid | dict.fromkeys(invalid)
    )


def test_parse_decimal_rounds_half_away_from_zero(spark):
    valid = {"2.675": "2.68", "-2.675": "-2.68", " 7 ": "7", "2.674" + "9" * 50: "2.67"}
    invalid = [
        None,
        "",
        "$5",
        "1,50",
        "1e2",
        "+3",
        ".5",
        "5.",
        "\t4",
        "٣",
        "99999999.995",
    ]
    expected = {raw: Decimal(amount) for raw, amount in valid.items()}
    assert_function_results(
        spark,
        lambda c: parsing.parse_decimal(c, MONEY),
        expected | dict.fromkeys(invalid),
    )


def test_parse_whole_number_truncates_fraction(spark):
    expected = {
        "12.7": 12,
        "-0.9": 0,
        " 3 ": 3,
        "2147483647.9": 2**31 - 1,
        "2147483648": None,
    }
    assert_function_results(spark, parsing.parse_whole_number, expected)


def test_parse_flag_requires_full_case_insensitive_match(spark):
    expected = {"YES": True, "yes": True, "y": False, "yes ": False, None: False}
    assert_function_results(
        spark, lambda column: parsing.parse_flag(column, "yes"), expected
    )


def test_match_key_trims_tabs_and_line_breaks_but_keeps_accents(spark):
    assert_function_results(
        spark, text.match_key, {" \tCAFÉ  Oak\r\n": "café  oak", None: None}
    )


def test_fold_matches_unicode_decomposition(spark):
    def reference_fold(value):
        decomposed = unicodedata.normalize("NFD", value)
        return "".join(
            c for c in decomposed if not unicodedata.category(c).startswith("M")
        ).lower()

    # Use Unicode 3.2 characters, which behave the same in every Java and Python release.
    stable_chars = filter(unicodedata.ucd_3_2_0.decomposition, map(chr, range(0x30000)))
    syllables = map(chr, range(0xAC00, 0xD7A4, 13))
    words = ["", "Straße", "SØREN", "İzmir", "Kím \t", "ЙОД", "한식 Café", "😀é"]
    expected = {
        value: reference_fold(value) for value in (*stable_chars, *syllables, *words)
    }
    assert_function_results(spark, text.fold, expected | {None: None})


@pytest.mark.parametrize(
    ("function", "pattern"),
    [
        (dates.date_key, "%Y%m%d"),
        (dates.monday_week, "%-W"),
        (dates.month_name, "%B"),
        (dates.weekday_name, "%A"),
    ],
)
def test_calendar_attributes_ignore_session_time_zone(
    spark, configure, function, pattern
):
    # Samoa skipped 30 December 2011.
    configure({"spark.sql.session.timeZone": "Pacific/Apia"})
    days = [date(2011, 1, 1) + timedelta(offset) for offset in range(15 * 366)]
    results = evaluate(spark, function, days, "date")
    assert list(map(str, results)) == [day.strftime(pattern) for day in days]


def test_hours_rounds_half_away_from_zero(spark):
    results = evaluate(spark, hours, [17, 18, -18, 3600, None], "bigint")
    assert results == [
        Decimal("0.00"),
        Decimal("0.01"),
        Decimal("-0.01"),
        Decimal("1.00"),
        None,
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**13), 10**13), st.integers(1, 10**15)), min_size=20
    )
)
def test_rounded_ratio_avoids_double_rounding(spark, pairs):
    just_below_midpoint = (10**15 // 20000 - 1, 10**15)
    pairs = [*pairs, just_below_midpoint]
    results = evaluate(
        spark, lambda c: rounded_ratio(c.n, c.d, 4), pairs, "struct<n: long, d: long>"
    )
    exact_ratios = (Context(prec=60).divide(n, d) for n, d in pairs)
    assert results == [
        value.quantize(Decimal("0.0001"), ROUND_HALF_UP) for value in exact_ratios
    ]
