"""Input rows for tests. All names, contacts, tax numbers and malformed texts are synthetic."""

import random
from datetime import date, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from martwright.plans.dining import schema as dining
from martwright.plans.viewing import schema as viewing

INPUTS = {table.name: table for table in (*dining.INPUTS, *viewing.INPUTS)}

_DEFAULT_VISIT = {
    "visit_date": date(2026, 1, 15),
    "visit_time": "12:30:00",
    "wait_time": 5,
    "party_size": 2,
    "gender": "mixed",
    "meal_type": 2,
    "ordered_alcohol": True,
    "food_bill": Decimal("40.00"),
    "alcohol_bill": Decimal("10.00"),
    "method_id": 3,
    "tip": Decimal("8.00"),
    "discount": Decimal("0.10"),
}
_DEFAULT_TRANSACTION = {
    "transaction_id": "T1",
    "user_id": "U1",
    "asset_id": "A1",
    "device_type": "tv",
}

# A valid default row for each table. Tests specify only the values they override.
DEFAULT_ROWS = {
    "raw_visits": {
        "restaurant": "Oak",
        "server_emp_id": "7",
        "server_name": "Kim",
        "server_birth_date": "1990-03-04",
        "start_date_hired": "2018-01-01",
        "end_date_hired": "",
        "hourly_rate": "15.00",
        "server_tin": "000-00-0007",
        "customer_name": "Ada",
        "customer_phone": "555-0100",
        "customer_email": "ada@example.com",
        "loyalty_member": "TRUE",
        "visit_date": "2024-05-06",
        "visit_time": "9:30",
        "wait_time": "5",
        "party_size": "2",
        "genders": "fm",
        "meal_type": "Lunch",
        "ordered_alcohol": "yes",
        "food_bill": "40.00",
        "alcohol_bill": "10.00",
        "payment_method": "Cash",
        "tip_amount": "8.00",
        "discount_applied": "0.1",
    },
    "restaurants": {
        "rname": "Oak",
        "city": "Tampa",
        "state": "FL",
        "has_service": "yes",
    },
    "visit_calls": {"rest_id": 1, "server_id": 1, "cust_id": 1, **_DEFAULT_VISIT},
    "new_visit_calls": {
        "rest_name": "Oak",
        "city": "Tampa",
        "state": "FL",
        "has_service": True,
        "server_name": "Kim",
        "work_start": date(2020, 1, 1),
        "hourly_rate": Decimal("15.00"),
        "cust_name": "Ada",
        "cust_phone": "555-0100",
        "cust_email": "ada@example.com",
        "loyalty_member": False,
        **_DEFAULT_VISIT,
    },
    "streaming_txns": {
        **_DEFAULT_TRANSACTION,
        "streaming_date": date(2024, 5, 6),
        "minutes_streamed": 30,
    },
    "csv_txns": {
        **_DEFAULT_TRANSACTION,
        "streaming_date": "2024-05-06",
        "minutes_streamed": "31",
    },
    "assets": {"asset_id": "A1", "sport": "Rowing"},
    "subscribers": {"user_id": "U1", "postal_code": "01000"},
    "postal2city": {"postal_code": "01000", "city_id": 1},
    "cities": {"city_id": 1, "country_id": 1},
    "countries": {"country_id": 1, "country": "Norland"},
}

_OVERLONG_TEXT = "x" * 101
_MULTILINE_TEXT = 'Bo "the, \\"regular\\"",\r\nsits\nby the window\\'
_DATE_STRINGS = [
    *(
        None,
        "",
        "0000-00-00",
        "0000-01-01",
        "0001-1-1",
        "9999-12-31",
        "1582-10-10",
        "2/30/2020",
    ),
    *(
        "3/4/95",
        "20200105",
        " 2020-01-05",
        "2020-01-123",
        "2020-01-05 a/b",
        "２０２０-01-05",
    ),
    *(
        "3/4/2020",
        "13/4/2021",
        "02/29/2024 10:00",
        "2019-1-5T00:00",
        "2021-12-31",
        "2022-01-01",
    ),
    *("2025-06-01", "12/31/2025", "2023-02-29", "2018-01-01\n"),
]
_AMOUNTS = [
    *(
        None,
        "",
        "N/A",
        "$5",
        "1,50",
        "1e2",
        "+3",
        ".5",
        "5.",
        "-1",
        "-0.004",
        "4\n",
        "\t4",
    ),
    *(
        "0",
        "2.675",
        " 12.3456 ",
        "007",
        "99999999.99",
        "99999999.995",
        "1" * 45,
        "33.33",
        "61",
    ),
]
_NAMES = [
    None,
    "",
    "N/A",
    "n/a",
    "KIM",
    "Kím",
    "Kím",
    "Kim ",
    "Lee",
    "Søren",
    "Soren",
    _OVERLONG_TEXT,
]
_PHONES = [
    None,
    "",
    "N/A",
    "5550100",
    "(555) 0101",
    "555-0101",
    "555-0102",
    "desk",
    "5" * 21,
]
_EMAILS = [
    None,
    "",
    "N/A",
    " ",
    "ADA@example.com ",
    "bo@example.com",
    "cy@example.com",
    _OVERLONG_TEXT,
]
_RESTAURANT_NAMES = [
    *(
        None,
        "",
        "N/A",
        "OAK",
        " Oak\t",
        " ",
        "Oak Room",
        "A.B",
        "Café Straße",
        "cafe straße",
    ),
    *(
        "Cafe Strasse",
        "Elm",
        "Elk",
        "Pine Hous",
        "😀 Bar",
        "Nowhere Inn",
        "x" * 100,
        _OVERLONG_TEXT,
    ),
]
_CALL_VISIT_EDGE_CASES = {
    "visit_date": [None, date(1, 1, 1)],
    "visit_time": [None, "late"],
    "wait_time": [None, -1, 0],
    "party_size": [None, 0, 1, 3, 4],
    "gender": [None, "MIXED", "unknown", "all_male"],
    "meal_type": [None, 0, 5, 1, 3, 4],
    "ordered_alcohol": [None, False, False],
    "food_bill": [None, Decimal("-0.01"), Decimal("0.00"), Decimal("99999999.99")],
    "method_id": [None, 4, 1, 2],
    "discount": [None, Decimal("1.01"), Decimal("1.00"), Decimal("0.33")],
}
_USER_IDS = [None, "", "u1", *(f"U{number}" for number in range(2, 14))]
_ASSET_IDS = [None, "", "a1", *(f"A{number}" for number in range(2, 16))]
_CODES = [None, "", "1000", " 01000", "02000", "03000", "04000"]
_VIEWING_DATES = [
    *(None, date(1, 1, 1), date(2018, 12, 31), date(2019, 1, 1), date(2021, 7, 1)),
    *(date(2023, 1, 1), date(2024, 12, 30), date(2025, 12, 31), date(2026, 1, 1)),
    *(date(2024, 12, 20) + timedelta(days) for days in (0, 7, 14, 22, 26, 30, 100)),
]
_TRANSACTION_EDGE_CASES = {
    "transaction_id": [None, "", *(f"T{number}" for number in range(2, 9))],
    "user_id": _USER_IDS,
    "asset_id": _ASSET_IDS,
    "device_type": [None, "", "TV", "tv ", "é", "😀", "￮", "box " * 100],
}

# Per table: (row count, probability of an edge-case value, edge-case values by column).
_EDGE_CASE_SPECS = {
    "raw_visits": (
        900,
        0.3,
        {
            "restaurant": _RESTAURANT_NAMES,
            "server_emp_id": [None, "", "N/A", "07", "8", "9", "10", "11"],
            "server_name": _NAMES,
            "server_birth_date": _DATE_STRINGS[:4],
            "start_date_hired": _DATE_STRINGS,
            "end_date_hired": _DATE_STRINGS,
            "hourly_rate": [*_AMOUNTS, "999.994", "999.995"],
            "server_tin": [None, "", "N/A", "0" * 12],
            "customer_name": [*_NAMES, "NA", _MULTILINE_TEXT, '""'],
            "customer_phone": _PHONES,
            "customer_email": _EMAILS,
            "loyalty_member": [None, "true", "1", "0", "FALSE", "yes", " 1"],
            "visit_date": _DATE_STRINGS,
            "visit_time": [
                None,
                "",
                "24:00",
                "9:60",
                "23:59:59",
                "0:00:60",
                "09:5",
                "7:05\n",
            ],
            "wait_time": [*_AMOUNTS, "2147483647", "2147483648"],
            "party_size": [
                None,
                "99",
                "99.5",
                "0",
                "-2",
                "two",
                "0.9",
                "7",
                "-99999999999",
            ],
            "genders": [None, "", "ff", "mu", "MF", "uu"],
            "meal_type": [None, "Breakfast", "Dinner", "Take-Out", "dinner", "Brunch"],
            "ordered_alcohol": [None, "YES", "no", "y", "yes "],
            "food_bill": _AMOUNTS,
            "alcohol_bill": ["0", "0.00", "3.335", "-1"],
            "payment_method": [None, "Mobile Payment", "Credit Card", "Voucher"],
            "tip_amount": _AMOUNTS[9:],
            "discount_applied": ["0", "1", "1.004", "1.005", "0.125", "15%"],
        },
    ),
    "restaurants": (
        30,
        0.8,
        {
            "rname": [
                None,
                "",
                "The Oak Room",
                "AxB Cafe",
                "CAFÉ STRAßE\r\n",
                "Pine House",
                "Elf",
            ],
            "city": [None, "", "N/A", "Reno"],
            "state": [None, "NV", "fl", "FL", "XX"],
            "has_service": [None, "YES", "no", "y"],
        },
    ),
    "visit_calls": (
        150,
        0.15,
        {
            **{
                name: [None, -1, 0, 2, 3, 2**40]
                for name in ("rest_id", "server_id", "cust_id")
            },
            **_CALL_VISIT_EDGE_CASES,
        },
    ),
    "new_visit_calls": (
        500,
        0.35,
        {
            "rest_name": [
                *_RESTAURANT_NAMES,
                "Birch",
                "BÍRCH",
                "Birch ",
                "Fir",
                "한식",
                "한식",
            ],
            "city": [None, "c" * 51, "Reno"],
            "state": [None, "FLA", "NV", ""],
            "has_service": [None, False, False],
            "server_name": [*_NAMES, "Ñ/A", "Noor", "NOÖR", "Pat"],
            "server_tin": ["0" * 11, "0" * 12],
            "work_start": [None, date(2021, 1, 1)],
            "work_end": [date(2019, 1, 1), date(2021, 1, 1)],
            "hourly_rate": [None, Decimal("-1.00"), Decimal("0.00")],
            "cust_name": [*_NAMES, "Di", "DÍ", "Eve", None, None],
            "cust_phone": [*_PHONES, "555-0198", "555-0199", None, None],
            "cust_email": [*_EMAILS, "di@example.com", "DI@example.com", None, None],
            "loyalty_member": [None, True, True],
            **dict(list(_CALL_VISIT_EDGE_CASES.items())[3:6]),
        },
    ),
    "streaming_txns": (
        900,
        0.6,
        {
            **_TRANSACTION_EDGE_CASES,
            "streaming_date": _VIEWING_DATES,
            "minutes_streamed": [None, -500, 0, 1, 45, 2**31 - 1, -(2**31)],
        },
    ),
    "csv_txns": (
        400,
        0.6,
        {
            **_TRANSACTION_EDGE_CASES,
            "streaming_date": [*_DATE_STRINGS, *map(str, _VIEWING_DATES[1:])],
            "minutes_streamed": [*_AMOUNTS, "2147483647.9", "2147483648"],
        },
    ),
    "assets": (
        30,
        0.9,
        {
            "asset_id": _ASSET_IDS[:-2],
            "sport": [None, "", "rowing", "Rowing ", "Épée", "Judo", "Golf"],
        },
    ),
    "subscribers": (30, 0.8, {"user_id": _USER_IDS[:-2], "postal_code": _CODES}),
    "postal2city": (
        14,
        0.9,
        {"postal_code": _CODES[:-1], "city_id": [None, 2, 3, 4, 9]},
    ),
    "cities": (
        9,
        0.9,
        {"city_id": [None, 2, 3, 4], "country_id": [None, 0, 2, 3, 4, 9]},
    ),
}
_COUNTRIES = {
    0: "Zeroland",
    1: "Norland",
    2: "Norland",
    3: None,
    4: "Ávila",
    5: "Unvisited",
}


def make_input_table(name, row_overrides):
    """Build an Arrow table by applying each override dict to the default row, numbered from 1."""
    table = INPUTS[name]
    records = [
        {**dict.fromkeys(table.key, position), **DEFAULT_ROWS[name], **overrides}
        for position, overrides in enumerate(row_overrides, start=1)
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema))


def make_input_df(spark, name, row_overrides):
    """Return the result of `make_input_table` as a DataFrame."""
    return spark.createDataFrame(make_input_table(name, row_overrides))


def inputs(spark, **overrides):
    """Return all input tables as DataFrames. Unspecified tables get a single default row."""
    return {
        name: make_input_df(spark, name, overrides.get(name, [{}])) for name in INPUTS
    }


def write_inputs(folder, overrides):
    """Write all input tables as Parquet. Unspecified tables are empty."""
    for name in INPUTS:
        pq.write_table(
            make_input_table(name, overrides.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_edge_case_inputs(seed=1):
    """Generate row overrides per table with edge cases, duplicates and hot keys, in random order.

    Position keys have gaps, start below zero and exceed the 32-bit range.
    """
    rng = random.Random(seed)
    tables = {
        "countries": [
            {"country_id": key, "country": name} for key, name in _COUNTRIES.items()
        ]
    }
    for name, (row_count, probability, edge_cases) in _EDGE_CASE_SPECS.items():
        position, records = -20, []
        for _ in range(row_count):
            position += rng.choice([1, 1, 1, 7, 2**28])
            sampled_values = {
                column: rng.choice(values)
                for column, values in edge_cases.items()
                if rng.random() < probability
            }
            overrides = (
                records[-1] if records and rng.random() < 0.05 else sampled_values
            )
            records.append(overrides | dict.fromkeys(INPUTS[name].key, position))
        rng.shuffle(records)
        tables[name] = records
    for row in tables["raw_visits"][::4]:
        row |= {"customer_name": "", "customer_phone": "N/A", "customer_email": None}
    return tables
