"""Test that pseudonymization is format-preserving, consistent and reversible.

All numbers, addresses and credentials are synthetic or taken from published examples.
"""

import random
import re
from contextlib import suppress
from datetime import date, datetime, timedelta
from ipaddress import ip_address
from itertools import product

import pytest
from pyspark.sql import functions as F

from martwright.llm import queries
from martwright.llm.feistel import permute
from martwright.llm.pseudonyms import with_pseudonyms
from martwright.llm.tables import read_table
from tests.llm.texts import EDGE_CASE_TEXTS, documents
from tests.support import evaluate, plan, rows

# (value, PII kind, regex that the pseudonym must match)
PII_CASES = [
    ("4111111111111111", "card", r"4\d{15}"),
    ("5500-0000-0000-0004", "card", r"5\d{3}(-\d{4}){3}"),
    ("3782 822463 10005", "card", r"3\d{3} \d{6} \d{5}"),
    ("9111111111111112", "card", r"9\d{15}"),
    ("DE89 3704 0044 0532 0130 00", "iban", r"DE\d\d( \d{4}){4} \d\d"),
    ("GB82WEST12345698765432", "iban", r"GB\d\d[A-Z]{4}\d{14}"),
    ("078-05-1120", "ssn", r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"),
    ("1984-02-29", "date", r"(19|20)\d\d-\d\d-\d\d"),
    ("03.11.2001", "date", r"\d\d\.\d\d\.\d{4}"),
    ("192.0.2.17", "ip", r"[12]\d\d\.\d\.\d\.[1-9]\d"),
    ("2001:db8::8a2e:370:7334", "ip", r"2001:[a-f]{2}\d::(\d[a-f]){2}:\d\d0:\d{4}"),
    ("00:00:5E:00:53:AF", "mac", r"\d\d:\d\d:\d[A-F]:\d\d:\d\d:[A-F]{2}"),
    ("March 4, 2001", "date", r"[A-Z][a-z]+ [1-9]\d?, \d{4}"),
    ("22nd of July 1975", "date", r"[1-9]\d?(st|nd|rd|th) of [A-Z][a-z]+ \d{4}"),
    ("+1 (202) 555-0143", "phone", r"\+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}"),
    ("202.555.0199", "phone", r"[2-9]\d\d\.[2-9]\d\d\.\d{4}"),
    ("+44 20 7946 0958", "phone", r"\+44 20 7\d{3} \d{4}"),
    (
        "Zoé.m+7@mail.example.com",
        "email",
        r"[A-Z][a-z][à-ö]\.[a-z]\+\d@mail\.example\.com",
    ),
    ('token = "00ff00ff00ff00ff00ff"', "secret", r'token = "(\d\d[a-f]{2}){5}"'),
    ("ghp_madeupmadeupmadeup0000", "secret", r"ghp_made[a-z]{14}\d{4}"),
]
NON_PII_TEXTS = [
    "4111111111112 and 41111111111111111111111 and 0.4111111111111111",
    "the years 2019 2020 2021 2023",
    "DE88 3704 0044 0532 0130 00",
    "000-12-3456 666-12-3456 123-00-4567",
    "2023-02-29 1899-12-31 2100-01-01 31.04.2020 13/13/2020",
    "February 30, 2020, 31st June 2020, May 2020, 3 Marches 2020, you may 4 2020",
    "add::face 2001:db8 20:15:00 2001:1:2:3",
    "256.1.1.1 1.2.3.4.5 v1.2.3.4 01.2.3.4",
    "commit 00ff00ff00ff00ff00ff at 12:30, @home, a@b, key: short",
]


def pseudonymize_with_kinds(spark, texts, key="first key", inverse=False):
    result = with_pseudonyms(documents(spark, texts), key, inverse=inverse)
    return [(text, kinds) for _, text, kinds in rows(result)]


def pseudonymize_texts(spark, texts, **options):
    return [text for text, _ in pseudonymize_with_kinds(spark, texts, **options)]


def luhn(number):
    digits = map(int, re.findall(r"\d", number)[::-1])
    return (
        sum(sum(divmod(digit * (1 + pos % 2), 10)) for pos, digit in enumerate(digits))
        % 10
    )


@pytest.mark.parametrize("sizes", [[7], [10, 10], [3, 1, 26, 5], [2] * 9])
def test_feistel_network_permutes_entire_domain(spark, sizes):
    domain = list(map(list, product(*map(range, sizes))))

    def permute_values(values, **options):
        def build_expr(column):
            return permute(
                column, F.lit(sizes).cast("array<bigint>"), F.lit("key"), **options
            )

        return evaluate(spark, build_expr, values, "array<bigint>")

    permuted = permute_values(domain)
    assert (
        sorted(permuted) == domain and permute_values(permuted, inverse=True) == domain
    )
    assert sum(map(list.__eq__, permuted, domain)) <= 7


def test_each_pii_kind_preserves_format_and_round_trips_with_key(spark):
    texts = [f"See {value}, or ({value})." for value, _, _ in PII_CASES]
    results = pseudonymize_with_kinds(spark, texts)
    for (value, kind, pattern), (text, kinds) in zip(PII_CASES, results, strict=True):
        assert re.fullmatch(rf"See (?P<new>{pattern}), or \((?P=new)\)\.", text), text
        assert value not in text and kinds == [kind, kind]
    masked = [text for text, _ in results]
    assert pseudonymize_texts(spark, masked, inverse=True) == texts
    assert not set(pseudonymize_texts(spark, texts, key="second key")) & set(masked)


def test_preserves_checksums_and_date_validity_without_collisions(spark):
    rng = random.Random(1)
    cards = [f"4{rng.randrange(10**15):015}" for _ in range(200)]
    accounts = [f"{rng.randrange(10**18):018}" for _ in range(100)]
    ibans = [
        f"DE{98 - int(f'{account}131400') % 97:02}{account}" for account in accounts
    ]
    dates = [
        str(date(1900, 1, 1) + timedelta(n)) for n in (*range(0, 73_049, 150), 73_048)
    ]
    masked = pseudonymize_texts(
        spark, [" ".join(values) for values in (cards, ibans, dates)]
    )
    masked_cards, masked_ibans, masked_dates = map(str.split, masked)
    assert list(map(luhn, masked_cards)) == list(map(luhn, cards))
    assert {int(f"{iban[4:]}1314{iban[2:4]}") % 97 for iban in masked_ibans} == {1}
    assert len({date.fromisoformat(value) for value in masked_dates}) == len(dates)
    assert len({*masked_cards, *masked_ibans, *cards, *ibans}) == 600


def test_pseudonyms_are_consistent_across_formats(spark):
    cards = ["4111111111111111", "4111 1111 1111 1111"]
    phones = ["+12025550143", "(202) 555-0143", "1-202-555-0143"]
    emails = ["ann.lee@example.com", "ANN.LEE@EXAMPLE.COM"]
    dates = {"2001-03-04": "%Y-%m-%d", "3/4/2001": "%m/%d/%Y", "04.03.2001": "%d.%m.%Y"}
    masked = pseudonymize_texts(spark, [*cards, *phones, *emails, *dates])
    assert masked[0] == masked[1].replace(" ", "") and masked[5].upper() == masked[6]
    assert len({re.sub(r"\D", "", phone)[-10:] for phone in masked[2:5]}) == 1
    assert len(set(map(datetime.strptime, masked[7:], dates.values()))) == 1


def test_all_date_formats_map_to_same_pseudonym_and_round_trip(spark):
    dates = [date(1960, 1, 1) + timedelta(n) for n in range(0, 9000, 31)]
    dates = [dt for dt in dates if dt.day > 12]
    formats = [
        "%Y-%m-%d",
        "%m/%d/%Y",
        "%d/%m/%Y",
        "%B %d, %Y",
        "%d %B %Y",
        "%d-%b-%Y",
        "%d-%B-%Y",
    ]

    def parse_date(value):
        for fmt in formats:
            with suppress(ValueError):
                return datetime.strptime(value, fmt).date()

    def parse_date_lists(texts):
        return {tuple(map(parse_date, text.split("; "))) for text in texts}

    masked = pseudonymize_texts(
        spark, ["; ".join(dt.strftime(fmt) for dt in dates) for fmt in formats]
    )
    (masked_dates,) = parse_date_lists(masked)
    assert len(set(masked_dates) - {None}) == len(dates) and list(masked_dates) != dates
    assert parse_date_lists(pseudonymize_texts(spark, masked, inverse=True)) == {
        tuple(dates)
    }


def test_ordinal_suffix_matches_pseudonymized_day(spark):
    (text,) = pseudonymize_texts(
        spark, ["; ".join(f"June 1st, {year}" for year in range(1900, 2100))]
    )
    suffixes = {
        "1": "st",
        "2": "nd",
        "3": "rd",
        "21": "st",
        "22": "nd",
        "23": "rd",
        "31": "st",
    }
    matches = re.findall(r"(\d+)([a-z]{2})", text)
    assert len(matches) == 200 and all(
        suffixes.get(day, "th") == suffix for day, suffix in matches
    )


def test_compressed_and_expanded_ipv6_map_to_same_pseudonym(spark):
    address = ip_address("2001:db8::a0:17")
    masked = set(
        map(
            ip_address,
            pseudonymize_texts(spark, [str(address), address.exploded.upper()]),
        )
    )
    assert len(masked) == 1 and address not in masked


def test_non_pii_text_is_unchanged_and_empty_key_is_rejected(spark):
    texts = [
        *NON_PII_TEXTS,
        *EDGE_CASE_TEXTS,
        "a." * 100_000,
        "1" * 100_000,
        "1-" * 100_000,
    ]
    assert pseudonymize_with_kinds(spark, texts) == [(text, []) for text in texts]
    with pytest.raises(ValueError, match="key"):
        pseudonymize_with_kinds(spark, texts, key="")


def test_query_replaces_only_pii_without_python_udfs_or_shuffle(spark, sample_dir):
    pii_pattern = (
        r'\S+@\S+|\b\d{16}\b|\+1 \(\d+\) [\d-]+|(?:\d+\.){3}\d+|"[0-9a-fA-F]{40}"'
    )
    result = queries.pseudonymised_texts(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas|Exchange", plan(result))
    source = rows(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    for (_, original), (_, masked, count) in zip(
        source, rows(result.drop("kinds")), strict=True
    ):
        pii_values = re.findall(pii_pattern, original)
        assert re.sub(pii_pattern, "", masked) == re.sub(pii_pattern, "", original)
        assert count == len(pii_values) and not any(
            value in masked for value in pii_values
        )
