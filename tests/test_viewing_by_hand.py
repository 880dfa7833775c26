"""Tests for the viewing queries against hand-calculated results on a small synthetic dataset."""

from datetime import date

import pytest

from martwright.cli import QUERIES
from martwright.plans.viewing import audience
from martwright.plans.viewing.dimensions import Calendar
from martwright.plans.viewing.feeds import Feeds
from tests import samples
from tests.support import rows

# U1 and U2 live in different countries, both named Norland; U3 lives in Sudland.
# Asset A1 is rowing and A2 is judo.
VIEWINGS = [
    (
        "U1",
        "A1",
        "2022-12-31",
        30,
        "tv",
    ),  # A Saturday. There are no rowing views in 2023.
    ("U1", "A1", "2024-12-30", 60, "tv"),  # A Monday.
    ("U1", "A1", "2025-01-05", 30, "tv"),  # The Sunday of week 0.
    ("U1", "A1", "2025-01-05", 30, "tv"),
    ("U2", "A1", "2025-01-06", 60, None),  # The Monday of week 1.
    ("U2", "A2", "2025-01-06", 20, "tv"),
    ("U3", "A2", "2025-01-13", 100, "tv"),  # The Monday of week 2.
    ("U9", "A9", "2025-01-07", 1, "tv"),  # An unknown user and asset.
    ("U1", "A1", "2026-01-01", 5, "tv"),
    ("U1", "A1", None, 5, "tv"),
    (None, "A1", "2025-01-05", 5, "tv"),
]
TABLES = {
    "streaming_txns": [
        {
            "transaction_id": f"T{row_no}",
            "user_id": user_id,
            "asset_id": asset_id,
            "streaming_date": day and date.fromisoformat(day),
            "minutes_streamed": minutes,
            "device_type": device,
        }
        for row_no, (user_id, asset_id, day, minutes, device) in enumerate(
            VIEWINGS, start=1
        )
    ],
    "csv_txns": [
        {
            "transaction_id": "T2",
            "streaming_date": "2024-12-30",
            "minutes_streamed": "45.9",
        },
        {"transaction_id": "T2", "streaming_date": "2024-12-30"},
        {
            "transaction_id": "T10",
            "streaming_date": "soon",
            "minutes_streamed": "",
            "user_id": "",
        },
    ],
    "assets": [{}, {"asset_id": "A2", "sport": "Judo"}],
    "subscribers": [
        {"user_id": f"U{n}", "postal_code": code} for n, code in zip("1231", "abcc")
    ],
    "postal2city": [
        {"postal_code": code, "city_id": n} for code, n in zip("abbc", (1, 2, 3, 3))
    ],
    "cities": [{"city_id": n, "country_id": n} for n in (1, 2, 3)],
    "countries": [{}, {"country_id": 2}, {"country_id": 3, "country": "Sudland"}],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return samples.write_inputs(tmp_path_factory.mktemp("by_hand"), TABLES)


def test_cube_counts_distinct_viewers_per_grouping_set(spark, folder):
    cube_df = QUERIES["viewing_cube"](spark, folder).filter("rolled_up IN (7, 14, 15)")
    assert rows(cube_df.drop("country_pk", "sport_pk")) == [
        (7, 2022, None, 1, 1800, 1),
        (7, 2024, None, 1, 3600, 1),
        (7, 2025, None, 6, 14_460, 4),
        (14, None, None, 1, 3600, 1),
        (14, None, "tv", 7, 16_260, 4),
        (15, None, None, 8, 19_860, 4),
    ]


def test_cube_supports_calendar_spanning_centuries(spark):
    years = (1800, 1863, 1864, 2024)
    viewings = [{"streaming_date": date(year, 1, 1)} for year in years]
    inputs = samples.inputs(
        spark, streaming_txns=viewings, csv_txns=[{"user_id": "U2"}]
    )
    feeds = Feeds(inputs, Calendar(date(1800, 1, 1), date(2100, 1, 1)))
    cube_df = audience.cube(feeds.viewings("country_pk", "sport_pk"), feeds.calendar)
    viewer_counts = rows(
        cube_df.filter("rolled_up IN (7, 15)"), "streaming_year", "viewers"
    )
    assert viewer_counts == [(None, 2), (1800, 1), (1863, 1), (1864, 1), (2024, 2)]
