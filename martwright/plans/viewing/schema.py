"""Table definitions for the viewing inputs, staging table and star schema."""

from __future__ import annotations

from martwright.schema import BIGINT, DATE, INT, TEXT, Field, Table

# Source system names. The operational feed takes precedence when a transaction appears in both.
OPERATIONAL_FEED = "sqlite"
CSV_FEED = "csv"

# Dimension key used when a viewing's user or asset does not map to a country or sport.
UNKNOWN_MEMBER = 0

_TRANSACTION_FIELDS = (
    Field("transaction_id", TEXT),
    Field("asset_id", TEXT),
    Field("streaming_date", DATE),
    Field("user_id", TEXT),
    Field("minutes_streamed", INT),
    Field("device_type", TEXT),
)

STREAMING_TXNS = Table(
    "streaming_txns", (Field("row_no", BIGINT), *_TRANSACTION_FIELDS), key=("row_no",)
)
CSV_TXNS = Table(
    "csv_txns",
    (
        Field("line_no", BIGINT),
        *(Field(field.name, TEXT) for field in _TRANSACTION_FIELDS),
    ),
    key=("line_no",),
)
ASSETS = Table(
    "assets",
    (Field("row_no", BIGINT), Field("asset_id", TEXT), Field("sport", TEXT)),
    key=("row_no",),
)
SUBSCRIBERS = Table("subscribers", (Field("user_id", TEXT), Field("postal_code", TEXT)))
POSTAL_CITIES = Table(
    "postal2city", (Field("postal_code", TEXT), Field("city_id", BIGINT))
)
CITIES = Table("cities", (Field("city_id", BIGINT), Field("country_id", BIGINT)))
COUNTRIES = Table("countries", (Field("country_id", BIGINT), Field("country", TEXT)))

INPUTS = (
    STREAMING_TXNS,
    CSV_TXNS,
    ASSETS,
    SUBSCRIBERS,
    POSTAL_CITIES,
    CITIES,
    COUNTRIES,
)

# Duplicates always share a date, so a batch is only deduplicated against its own month partitions.
STAGING = Table(
    "staged_transaction",
    (
        *_TRANSACTION_FIELDS,
        Field("source_system", TEXT),
        Field("source_position", BIGINT),
        # yyyyMM, or 0 for a transaction without a date.
        Field("streaming_month", INT),
    ),
    key=("transaction_id", "asset_id", "streaming_date"),
    partition_by="streaming_month",
    sort_by="streaming_date",
)

# The mappings that were used to aggregate the staged transactions into the fact table.
APPLIED_SPORT_MAP = Table(
    "counted_sport",
    (Field("asset_id", TEXT), Field("sport_name", TEXT)),
    key=("asset_id",),
)
APPLIED_COUNTRY_MAP = Table(
    "counted_country",
    (Field("user_id", TEXT), Field("country_id", BIGINT)),
    key=("user_id",),
)

# `max_length` sets the minimum column width in a relational database. Values are never truncated.
DIM_COUNTRY = Table(
    "dim_country",
    (Field("country_pk", BIGINT), Field("country_name", TEXT, max_length=255)),
    key=("country_pk",),
)
DIM_SPORT = Table(
    "dim_sport",
    (Field("sport_pk", BIGINT), Field("sport_name", TEXT, max_length=255)),
    key=("sport_pk",),
)
DIM_DATE = Table(
    "dim_date",
    (
        Field("date_pk", INT),
        Field("full_date", DATE),
        Field("year", INT),
        Field("quarter", INT),
        Field("month_name", TEXT, max_length=10),
        Field("week_of_year", INT),
        Field("day_of_week", TEXT, max_length=10),
    ),
    key=("date_pk",),
)

# Grain: one row per day, country, sport and device, not one per transaction.
FACT = Table(
    "fact_viewing",
    (
        Field("fact_pk", BIGINT),
        Field("streaming_year", INT),
        Field("date_pk", INT),
        Field("country_pk", BIGINT),
        Field("sport_pk", BIGINT),
        Field("device_type", TEXT, max_length=50),
        Field("streaming_time_sec", BIGINT),
        Field("streaming_event_count", BIGINT, default=1),
    ),
    key=("fact_pk",),
    partition_by="streaming_year",
)
FACT_GRAIN = ("date_pk", "country_pk", "sport_pk", "device_type")
MEASURES = ("streaming_time_sec", "streaming_event_count")
