"""Date, country and sport dimensions, and the lookup tables that map transactions to them.

Each lookup table has one row per join key, so joining it never duplicates or drops a transaction.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import date_key, monday_week, month_name, weekday_name
from martwright.operators.joins import lookup_join
from martwright.operators.numbering import NumberingResult, number_rows
from martwright.plans.viewing.schema import UNKNOWN_MEMBER


@dataclass(frozen=True)
class Calendar:
    """Inclusive date range covered by the star schema. Transactions outside it are not counted."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError("A calendar cannot end before it begins.")

    def last_years(self, num_years: int) -> Calendar:
        """Return the calendar's last `num_years` years, regardless of which years have facts."""
        return Calendar(
            max(self.first, date(self.last.year - num_years + 1, 1, 1)), self.last
        )

    def holds(self, date_col: str) -> Column:
        """Return a predicate for whether `date_col` is within the calendar; null for null dates."""
        return F.expr(
            f"`{date_col}` >= DATE '{self.first}' AND `{date_col}` <= DATE '{self.last}'"
        )


CALENDAR = Calendar(date(2019, 1, 1), date(2025, 12, 31))


def dim_date(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Build the date dimension, with one row per calendar day."""
    day_offsets = spark.range(
        0, (calendar.last - calendar.first).days + 1, numPartitions=1
    )
    full_date = F.col("full_date")
    return day_offsets.selectExpr(
        f"date_add(DATE '{calendar.first}', int(id)) AS full_date"
    ).select(
        date_key(full_date).alias("date_pk"),
        full_date,
        F.year(full_date).alias("year"),
        F.quarter(full_date).alias("quarter"),
        month_name(full_date).alias("month_name"),
        monday_week(full_date).alias("week_of_year"),
        weekday_name(full_date).alias("day_of_week"),
    )


def dim_country(countries: DataFrame) -> DataFrame:
    """Build the country dimension, using the source IDs as primary keys."""
    return countries.selectExpr("country_id AS country_pk", "country AS country_name")


def dim_sport(
    assets: DataFrame, existing_dim: NumberingResult | None = None
) -> NumberingResult:
    """Build the sport dimension from raw catalogue names, with surrogate keys from 1 in name order.

    Sports in `existing_dim` keep their keys, and new sports are numbered after its highest key.
    """
    sport_names = assets.selectExpr("sport AS sport_name").dropna().distinct()
    if existing_dim is None:
        return number_rows(sport_names, ["sport_name"], "sport_pk")
    new_names = sport_names.join(existing_dim.rows, "sport_name", "left_anti")
    new_rows, max_key = number_rows(
        new_names, ["sport_name"], "sport_pk", after=existing_dim.highest
    )
    return NumberingResult(existing_dim.rows.unionByName(new_rows), max_key)


def asset_sports(assets: DataFrame) -> DataFrame:
    """Map each asset to the `sport_name` of its first row and its distinct `sport_count`."""
    return (
        assets.filter("asset_id IS NOT NULL")
        .groupBy("asset_id")
        .agg(
            F.min_by("sport", "row_no").alias("sport_name"),
            F.count_distinct(F.struct("sport")).alias("sport_count"),
        )
    )


def asset_sport_keys(sport_map: DataFrame, sport_dim: DataFrame) -> DataFrame:
    """Add each asset's `sport_pk` from the sport dimension to the output of `asset_sports`."""
    joined = lookup_join(sport_map, sport_dim, ["sport_name"], spread_by="asset_id")
    projected = joined.select("asset_id", "sport_name", "sport_pk", "sport_count")
    return projected.fillna({"sport_pk": UNKNOWN_MEMBER})


def get_conflicting_assets(assets: DataFrame, sport_map: DataFrame) -> DataFrame:
    """Return the catalogue rows whose sport differs from the asset's resolved `kept_sport`."""
    resolved_sports = sport_map.filter("sport_count > 1").selectExpr(
        "asset_id", "sport_name AS kept_sport"
    )
    conflicting = lookup_join(
        assets, resolved_sports, ["asset_id"], "inner", spread_by="row_no"
    )
    return conflicting.filter("NOT sport <=> kept_sport")


def user_countries(
    subscribers: DataFrame, postal_cities: DataFrame, cities: DataFrame
) -> DataFrame:
    """Map each user, via postal code and city, to the lowest `country_id` and `candidate_count`."""
    return (
        get_candidate_countries(subscribers, postal_cities, cities)
        .groupBy("user_id")
        .agg(
            F.min("country_id").alias("country_id"),
            F.count_distinct("country_id").alias("candidate_count"),
        )
    )


def get_candidate_countries(
    subscribers: DataFrame, postal_cities: DataFrame, cities: DataFrame
) -> DataFrame:
    """Pair each `user_id` with every `country_id` that the user's postal codes map to.

    Cities and postal codes are first aggregated to their distinct countries, so that duplicate
    rows in any of the tables do not cause join fan-out.
    """

    def join_countries(df: DataFrame, join_key: str, lookup_df: DataFrame) -> DataFrame:
        country_sets = lookup_df.groupBy(join_key).agg(
            F.collect_set("country_id").alias("countries")
        )
        return lookup_join(df, country_sets, [join_key], "inner").withColumn(
            "country_id", F.explode("countries")
        )

    postal_countries = join_countries(postal_cities, "city_id", cities)
    return join_countries(
        subscribers.filter("user_id IS NOT NULL"), "postal_code", postal_countries
    )
