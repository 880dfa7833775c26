"""Lazily derive the star schema's dimensions and facts from the viewing inputs."""

from __future__ import annotations

from collections import ChainMap
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.concurrency import run_concurrently
from martwright.functions.dates import date_key
from martwright.functions.measures import SECONDS_PER_MINUTE
from martwright.operators.joins import lookup_chain, prune_lookup_table
from martwright.operators.numbering import NumberingResult, number_rows
from martwright.plans.viewing import dimensions, staging
from martwright.plans.viewing.dimensions import CALENDAR, Calendar
from martwright.plans.viewing.schema import (
    CSV_TXNS,
    FACT_GRAIN,
    MEASURES,
    UNKNOWN_MEMBER,
)
from martwright.sources.inputs import Inputs
from martwright.sources.literals import create_literal_df
from martwright.sources.scratch import materialize


class Feeds:
    """The transaction feeds in `inputs`, with their country and sport lookup tables.

    A viewing is a staged transaction dated within the calendar. The load aggregates all viewings
    by every dimension, while ad-hoc reports only run the lookups for the dimensions they request.
    `existing_sport_dim` is a sport dimension whose keys must be preserved. Sports are materialized
    in a scratch table, so an instance used inside a scratch scope is invalid once that scope exits.
    """

    def __init__(
        self,
        inputs: Inputs,
        calendar: Calendar = CALENDAR,
        existing_sport_dim: NumberingResult | None = None,
    ) -> None:
        self.inputs = inputs
        self.calendar = calendar
        self._stored_sports = existing_sport_dim

    @cached_property
    def candidates(self) -> DataFrame:
        """Typed rows from both feeds, before deduplication."""
        operational = staging.operational_candidates(self.inputs["streaming_txns"])
        return operational.unionByName(staging.csv_candidates(self.inputs["csv_txns"]))

    @cached_property
    def staged(self) -> DataFrame:
        return staging.deduplicate_transactions(self.candidates)

    @cached_property
    def dim_country(self) -> DataFrame:
        return dimensions.dim_country(self.inputs["countries"])

    @cached_property
    def dim_sport(self) -> NumberingResult:
        return dimensions.dim_sport(self.inputs["assets"], self._stored_sports)

    @cached_property
    def user_countries(self) -> DataFrame:
        tables = (
            self.inputs[name] for name in ("subscribers", "postal2city", "cities")
        )
        return dimensions.user_countries(*tables)

    @cached_property
    def asset_sports(self) -> DataFrame:
        return dimensions.asset_sports(self.inputs["assets"])

    def store_lookups(self) -> None:
        """Materialize the user and asset lookup tables for reuse across batches."""
        self.user_countries, self.asset_sports = run_concurrently(
            self.inputs["assets"].sparkSession,
            lambda: materialize(self.user_countries),
            lambda: materialize(self.asset_sports),
        )

    def viewings(self, *attributes: str, of: DataFrame | None = None) -> DataFrame:
        """Return the enriched transactions from `described` that fall within the calendar."""
        return self.described(*attributes, of=of).filter(
            self.calendar.holds("streaming_date")
        )

    def described(self, *attributes: str, of: DataFrame | None = None) -> DataFrame:
        """Enrich all staged transactions, or just the batch `of`, with measures and `attributes`.

        When unknown, `country_pk` and `sport_pk` are 0, while `country_id`, `country_name` and
        `sport_name` are null.
        """
        # The candidates contain every join key in the staged rows and need no shuffle to read.
        transactions, key_source = (
            (self.staged, self.candidates) if of is None else (of, of)
        )
        df, requested = transactions, set(attributes)
        join_lookups = partial(
            lookup_chain, spread_by="source_position", sample_from=key_source
        )

        if requested & {"sport_name", "sport_pk"}:
            sport_map = self.asset_sports.drop("sport_count")
            lookups = {
                "asset_id": prune_lookup_table(sport_map, key_source, "asset_id")
            }
            if "sport_pk" in requested:
                lookups["sport_name"] = self.dim_sport.rows
            df = join_lookups(df, lookups)
        if requested & {"country_id", "country_pk", "country_name"}:
            country_map = self.user_countries.drop("candidate_count")
            lookups = {
                "user_id": prune_lookup_table(country_map, key_source, "user_id")
            }
            if "country_name" in requested:
                country_names = filter_known_members(self.dim_country, "country_pk")
                lookups["country_id"] = country_names.withColumnRenamed(
                    "country_pk", "country_id"
                )
            df = join_lookups(df, lookups).withColumn("country_pk", F.col("country_id"))

        enriched = df.select(*transactions.columns, *attributes, *measures())
        return enriched.fillna(
            UNKNOWN_MEMBER, [name for name in attributes if name in FACT_GRAIN]
        )

    def fact_cells(self, of: DataFrame | None = None) -> DataFrame:
        """Aggregate `viewings` into daily fact rows, without `fact_pk`."""
        return fact_cells(self.viewings("country_pk", "sport_pk", of=of))


def without_csv_feed(inputs: Inputs) -> Inputs:
    """Return the inputs with an empty CSV feed, for an initial load before incremental merges."""
    spark = inputs["streaming_txns"].sparkSession
    return ChainMap(
        {CSV_TXNS.name: create_literal_df(spark, [], CSV_TXNS.schema)}, inputs
    )


def measures() -> list[Column]:
    """Return the per-transaction measures: seconds streamed (0 if null) and an event count of 1."""
    return [
        F.expr(
            f"coalesce(minutes_streamed, 0L) * {SECONDS_PER_MINUTE} AS streaming_time_sec"
        ),
        F.expr("1L AS streaming_event_count"),
    ]


def aggregate_measures(viewings: DataFrame, *group_cols: str) -> DataFrame:
    """Sum the measures by `group_cols`."""
    return viewings.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in MEASURES)
    )


def fact_cells(viewings: DataFrame) -> DataFrame:
    """Aggregate viewings to the fact table's grain, without `fact_pk`."""
    daily_totals = aggregate_measures(
        viewings, "streaming_date", "country_pk", "sport_pk", "device_type"
    )
    date_col = F.col("streaming_date")
    fact_rows = daily_totals.withColumns(
        {"streaming_year": F.year(date_col), "date_pk": date_key(date_col)}
    )
    return fact_rows.select("streaming_year", *FACT_GRAIN, *MEASURES)


def assign_fact_keys(fact_rows: DataFrame, after: int = 0) -> NumberingResult:
    """Assign `fact_pk` surrogate keys, ordered by the grain columns."""
    return number_rows(fact_rows, FACT_GRAIN, "fact_pk", after)


def filter_known_members(dimension: DataFrame, key_col: str) -> DataFrame:
    """Return the dimension rows shown in reports: those with a key above `UNKNOWN_MEMBER`."""
    return dimension.filter(F.col(key_col) > UNKNOWN_MEMBER)
