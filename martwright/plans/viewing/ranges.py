"""A copy of the fact table partitioned by configured year ranges instead of individual years."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.measures import sum_or_zero
from martwright.operators.joins import union_all
from martwright.plans.viewing.schema import FACT
from martwright.schema import TEXT, Field
from martwright.sources.literals import create_literal_df
from martwright.sources.warehouse import Warehouse

RANGED_FACT = replace(
    FACT,
    name="fact_viewing_by_range",
    fields=(*FACT.fields, Field("range_name", TEXT)),
    partition_by="range_name",
)
OPEN_RANGE = "pFuture"


@dataclass(frozen=True)
class YearRanges:
    """Year range partitions, defined by their inclusive upper bounds.

    The first range has no lower bound, and an open-ended range covers years after the last bound.
    """

    bounds: tuple[int, ...] = (2021, 2022, 2023, 2024, 2025)

    @property
    def names(self) -> list[str]:
        return [*map(self.name_of, sorted(self.bounds)), OPEN_RANGE]

    def name_of(self, year: int) -> str:
        upper_bounds = [bound for bound in self.bounds if year <= bound]
        return f"p{min(upper_bounds)}" if upper_bounds else OPEN_RANGE

    def label(self, year: Column) -> Column:
        """Map a year column to its partition name; the column equivalent of `name_of`."""
        cases = (
            F.when(year <= bound, self.name_of(bound)) for bound in sorted(self.bounds)
        )
        return F.coalesce(*cases, F.lit(OPEN_RANGE))


def write_ranges(
    warehouse: Warehouse, fact: DataFrame, year_ranges: YearRanges
) -> None:
    """Write the fact table with one partition per non-empty range, and persist the bounds."""
    labelled = fact.withColumn("range_name", year_ranges.label(F.col("streaming_year")))
    with warehouse.change() as change:
        change.replace(RANGED_FACT, labelled)
        change.notes[RANGED_FACT.name] = list(year_ranges.bounds)


def read_year(warehouse: Warehouse, year: int) -> DataFrame:
    """Read the fact rows for one year, scanning only the partition that contains it."""
    partition_df = warehouse.read(
        RANGED_FACT, [_read_year_ranges(warehouse).name_of(year)]
    )
    return partition_df.filter(F.col("streaming_year") == year).drop("range_name")


def summarize_ranges(warehouse: Warehouse) -> DataFrame:
    """Return the row count, totals and date span of each range, including empty ranges."""
    range_names = create_literal_df(
        warehouse.spark, zip(_read_year_ranges(warehouse).names), "range_name string"
    )
    grouped = union_all([warehouse.read(RANGED_FACT), range_names]).groupBy(
        "range_name"
    )
    return grouped.agg(
        F.count("fact_pk").alias("fact_rows"),
        sum_or_zero("streaming_event_count").alias("total_events"),
        sum_or_zero("streaming_time_sec").alias("total_seconds"),
        F.min("date_pk").alias("first_date_pk"),
        F.max("date_pk").alias("last_date_pk"),
    )


def _read_year_ranges(warehouse: Warehouse) -> YearRanges:
    return YearRanges(tuple(warehouse.notes[RANGED_FACT.name]))
