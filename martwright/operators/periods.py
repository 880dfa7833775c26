"""Date range operators: date spines, activity spells (gaps and islands) and SCD Type 2 history.

Window partitions hold at most one row per day for each entity, however many rows the entity has.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def explode_date_range(start: date, end: date) -> Column:
    """Return a generator expression with one row per day from `start` to `end` inclusive."""
    return F.expr(f"explode(sequence(DATE '{start}', DATE '{end}'))")


def with_spell_numbers(
    periods_df: DataFrame, entity_col: str, max_gap_days: int
) -> DataFrame:
    """Add `spell_no`, grouping an entity's periods that overlap or are within `max_gap_days`.

    Grouping is transitive. `periods_df` has `first_day` and `last_day` columns, and `first_day`
    must be unique per entity.
    """
    window = Window.partitionBy(entity_col).orderBy("first_day")
    max_prior_end = F.max("last_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_spell = F.coalesce(
        F.datediff("first_day", max_prior_end) > max_gap_days, F.lit(True)
    )
    flagged_df = periods_df.withColumn("spell_no", is_new_spell)
    return flagged_df.withColumn("spell_no", F.count_if("spell_no").over(window))


def build_scd2_history(
    daily_df: DataFrame, entity_col: str, date_col: str, value_col: str
) -> DataFrame:
    """Collapse consecutive equal values into SCD Type 2 versions, each valid until the next starts.

    `daily_df` has one row per entity and day. Missing days do not close a version.
    """
    window = Window.partitionBy(entity_col).orderBy(date_col)
    is_change = (F.row_number().over(window) == 1) | ~F.lag(value_col).over(
        window
    ).eqNullSafe(F.col(value_col))
    changes_df = daily_df.withColumn("_is_change", is_change).filter("_is_change")
    return changes_df.select(
        entity_col,
        F.row_number().over(window).alias("version_no"),
        value_col,
        F.col(date_col).alias("valid_from"),
        F.lead(date_col).over(window).alias("valid_to"),
    )
