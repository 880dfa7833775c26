"""Streaming jobs that aggregate daily revenue from extract lines and load new-visit calls."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType

from martwright.operators.partitions import add_to_totals
from martwright.plans.dining import calls, cleaning
from martwright.plans.dining.sales import net_amount, visit_year
from martwright.plans.dining.schema import REJECTED_LINE
from martwright.schema import BIGINT, DATE, INT, TEXT, Field, Table
from martwright.sources.warehouse import Transaction, Warehouse
from martwright.streaming.batches import prepare_sink_tables, start

DAILY_REVENUE = Table(
    "daily_revenue",
    (
        Field("rest_name", TEXT),
        Field("visit_date", DATE),
        Field("visits", BIGINT),
        Field("guests", BIGINT),
        Field("net_revenue", DecimalType(28, 4)),
        Field("total_tips", DecimalType(28, 2)),
        Field("year", INT),
    ),
    key=("rest_name", "visit_date"),
    partition_by="year",
)
REJECTED_ARRIVAL = replace(REJECTED_LINE, name="rejected_arrival")


def keep_daily_revenue(
    warehouse: Warehouse, raw_visits: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Clean incoming extract lines, add valid ones to daily revenue and quarantine the rest."""
    prepare_sink_tables(warehouse, DAILY_REVENUE, REJECTED_ARRIVAL)

    def process_batch(change: Transaction, batch_df: DataFrame) -> None:
        change.append(REJECTED_ARRIVAL, cleaning.filter_rejected_lines(batch_df))
        increments_df = (
            cleaning.filter_valid_lines(batch_df)
            .groupBy(*DAILY_REVENUE.key, visit_year())
            .agg(
                F.count("*").alias("visits"),
                F.sum("party_size").alias("guests"),
                F.sum(net_amount()).alias("net_revenue"),
                F.sum("tip").alias("total_tips"),
            )
        )
        add_to_totals(change, DAILY_REVENUE, increments_df, count="visits")

    cleaned_df = cleaning.clean_lines(raw_visits).select(
        "line_no", "refusal", *cleaning.VALIDATED_SOURCE_COLUMNS
    )
    return start("daily_revenue", cleaned_df, warehouse, process_batch, interval)


def apply_new_visit_calls(
    warehouse: Warehouse, new_visit_calls: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Stream new-visit calls into a loaded warehouse, in batches of ascending `call_no`.

    Each batch sees the entities created by earlier batches and continues their ID sequences.
    """
    return start(
        "new_visit_calls", new_visit_calls, warehouse, calls.add_new_visits, interval
    )
