"""Merge the two transaction feeds into one typed, deduplicated dataset.

Transactions are keyed by id, asset and date, using null-safe equality. Deduplication prefers the
operational feed, then the earliest record within a feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import month_key
from martwright.functions.parsing import parse_iso_date, parse_whole_number
from martwright.operators.partitions import read_conflict_candidates
from martwright.operators.ranking import first_per_group
from martwright.operators.screens import KeyScreen
from martwright.operators.upsert import classify_incoming_rows
from martwright.plans.viewing.schema import (
    CSV_FEED,
    OPERATIONAL_FEED,
    STAGING,
    STREAMING_TXNS,
)
from martwright.sources.scratch import materialize
from martwright.sources.warehouse import Transaction, Warehouse, rebalance_by_partition

_COLUMNS = [field.name for field in STREAMING_TXNS.attributes]


def operational_candidates(streaming_txns: DataFrame) -> DataFrame:
    """Return operational rows with a non-null `user_id`, tagged with their source."""
    return streaming_txns.filter("user_id IS NOT NULL").selectExpr(
        *_COLUMNS, f"'{OPERATIONAL_FEED}' AS source_system", "row_no AS source_position"
    )


def csv_candidates(csv_txns: DataFrame) -> DataFrame:
    """Return all CSV rows, typed and tagged with their source. Unparseable values become null."""
    typed_columns = {name: F.expr(f"nullif({name}, '')") for name in _COLUMNS} | {
        "streaming_date": parse_iso_date(F.col("streaming_date")),
        "minutes_streamed": parse_whole_number(F.col("minutes_streamed")),
        "source_system": F.lit(CSV_FEED),
        "source_position": F.col("line_no"),
    }
    return csv_txns.select(
        *(column.alias(name) for name, column in typed_columns.items())
    )


def dedup_order() -> list[Column]:
    """Return the sort order for duplicates: operational feed first, then source position."""
    return [F.col("source_system") != OPERATIONAL_FEED, F.col("source_position")]


def deduplicate_transactions(candidates_df: DataFrame) -> DataFrame:
    """Return the highest-priority record for each transaction key."""
    return first_per_group(candidates_df, STAGING.key, dedup_order())


def deduplicate_for_reuse(candidates_df: DataFrame) -> DataFrame:
    """Deduplicate like `deduplicate_transactions`, but reusing the result only costs a scan.

    Only potential duplicates are shuffled, and their deduplicated rows are materialized.
    """
    duplicate_filter = KeyScreen.of_repeats(candidates_df, STAGING.key)
    deduped_df = materialize(
        deduplicate_transactions(duplicate_filter.passing(candidates_df, STAGING.key))
    )
    return deduped_df.unionByName(duplicate_filter.failing(candidates_df, STAGING.key))


def with_month(transactions_df: DataFrame) -> DataFrame:
    """Add the staging table's month partition column."""
    month = F.coalesce(month_key(F.col("streaming_date")), F.lit(0))
    return transactions_df.withColumn(STAGING.partition_by, month)


def replace_staging(warehouse_txn: Transaction, staged_df: DataFrame) -> None:
    """Overwrite the staging table, which later batches are deduplicated against."""
    warehouse_txn.replace(
        STAGING, rebalance_by_partition(STAGING, with_month(staged_df))
    )


def add_new_transactions(
    warehouse_txn: Transaction, candidates_df: DataFrame
) -> DataFrame:
    """Insert one feed's candidates whose keys are not yet staged. Existing rows are never updated.

    Returns every candidate with the `outcome` and `kept_position` from `classify_incoming_rows`.
    """
    warehouse_txn.create(STAGING)
    incoming_df = with_month(candidates_df)
    existing_df = read_conflict_candidates(warehouse_txn, STAGING, incoming_df)
    classified_df = materialize(
        classify_incoming_rows(incoming_df, existing_df, STAGING.key, "source_position")
    )
    inserted_df = classified_df.filter("outcome = 'inserted'")
    if not inserted_df.isEmpty():
        warehouse_txn.append(STAGING, rebalance_by_partition(STAGING, inserted_df))
    return classified_df


def append_delivery(warehouse: Warehouse, csv_txns: DataFrame) -> DataFrame:
    """Idempotently append a CSV batch to the staging table and return each line's outcome."""
    with warehouse.change() as warehouse_txn:
        classified_df = add_new_transactions(warehouse_txn, csv_candidates(csv_txns))
    return classified_df.selectExpr(
        "source_position AS line_no", "outcome", "kept_position"
    )
