"""Create, seed, truncate and drop the dining tables, and count their rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.concurrency import run_concurrently
from martwright.plans.dining import schema
from martwright.schema import Table
from martwright.sources.literals import create_literal_df
from martwright.sources.warehouse import Transaction, UnfinishedLoad, Warehouse

# Warehouse metadata key for the progress of a batched load.
LOAD_PROGRESS_KEY = "dining_load"
# Warehouse metadata key for the checksums of the incremental extracts already loaded.
DELIVERIES_KEY = "dining_deliveries"

_LOG_TABLES = (schema.REJECTED_LINE, *schema.CALL_LOGS)


def create_tables(warehouse: Warehouse) -> None:
    """Create any missing core tables and insert missing seed rows. Idempotent."""
    with warehouse.change() as txn:
        _create_and_seed(txn)


def drop_tables(warehouse: Warehouse) -> None:
    """Drop the core tables, children first, along with their load and call history."""
    auxiliary_tables = (*schema.REJECTED_ENTITIES.values(), *schema.AUXILIARY_TABLES)
    with warehouse.change() as txn:
        _clear_load_history(txn)
        txn.drop(
            *(table.name for table in (*auxiliary_tables, *reversed(schema.TABLES)))
        )


def reset_for_full_load(txn: Transaction) -> None:
    """Clear the visits and their load history, then create and seed the tables."""
    _clear_load_history(txn)
    txn.create(*_LOG_TABLES)
    _create_and_seed(txn)


def get_related_tables(warehouse: Warehouse) -> list[Table]:
    """Return the core tables, parents first, and the existing auxiliary tables referencing them."""
    return [
        *schema.TABLES,
        *(t for t in schema.AUXILIARY_TABLES if t.name in warehouse.table_names),
    ]


def require_finished_load(warehouse: Warehouse) -> None:
    """Raise `UnfinishedLoad` if a batched load has pending lines, since they need the next ids."""
    progress = warehouse.notes.get(LOAD_PROGRESS_KEY)
    if progress and progress["bills_through"] != progress["last_line"]:
        raise UnfinishedLoad(f"Resume the batched load in {warehouse.location} first.")


def row_counts(warehouse: Warehouse) -> dict[str, int]:
    """Return the row count of each core table."""
    count_fns = {table.name: warehouse.read(table).count for table in schema.TABLES}
    return dict(
        zip(
            count_fns,
            run_concurrently(warehouse.spark, *count_fns.values()),
            strict=True,
        )
    )


def seed_rows(spark: SparkSession, table: Table) -> DataFrame:
    """Return the seed rows for a lookup table."""
    return create_literal_df(spark, schema.SEEDS[table].items(), table.schema)


def _clear_load_history(txn: Transaction) -> None:
    derived = (schema.DELIVERED_VISIT, schema.NORMALIZED_CUSTOMER, *_LOG_TABLES)
    txn.drop(
        *(
            table.name
            for table in (*derived, schema.PAYMENT, schema.ORDER, schema.VISIT)
        )
    )
    for key in (LOAD_PROGRESS_KEY, DELIVERIES_KEY):
        txn.notes.pop(key, None)


def _create_and_seed(txn: Transaction) -> None:
    warehouse = txn.warehouse
    txn.create(*schema.TABLES)
    for table in schema.SEEDS:
        seeds = seed_rows(warehouse.spark, table)
        if table.name in warehouse.table_names:
            for key in (table.key, *table.unique):
                seeds = seeds.join(warehouse.read(table), list(key), "left_anti")
            if seeds.isEmpty():
                continue
        txn.append(table, seeds)
