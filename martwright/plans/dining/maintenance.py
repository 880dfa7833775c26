"""Delete and renumber rows in the dining tables. Each job commits as a single transaction.

Id changes in the nine core tables cascade to auxiliary tables, such as the call logs.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.concurrency import run_concurrently
from martwright.operators.cascade import (
    DeleteResult,
    cascade_delete,
    cascade_rekey,
    count_children,
)
from martwright.operators.constraints import ConstraintViolation, count_orphans
from martwright.operators.joins import union_all
from martwright.operators.numbering import number_rows
from martwright.plans.dining import schema
from martwright.plans.dining.tables import get_related_tables, require_finished_load
from martwright.schema import Table
from martwright.sources.literals import create_literal_df
from martwright.sources.scratch import materialize, scratch_scope
from martwright.sources.warehouse import Transaction, Warehouse

# The default sort columns that `renumber` uses to assign new ids.
RENUMBER_SORT_COLUMNS = {
    schema.RESTAURANT: ("state", "rest_name"),
    schema.VISIT: ("visit_date", "visit_time"),
}


def delete(
    warehouse: Warehouse, keys_to_delete: Mapping[Table, DataFrame]
) -> DeleteResult:
    """Delete the rows with the given keys and apply each foreign key's on-delete action.

    The transaction commits only if the written tables contain no orphaned rows.
    """
    require_finished_load(warehouse)
    keys_by_name = {table.name: keys for table, keys in keys_to_delete.items()}
    result = cascade_delete(get_related_tables(warehouse), warehouse.read, keys_by_name)
    if not all(result.removed[name].isEmpty() for name in keys_by_name):
        with warehouse.change() as txn:
            replace_and_verify(txn, result.kept)
    return result


def delete_restaurants(warehouse: Warehouse, condition: Column | str) -> DataFrame:
    """Delete matching restaurants, cascading to their server links, visits, orders and payments.

    Returns each deleted row's `table_name` and `row_id`, and the `rest_id` that caused the delete.
    """
    restaurants_to_delete = warehouse.read(schema.RESTAURANT).filter(condition)
    removed = delete(warehouse, {schema.RESTAURANT: restaurants_to_delete}).removed
    return union_all(
        removed[table.name].select(
            F.lit(table.name).alias("table_name"),
            F.col("cause").alias("rest_id"),
            F.col(table.key[-1]).alias("row_id"),
        )
        for table in schema.TABLES
        if table.name in removed
    )


def delete_inactive_people(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Delete servers who left before `cutoff` and customers with no visits on or after it.

    Their visits are retained with the foreign keys set to null. Returns every visit's ids, with
    flags showing which were cleared.
    """
    recent_visits = warehouse.read(schema.VISIT).filter(F.col("visit_date") >= cutoff)
    active_ids = recent_visits.select("cust_id").distinct()
    keys_to_delete = {
        schema.SERVER: warehouse.read(schema.SERVER).filter(F.col("work_end") < cutoff),
        schema.CUSTOMER: warehouse.read(schema.CUSTOMER).join(
            active_ids, "cust_id", "left_anti"
        ),
    }
    visits = delete(warehouse, keys_to_delete).kept[schema.VISIT.name]
    return visits.selectExpr(
        "visit_id",
        "server_id",
        "cust_id",
        "server_id_cleared AS server_cleared",
        "cust_id_cleared AS customer_cleared",
    )


def delete_unused_codes(
    warehouse: Warehouse, codes: Mapping[Table, Collection[int]]
) -> DataFrame:
    """Delete each requested meal or payment type unless an order or payment still references it.

    Returns each request's `table_name`, `code` and `child_rows`, and whether it was `deleted`.
    """

    def check_references(table: Table) -> DataFrame:
        keys = create_literal_df(
            warehouse.spark, zip(codes[table]), f"{table.key_column} int"
        )
        return count_children(schema.TABLES, warehouse.read, table, keys).select(
            F.lit(table.name).alias("table_name"),
            F.col(table.key_column).alias("code"),
            "child_rows",
            (F.col("child_rows") == 0).alias("deleted"),
        )

    report = materialize(union_all(map(check_references, codes)))
    with warehouse.change() as txn:
        for table in codes:
            unused_codes = report.filter(
                F.col("deleted") & (F.col("table_name") == table.name)
            )
            join_condition = F.col(table.key_column) == F.col("code")
            txn.replace(
                table,
                warehouse.read(table).join(unused_codes, join_condition, "left_anti"),
            )
    return report


def rekey(warehouse: Warehouse, key_maps: Mapping[Table, DataFrame]) -> None:
    """Remap each table's keys from `old_key` to `new_key`, cascading to its child tables.

    The key maps are saved in the same transaction, under the names returned by `key_map_name`.
    """
    require_finished_load(warehouse)
    maps_by_name = {table.name: key_map for table, key_map in key_maps.items()}
    updated = cascade_rekey(get_related_tables(warehouse), warehouse.read, maps_by_name)
    with warehouse.change() as txn:
        for table, key_map in key_maps.items():
            txn.save(key_map_name(table), key_map.select("old_key", "new_key"))
        _replace(txn, updated)


def renumber(
    warehouse: Warehouse,
    sort_columns: Mapping[Table, tuple[str, ...]] = RENUMBER_SORT_COLUMNS,
) -> None:
    """Reassign each table's ids from 1 to N, ordered by `sort_columns` and then by old id."""

    def build_key_map(table: Table) -> DataFrame:
        df = warehouse.read(table).selectExpr(
            *sort_columns[table], f"{table.key_column} AS old_key"
        )
        return number_rows(df, df.columns, "new_key").rows

    with scratch_scope():
        key_maps = run_concurrently(
            warehouse.spark, *(partial(build_key_map, table) for table in sort_columns)
        )
        rekey(warehouse, dict(zip(sort_columns, key_maps, strict=True)))


def key_map_name(table: Table) -> str:
    """Return the name of the table that stores the latest old-to-new key map for `table`."""
    return f"{table.name}_key_map"


def replace_and_verify(txn: Transaction, table_dfs: Mapping[str, DataFrame]) -> None:
    """Overwrite the tables and raise `ConstraintViolation` on orphaned foreign keys among them."""

    def read_for_validation(name: str) -> DataFrame:
        # Skip rejected calls, which may reference ids that never existed.
        is_log = any(name == log.name for log in schema.CALL_LOGS)
        return txn.read(name).filter("size(reasons) = 0" if is_log else "true")

    orphan_counts = count_orphans(
        _replace(txn, table_dfs), read_for_validation, parents=table_dfs
    )
    violation = orphan_counts.filter("breaches > 0").first()
    if violation is not None:
        raise ConstraintViolation(f"In {violation.table_name}, {violation.rule}.")


def _replace(txn: Transaction, table_dfs: Mapping[str, DataFrame]) -> list[Table]:
    tables = [
        table for table in get_related_tables(txn.warehouse) if table.name in table_dfs
    ]
    for table in tables:
        txn.replace(table, table_dfs[table.name])
    if schema.CUSTOMER in tables:
        txn.drop(schema.NORMALIZED_CUSTOMER.name)
    return tables
