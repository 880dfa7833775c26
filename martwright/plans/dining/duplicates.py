"""Deduplicate stored restaurants and customers that differ only in case, accents or padding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.text import fold
from martwright.operators.cascade import cascade_merge
from martwright.operators.joins import lookup_join, union_all
from martwright.plans.dining import schema
from martwright.plans.dining.entities import CUSTOMER_IDENTITY
from martwright.plans.dining.maintenance import replace_and_verify
from martwright.plans.dining.tables import get_related_tables, require_finished_load
from martwright.schema import Table
from martwright.sources.scratch import materialize
from martwright.sources.warehouse import Warehouse

# Rows are duplicates if all these columns match after normalization. The comparison is null-safe.
DEDUP_KEYS = {schema.RESTAURANT: ("rest_name",), schema.CUSTOMER: CUSTOMER_IDENTITY}


def merge_duplicates(warehouse: Warehouse) -> DataFrame:
    """Merge each duplicate group into the row with the lowest id and remap foreign keys to it.

    The survivor keeps its values, except that a customer is a loyalty member if any row in the
    group was. Key mappings are saved as `<entity>_merge_map`. Nothing is written if there are no
    duplicates.

    Returns each `old_id` and its `kept_id`, their visit counts before and after the merge
    respectively, and the survivor's `server_links` or `loyalty_member`.
    """
    require_finished_load(warehouse)
    visits_before = warehouse.read(schema.VISIT)
    survivor_maps = {
        table: _build_survivor_map(warehouse.read(table), table) for table in DEDUP_KEYS
    }
    merge_maps = {
        table.name: df.filter("old_key != new_key")
        for table, df in survivor_maps.items()
    }
    if not all(df.isEmpty() for df in merge_maps.values()):
        updated = cascade_merge(
            get_related_tables(warehouse), warehouse.read, merge_maps
        )
        flags = survivor_maps[schema.CUSTOMER].selectExpr(
            "old_key AS cust_id", "loyalty_member"
        )
        updated["customer"] = (
            updated["customer"].drop("loyalty_member").join(flags, "cust_id")
        )
        with warehouse.change() as txn:
            for name, df in merge_maps.items():
                txn.save(f"{name}_merge_map", df.select("old_key", "new_key"))
            replace_and_verify(txn, updated)
    return union_all(
        _build_merge_report(warehouse, *item, visits_before)
        for item in survivor_maps.items()
    )


def _build_survivor_map(df: DataFrame, table: Table) -> DataFrame:
    dedup_key = F.transform(F.array(*map(F.trim, DEDUP_KEYS[table])), fold)
    is_member = (
        F.col("loyalty_member")
        if table is schema.CUSTOMER
        else F.lit(None).cast("boolean")
    )
    keyed = materialize(
        df.select(table.key_column, dedup_key, is_member).toDF(
            "old_key", "texts", "flag"
        )
    )
    survivors = keyed.groupBy("texts").agg(
        F.min("old_key").alias("new_key"), F.bool_or("flag").alias("loyalty_member")
    )
    matched = lookup_join(keyed, survivors, ["texts"], "inner", spread_by="old_key")
    return materialize(matched.drop("texts", "flag"))


def _build_merge_report(
    warehouse: Warehouse,
    table: Table,
    survivor_map: DataFrame,
    visits_before: DataFrame,
) -> DataFrame:
    children = {
        "visits_before": (visits_before, "old_key"),
        "visits_after": (warehouse.read(schema.VISIT), "new_key"),
    }
    if table is schema.RESTAURANT:
        children["server_links"] = (warehouse.read(schema.RESTAURANT_SERVER), "new_key")
    report = survivor_map
    for name, (child_df, join_key) in children.items():
        counts = child_df.groupBy(table.key_column).count().toDF(join_key, name)
        report = lookup_join(
            report, counts, [join_key], spread_by="old_key", sample_from=survivor_map
        )
    return report.fillna(0, list(children)).selectExpr(
        f"'{table.name}' AS entity",
        "old_key AS old_id",
        "new_key AS kept_id",
        *children,
        "loyalty_member",
    )
