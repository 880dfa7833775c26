"""End-to-end dining pipeline: drop, create, load, reconcile, apply calls and report."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martwright.plans.dining import audits, calls, load, reports, schema
from martwright.plans.dining.tables import create_tables, drop_tables, row_counts
from martwright.sources.inputs import Inputs
from martwright.sources.literals import create_literal_df
from martwright.sources.warehouse import Warehouse


def rebuild(
    warehouse: Warehouse, report_warehouse: Warehouse, inputs: Inputs
) -> DataFrame:
    """Rebuild the dining warehouse from the extract and both call types, and publish the report.

    Returns each table's row count after the load and after the calls. The rebuild is idempotent.
    """
    # Open every input first so that a missing table or column fails before anything is dropped.
    inputs = {table.name: inputs[table.name] for table in schema.INPUTS}

    drop_tables(warehouse)
    create_tables(warehouse)
    loaded_counts = load.load(warehouse, inputs)
    audits.reconcile_load(warehouse, inputs["raw_visits"])
    calls.store_visits(warehouse, inputs["visit_calls"])
    calls.store_new_visits(warehouse, inputs["new_visit_calls"])
    reports.publish_revenue_report(warehouse, report_warehouse)

    final_counts = row_counts(warehouse)
    counts = [(name, loaded_counts[name], final_counts[name]) for name in loaded_counts]
    counts_schema = "table_name string, loaded_rows bigint, final_rows bigint"
    report_warehouse.save(
        {"row_counts": create_literal_df(warehouse.spark, counts, counts_schema)}
    )
    return report_warehouse.read("row_counts")
