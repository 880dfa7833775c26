"""Quarantine the lines and entity records that a load rejects, in full and with their reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.constraints import ConstraintViolation
from martwright.operators.joins import union_all
from martwright.plans.dining import cleaning, entities, schema
from martwright.plans.dining.extract import Extract
from martwright.sources.inputs import Inputs
from martwright.sources.scratch import scratch_scope
from martwright.sources.warehouse import Transaction, Warehouse


def require_valid(inputs: Inputs) -> None:
    """Raise `ConstraintViolation` if a load would reject any line or entity (strict mode)."""
    extract = Extract(inputs)
    _require_no_rejects(
        cleaning.filter_rejected_lines(cleaning.clean_lines(extract.raw)), "line"
    )
    with scratch_scope():
        for entity, rejected in get_rejected_entities(extract).items():
            _require_no_rejects(rejected, entity)


def quarantine_lines(
    warehouse: Warehouse, inputs: Inputs, strict: bool = False
) -> DataFrame:
    """Store the rejected lines and return each line's invalid columns with their raw values.

    With `strict`, a rejected line raises `ConstraintViolation` before anything is written.
    """
    rejected = cleaning.filter_rejected_lines(
        cleaning.clean_lines(inputs["raw_visits"])
    )
    if strict:
        _require_no_rejects(rejected, "line")
    with warehouse.change() as txn:
        txn.replace(schema.REJECTED_LINE, rejected)

    # Each reason starts with the name of the cleaned column that failed validation.
    stack_args = [
        f"'{source}', {source}, exists(reasons, reason -> startswith(reason, '{name} '))"
        for name, source in cleaning.VALIDATED_SOURCE_COLUMNS.items()
    ]
    stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, raw_value, is_fault)"
    unpivoted = warehouse.read(schema.REJECTED_LINE).selectExpr("line_no", stack_expr)
    return unpivoted.filter("is_fault").drop("is_fault")


def quarantine_entities(warehouse: Warehouse, inputs: Inputs) -> DataFrame:
    """Store the rejected entity records and return one summary row for each."""
    with scratch_scope(), warehouse.change() as txn:
        replace_rejected_entities(txn, Extract(inputs))
    rejected = union_all(
        warehouse.read(table).withColumn("entity", F.lit(entity))
        for entity, table in schema.REJECTED_ENTITIES.items()
    )
    reason = F.when(F.col("kept_cust_id").isNull(), "invalid").otherwise(
        "duplicate_contact"
    )
    return rejected.select(
        "entity", "first_line_no", reason.alias("reason"), "kept_cust_id", "line_count"
    )


def replace_rejected_entities(txn: Transaction, extract: Extract) -> None:
    """Overwrite the rejected restaurant, server and customer tables from the extract."""
    for entity, rejected in get_rejected_entities(extract).items():
        txn.replace(schema.REJECTED_ENTITIES[entity], rejected)


def get_rejected_entities(extract: Extract) -> dict[str, DataFrame]:
    """Return the rejected records and their `reasons`, keyed by entity."""
    extract.number_parties()
    return {
        "restaurant": entities.get_rejected_restaurants(
            extract.restaurant_records.rows
        ),
        "server": entities.get_rejected_servers(extract.server_records.rows),
        "customer": entities.get_rejected_customers(
            extract.customer_records, extract.customers
        ),
    }


def _require_no_rejects(rejected: DataFrame, record_type: str) -> None:
    example = rejected.select("reasons").first()
    if example is not None:
        raise ConstraintViolation(
            f"The extract has an invalid {record_type}: {'; '.join(example[0])}."
        )
