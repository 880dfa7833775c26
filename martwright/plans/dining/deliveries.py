"""Incrementally load another visits extract into a warehouse, without modifying existing rows."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import join_on, lookup_join, union_all
from martwright.operators.numbering import NumberingResult
from martwright.plans.dining import cleaning, entities, schema
from martwright.plans.dining.extract import (
    NATURAL_KEYS,
    Extract,
    number_lines,
    with_surrogate_keys,
)
from martwright.plans.dining.load import LINE_COLUMNS
from martwright.plans.dining.quarantine import get_rejected_entities
from martwright.plans.dining.sales import net_amount, read_bills
from martwright.plans.dining.tables import DELIVERIES_KEY, require_finished_load
from martwright.schema import Table
from martwright.sources.inputs import Inputs
from martwright.sources.scratch import materialize, scratch_scope
from martwright.sources.warehouse import Transaction, Warehouse


class IncrementalExtract(Extract):
    """A subsequent extract. Its records are new entities; its lookups also cover existing ones."""

    def __init__(self, inputs: Inputs, warehouse: Warehouse) -> None:
        super().__init__(inputs)
        self._warehouse = warehouse

    @cached_property
    def restaurant_records(self) -> NumberingResult:
        names = self._warehouse.read(schema.RESTAURANT).select("rest_name")
        return entities.restaurant_records(
            self.raw, self._known(names, schema.RESTAURANT)
        )

    @cached_property
    def server_records(self) -> NumberingResult:
        existing = self._warehouse.read(schema.SERVER_RECORD).drop("server_id")
        return entities.server_records(self.raw, self._known(existing, schema.SERVER))

    @cached_property
    def customer_records(self) -> DataFrame:
        existing = self._warehouse.read(schema.CUSTOMER).drop("cust_id")
        incoming = entities.customer_records(self.raw)
        return materialize(
            join_on(incoming, existing, existing.columns, "left_anti", null_safe=True)
        )

    @cached_property
    def kept_customers(self) -> NumberingResult:
        contacts = (
            self._warehouse.read(schema.CUSTOMER)
            .select(*entities.CUSTOMER_CONTACT)
            .dropna()
        )
        unmatched = lookup_join(
            self.customer_records, contacts, entities.CUSTOMER_CONTACT, "left_anti"
        )
        return entities.assign_customer_ids(
            unmatched, self._warehouse.highest_key(schema.CUSTOMER)
        )

    @property
    def restaurant_names(self) -> DataFrame:
        existing = self._warehouse.read(schema.RESTAURANT).select(
            "rest_id", "rest_name"
        )
        return existing.union(super().restaurant_names)

    @property
    def customers(self) -> DataFrame:
        return union_all([self._warehouse.read(schema.CUSTOMER), super().customers])

    @cached_property
    def employees(self) -> DataFrame:
        servers = [self._warehouse.read(schema.SERVER_RECORD), self.servers_as_written]
        return materialize(entities.build_employee_server_map(union_all(servers)))

    def _known(self, existing: DataFrame, table: Table) -> NumberingResult:
        return NumberingResult(existing, self._warehouse.highest_key(table))


def append_extract(warehouse: Warehouse, inputs: Inputs) -> None:
    """Append the extract's visits and new entities, as if its lines followed those already loaded.

    Existing visits keep their ids even if an employee or customer now resolves differently.
    Extracts are identified by a checksum of their lines, so appending one again is a no-op.
    """
    require_finished_load(warehouse)
    extract = IncrementalExtract(inputs, warehouse)
    line_hash = F.xxhash64(F.to_json(F.struct(*schema.RAW_VISITS.columns)))
    checksum = list(extract.raw.agg(F.count("*"), F.bit_xor(line_hash)).first())
    loaded_checksums = warehouse.notes.get(DELIVERIES_KEY, [])
    if checksum in loaded_checksums:
        return
    with scratch_scope(), warehouse.change() as change:
        _append_entities(change, extract)
        _append_lines(change, extract, delivery_no=len(loaded_checksums) + 2)
        change.notes[DELIVERIES_KEY] = [*loaded_checksums, checksum]


def read_delivered_visits(warehouse: Warehouse) -> DataFrame:
    """Return each visit loaded from an extract, with its `delivery_no`, ids and net amount."""
    visits = warehouse.read(schema.VISIT).filter("line_no IS NOT NULL")
    billed = visits.join(read_bills(warehouse.read), "visit_id")
    return billed.join(
        warehouse.read(schema.DELIVERED_VISIT), "visit_id", "left"
    ).select(
        "visit_id",
        "line_no",
        F.coalesce("delivery_no", F.lit(1)).alias("delivery_no"),
        *NATURAL_KEYS,
        net_amount().alias("net_amount"),
    )


def _append_entities(change: Transaction, extract: IncrementalExtract) -> None:
    for entity, rejected in get_rejected_entities(extract).items():
        change.append(schema.REJECTED_ENTITIES[entity], rejected)
    change.append(schema.CUSTOMER, *extract.kept_customers)
    change.append(
        schema.RESTAURANT, extract.restaurants, extract.restaurant_records.highest
    )
    change.append(schema.SERVER, extract.servers, extract.server_records.highest)
    change.append(schema.SERVER_RECORD, extract.servers_as_written)
    change.replace(schema.EMPLOYEE_SERVER, extract.employees)
    bridge = schema.RESTAURANT_SERVER
    existing = change.warehouse.read(bridge)
    change.append(
        bridge, extract.restaurant_servers.join(existing, bridge.columns, "left_anti")
    )


def _append_lines(
    change: Transaction, extract: IncrementalExtract, delivery_no: int
) -> None:
    lines, count = number_lines(extract.raw, LINE_COLUMNS)
    change.append(schema.REJECTED_LINE, cleaning.filter_rejected_lines(lines))

    tables = (schema.VISIT, schema.ORDER, schema.PAYMENT)
    max_keys = {table: change.warehouse.highest_key(table) for table in tables}
    ids = {
        table.key_column: F.col("visit_id") + max_key
        for table, max_key in max_keys.items()
    }
    sales = lines.filter("is_accepted").withColumns(
        ids | {"delivery_no": F.lit(delivery_no)}
    )
    visits = with_surrogate_keys(sales, extract.directories(*NATURAL_KEYS))
    for table, max_key in max_keys.items():
        change.append(
            table, visits if table is schema.VISIT else sales, max_key + count
        )
    change.append(schema.DELIVERED_VISIT, sales)
