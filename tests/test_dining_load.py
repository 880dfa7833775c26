"""Tests for the single-step and resumable batched dining loads.

All names, contacts and tax numbers are synthetic.
"""

from datetime import date

import pytest

from martwright.operators.constraints import ConstraintViolation
from martwright.plans.dining import calls, load, quarantine, schema
from martwright.plans.dining.extract import Extract
from martwright.plans.dining.tables import create_tables, drop_tables
from martwright.sources.inputs import InputFolder
from martwright.sources.warehouse import UnfinishedLoad, Warehouse
from tests import samples
from tests.support import rows


class SimulatedJobFailure(Exception):
    """Raised to simulate the job being killed."""


def snapshot_warehouse(warehouse):
    return {name: rows(warehouse.read(name)) for name in warehouse.table_names}


def make_visit_inputs(spark, *row_overrides):
    return samples.inputs(spark, raw_visits=row_overrides)


@pytest.fixture(scope="module")
def inputs(spark, sample_dir):
    return InputFolder(spark, sample_dir, schema.INPUTS)


@pytest.fixture(scope="module")
def loaded(spark, inputs):
    warehouse = Warehouse.temporary(spark)
    load.load(warehouse, inputs)
    return warehouse


def test_rejected_rows_are_quarantined_with_raw_values_and_reasons(spark, warehouse):
    bad_line = {"restaurant": "Elm", "visit_date": "0000-00-00", "tip_amount": "-1"}
    bad_server = {"server_emp_id": "8", "hourly_rate": "lots"}
    tables = make_visit_inputs(spark, {}, bad_line, bad_server, {"customer_name": "Bo"})
    load.load(warehouse, tables)

    assert rows(
        warehouse.read("rejected_line"), "line_no", "visit_date", "reasons"
    ) == [(2, "0000-00-00", ["visit_date is missing", "tip is out of range"])]
    assert rows(warehouse.read("rejected_server"), "hourly_rate", "reasons") == [
        ("lots", ["hourly_rate is missing"])
    ]
    assert rows(warehouse.read("rejected_customer"), "cust_name", "kept_cust_id") == [
        ("Bo", 1)
    ]
    assert rows(warehouse.read("restaurant"), "rest_id", "state") == [
        (1, "FL"),
        (2, "XX"),
    ]
    assert rows(
        warehouse.read("visit"), "visit_id", "line_no", "server_id", "cust_id"
    ) == [
        (1, 1, 1, 1),
        (2, 3, None, 1),
        (3, 4, 1, None),
    ]


@pytest.mark.parametrize(
    ("fault", "message"),
    [
        ({"party_size": "0"}, "line: party_size"),
        ({"server_tin": "0" * 12}, "server: tin"),
    ],
)
def test_strict_mode_error_identifies_invalid_field(spark, fault, message):
    with pytest.raises(ConstraintViolation, match=message):
        quarantine.require_valid(make_visit_inputs(spark, {}, fault))


def test_strict_quarantine_fails_before_writing(spark, warehouse):
    with pytest.raises(ConstraintViolation):
        quarantine.quarantine_lines(
            warehouse, make_visit_inputs(spark, {"food_bill": "$5"}), strict=True
        )
    assert (warehouse.version, warehouse.unused_folders()) == (0, [])


def test_employees_with_same_name_map_to_first_server(spark):
    extract = Extract(
        make_visit_inputs(spark, {"server_emp_id": "7"}, {"server_emp_id": "9"})
    )
    assert rows(extract.servers, "server_id", "server_name") == [(1, "Kim"), (2, "Kim")]
    assert rows(extract.employees, "server_emp_id", "server_id") == [("7", 1), ("9", 1)]


def test_create_seed_and_drop_are_idempotent(warehouse):
    drop_tables(warehouse)
    create_tables(warehouse)
    create_tables(warehouse)
    assert warehouse.version == 1
    assert dict(rows(warehouse.read("meal"))) == schema.MEALS
    assert all(warehouse.read(table).schema == table.schema for table in schema.TABLES)
    drop_tables(warehouse)
    assert warehouse.table_names == []


@pytest.mark.parametrize(
    "last_step",
    ["Stored the entities", "Stored the visits of batch 2", "Finished batch 2"],
)
def test_resumed_load_matches_uninterrupted_load(
    spark, inputs, loaded, warehouse, last_step
):
    def inject_failure(step):
        if step == last_step:
            raise SimulatedJobFailure

    with pytest.raises(SimulatedJobFailure):
        load.load_in_batches(warehouse, inputs, 150, inject_failure)
    has_unbilled_visits = (
        warehouse.read("visit").count() > warehouse.read("order").count()
    )
    assert has_unbilled_visits == ("visits" in last_step)

    restarted = Warehouse(spark, warehouse.location)
    with pytest.raises(UnfinishedLoad):
        calls.store_visits(restarted, inputs["visit_calls"])
    with pytest.raises(ValueError, match="another extract"):
        load.load_in_batches(restarted, make_visit_inputs(spark, {}), 390)
    load.load_in_batches(restarted, inputs, 390)
    assert snapshot_warehouse(restarted) == snapshot_warehouse(loaded)

    version = restarted.version
    load.load_in_batches(restarted, inputs, 150)
    assert restarted.version == version
