"""Tests for the effects of deletes and renumbering on warehouse tables and reports.

All names, contacts and tax numbers are synthetic.
"""

from datetime import date

import pytest
from pyspark.sql import functions as F

from martwright.operators.constraints import ConstraintViolation
from martwright.plans.dining import calls, load, maintenance, schema
from martwright.plans.dining.deliveries import append_extract, read_delivered_visits
from martwright.plans.dining.duplicates import merge_duplicates
from martwright.plans.dining.tables import row_counts
from tests import samples
from tests.support import rows

SERVER_LEE = {
    "server_emp_id": "8",
    "server_name": "Lee",
    "end_date_hired": "2021-12-31",
}
CUSTOMER_BO = {"customer_name": "Bo", "customer_email": "bo@example.com"}
RAW_VISIT_ROWS = [
    {"restaurant": "Elm", "visit_date": "2021-06-01", **SERVER_LEE, **CUSTOMER_BO},
    {"visit_date": "2024-05-06"},
    {"visit_date": "2019-02-03", **SERVER_LEE},
    {"restaurant": "Fir", "visit_date": "never"},
]


@pytest.fixture
def loaded(spark, warehouse):
    load.load(warehouse, samples.inputs(spark, raw_visits=RAW_VISIT_ROWS))
    return warehouse


def test_delete_restaurants_cascades_but_keeps_servers_and_customers(loaded):
    deleted_df = maintenance.delete_restaurants(loaded, "state = 'XX'")
    assert rows(deleted_df) == [
        ("order", 1, 1),
        ("payment", 1, 1),
        ("restaurant", 1, 1),
        ("restaurant", 3, 3),
        ("restaurant_server", 1, 1),
        ("restaurant_server", 3, 2),
        ("visit", 1, 1),
    ]
    counts = row_counts(loaded)
    assert [counts[name] for name in ("restaurant", "server", "customer")] == [1, 2, 2]
    assert rows(loaded.read("payment"), "pay_id") == [(2,), (3,)]
    assert rows(loaded.read("restaurant_server")) == [(2, 1), (2, 2)]

    version = loaded.version
    assert maintenance.delete_restaurants(loaded, "state = 'XX'").isEmpty()
    assert loaded.version == version


def test_delete_is_not_committed_if_orphan_rows_remain(loaded):
    with loaded.change() as txn:
        txn.append(
            schema.PAYMENT, loaded.read("payment").withColumn("order_id", F.lit(99))
        )
    version = loaded.version
    with pytest.raises(ConstraintViolation, match="order_id is not in order"):
        maintenance.delete_restaurants(loaded, "state = 'XX'")
    assert loaded.version == version


def test_delete_inactive_people_keeps_their_visits(loaded):
    maintenance.delete_inactive_people(loaded, date(2022, 1, 1))
    assert rows(loaded.read("server"), "server_id", "server_name") == [(2, "Kim")]
    assert rows(loaded.read("customer"), "cust_id", "cust_name") == [(2, "Ada")]
    assert rows(loaded.read("restaurant_server")) == [(2, 2), (3, 2)]
    visits = rows(loaded.read("visit"), "visit_id", "server_id", "cust_id")
    assert visits == [(1, None, None), (2, 2, 2), (3, None, 2)]


def test_renumber_and_delete_propagate_to_auxiliary_tables(spark, warehouse):
    conflicting_customer = {
        **CUSTOMER_BO,
        "customer_name": "Bob",
        "visit_date": "never",
    }
    load.load(
        warehouse,
        samples.inputs(spark, raw_visits=[*RAW_VISIT_ROWS, conflicting_customer]),
    )
    by_id_df = samples.make_input_df(
        spark, "visit_calls", [{"visit_date": date(2018, 1, 1)}, {"cust_id": 99}]
    )
    early_visit = {"visit_date": date(2018, 1, 2), "server_name": "Lee"}
    by_name_df = samples.make_input_df(spark, "new_visit_calls", [early_visit])

    def replay_calls():
        accepted = rows(
            calls.store_visits(warehouse, by_id_df), "accepted", "visit_id"
        )[1]
        return accepted, *rows(
            calls.store_new_visits(warehouse, by_name_df).drop("call_no")
        )

    assert replay_calls() == ((True, 4), ("stored", 2, 1, 2, 5))
    maintenance.renumber(
        warehouse,
        {**maintenance.RENUMBER_SORT_COLUMNS, schema.CUSTOMER: ("cust_name",)},
    )
    assert replay_calls() == ((True, 1), ("stored", 1, 1, 1, 2))
    assert rows(warehouse.read(schema.REJECTED_CUSTOMER), "kept_cust_id") == [(2,)]

    maintenance.delete_inactive_people(warehouse, date(2022, 1, 1))
    maintenance.delete_restaurants(warehouse, "rest_name = 'Elm'")
    assert replay_calls() == ((True, None), ("stored", 1, None, 1, 2))
    assert rows(warehouse.read(schema.EMPLOYEE_SERVER)) == [("7", 2)]
    assert rows(warehouse.read(schema.SERVER_RECORD), "server_name") == [("Kim",)]
    assert rows(warehouse.read(schema.REJECTED_CUSTOMER), "kept_cust_id") == [(None,)]


def test_duplicates_merge_into_lowest_id(spark, warehouse):
    duplicate = {"restaurant": " ÖAK", "customer_email": "ADA@example.com "}
    visits = [
        {"loyalty_member": "0"},
        duplicate,
        duplicate | SERVER_LEE,
        duplicate | {"customer_name": "Bob"},
    ]
    load.load(warehouse, samples.inputs(spark, raw_visits=visits))
    assert rows(merge_duplicates(warehouse)) == [
        ("customer", 1, 1, 1, 3, None, True),
        ("customer", 2, 1, 2, 3, None, True),
        ("restaurant", 1, 1, 1, 4, 2, None),
        ("restaurant", 2, 1, 3, 4, 2, None),
    ]
    assert rows(warehouse.read("customer")) == [
        (1, "Ada", "555-0100", "ada@example.com", True)
    ]
    assert rows(warehouse.read("restaurant_server")) == [(1, 1), (1, 2)]
    assert rows(warehouse.read(schema.REJECTED_CUSTOMER), "kept_cust_id") == [(1,)]
    version = warehouse.version
    merge_duplicates(warehouse)
    assert (warehouse.version, rows(warehouse.read("customer_merge_map"))) == (
        version,
        [(2, 1)],
    )


def test_only_unused_codes_are_deleted(loaded):
    result_df = maintenance.delete_unused_codes(
        loaded, {schema.MEAL: [1, 2], schema.PAYMENT_TYPE: [2]}
    )
    assert rows(result_df) == [
        ("meal", 1, 0, True),
        ("meal", 2, 3, False),
        ("payment_type", 2, 3, False),
    ]
    assert rows(loaded.read("meal"), "meal_type") == [(2,), (3,), (4,)]
    assert loaded.read("payment_type").count() == 3
