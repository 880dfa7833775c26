"""Tests that processing calls in a batch is equivalent to processing them sequentially.

All names, contacts and tax numbers are synthetic.
"""

import unicodedata
from decimal import Decimal

import pytest

from martwright.plans.dining import calls, load, schema
from martwright.plans.dining.tables import row_counts
from tests import samples
from tests.support import rows


def fold_case_and_accents(text):
    decomposed = unicodedata.normalize("NFD", text or "")
    return (
        text and "".join(c for c in decomposed if not unicodedata.combining(c)).lower()
    )


def is_within_length_limits(call, **limits):
    return all(len(call[name] or "") <= limit for name, limit in limits.items())


def has(call, *columns):
    return all(call[name] is not None for name in columns)


class SequentialReferenceModel:
    """In-memory reference implementation that processes new-visit calls one at a time."""

    def __init__(self, warehouse):
        self.stored = {
            table.name: warehouse.read(table).orderBy(*table.key).toArrow().to_pylist()
            for table in (*schema.ENTITY_TABLES, schema.RESTAURANT_SERVER)
        }
        self.visits = warehouse.read(schema.VISIT).count()

    def find(self, table, call, *columns):
        for key, row in enumerate(self.stored[table], start=1):
            if all(
                fold_case_and_accents(row[name]) == fold_case_and_accents(call[name])
                for name in columns
            ):
                return key
        return None

    def add(self, table, row):
        self.stored[table].append(row)
        return len(self.stored[table])

    def handle(self, call):
        rest_id = self.find("restaurant", call, "rest_name")
        server_id = None
        cust_id = None
        if rest_id is None:
            is_complete = has(call, "rest_name", "city", "state", "has_service")
            if not (
                is_complete
                and is_within_length_limits(call, rest_name=100, city=50, state=2)
            ):
                return "restaurant", None, None, None, None
            rest_id = self.add("restaurant", call)

        if fold_case_and_accents(call["server_name"]) not in (None, "n/a"):
            server_id = self.find("server", call, "server_name")
            if server_id is None:
                if not self.is_valid_server(call):
                    return "server", rest_id, None, None, None
                server_id = self.add("server", call)
                self.add(
                    "restaurant_server", {"rest_id": rest_id, "server_id": server_id}
                )

        if any(has(call, name) for name in ("cust_name", "cust_phone", "cust_email")):
            cust_id = self.find(
                "customer", call, "cust_name", "cust_phone", "cust_email"
            )
            if cust_id is None:
                if not self.is_valid_customer(call):
                    return "customer", rest_id, server_id, None, None
                cust_id = self.add("customer", call)

        is_valid_gender = call["gender"] in (None, *schema.PARTY_GENDERS)
        if not (
            call["party_size"] and is_valid_gender and call["meal_type"] in schema.MEALS
        ):
            return "visit", rest_id, server_id, cust_id, None
        self.visits += 1
        return "stored", rest_id, server_id, cust_id, self.visits

    def is_valid_server(self, call):
        return (
            has(call, "work_start", "hourly_rate")
            and call["hourly_rate"] >= 0
            and (call["work_end"] or call["work_start"]) >= call["work_start"]
            and is_within_length_limits(call, server_name=100, server_tin=11)
        )

    def is_valid_customer(self, call):
        contact_columns = ("cust_phone", "cust_email")
        return (
            has(call, "loyalty_member")
            and is_within_length_limits(
                call, cust_name=100, cust_email=100, cust_phone=20
            )
            and not (
                has(call, *contact_columns)
                and self.find("customer", call, *contact_columns)
            )
        )


@pytest.fixture
def one_visit(spark, warehouse):
    load.load(warehouse, samples.inputs(spark))
    return warehouse


def test_call_with_three_new_entities_inserts_into_seven_tables(spark, one_visit):
    new_entities = {
        "rest_name": "Elm",
        "server_name": "Lee",
        "server_tin": "000-00-0009",
        "cust_email": None,
    }
    bill = {"food_bill": Decimal("65.00"), "alcohol_bill": Decimal("22.50")}
    batch_df = samples.make_input_df(spark, "new_visit_calls", [new_entities | bill])
    for _ in range(2):
        assert rows(calls.store_new_visits(one_visit, batch_df)) == [
            (1, "stored", 2, 2, 2, 2)
        ]
        counts = row_counts(one_visit)
        assert counts == {table.name: 2 for table in schema.TABLES} | {
            "meal": 4,
            "payment_type": 3,
        }
    assert rows(one_visit.read("server"), "server_id", "tin")[1] == (2, "000-00-0009")


def test_existing_server_is_not_linked_to_another_restaurant(spark, one_visit):
    batch = [{"server_name": "Noor"}, {"rest_name": "Elm", "server_name": "NOÖR"}]
    result_df = calls.store_new_visits(
        one_visit, samples.make_input_df(spark, "new_visit_calls", batch)
    )
    assert rows(result_df, "rest_id", "server_id") == [(1, 2), (2, 2)]
    assert rows(one_visit.read("restaurant_server")) == [(1, 1), (1, 2)]


def test_replayed_visit_calls_do_not_create_duplicates(spark, one_visit):
    batch_df = samples.make_input_df(
        spark, "visit_calls", [{}, {"cust_id": 9, "party_size": 0}, {}]
    )
    calls.store_visits(one_visit, batch_df.filter("call_no < 3"))
    assert rows(calls.store_visits(one_visit, batch_df)) == [
        (1, True, 2, 2, 2, Decimal(45)),
        (2, False, None, None, None, None),
        (3, True, 3, 3, 3, Decimal(45)),
    ]
    assert rows(one_visit.read("payment"), "pay_id") == [(1,), (2,), (3,)]
    rejected_df = one_visit.read(schema.VISIT_CALL_LOG).filter("visit_id IS NULL")
    assert rows(rejected_df, "reasons") == [
        (["party_size is out of range", "cust_id is unknown"],)
    ]


def test_surrogate_keys_continue_from_max_id_per_table(spark, one_visit):
    with one_visit.change() as txn:
        second_payment_df = one_visit.read("payment").replace(1, 40, "pay_id")
        txn.append(schema.PAYMENT, second_payment_df)
    result_df = calls.store_visits(
        one_visit, samples.make_input_df(spark, "visit_calls", [{}])
    )
    assert rows(result_df, "visit_id", "order_id", "pay_id") == [(2, 2, 41)]
