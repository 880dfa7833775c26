"""Schemas for the dining inputs, the nine normalized core tables, and auxiliary and log tables."""

from __future__ import annotations

from martwright.schema import (
    BIGINT,
    BOOLEAN,
    DATE,
    INT,
    MONEY,
    RATE,
    TEXT,
    TEXT_LIST,
    Field,
    ForeignKey,
    OnDelete,
    Table,
)

# Seed data for the lookup tables, and default codes for unrecognized labels.
MEALS = {1: "Breakfast", 2: "Lunch", 3: "Dinner", 4: "Take-Out"}
PAYMENT_METHODS = {1: "Mobile Payment", 2: "Cash", 3: "Credit Card"}
DEFAULT_MEAL = 4
DEFAULT_PAYMENT_METHOD = 2

# Allowed values for a dining party's gender composition.
PARTY_GENDERS = ("all_male", "all_female", "mixed", "unknown")

RESTAURANT = Table(
    "restaurant",
    (
        Field("rest_id", BIGINT, required=True),
        Field("rest_name", TEXT, required=True, max_length=100),
        Field("city", TEXT, required=True, max_length=50),
        Field("state", TEXT, required=True, max_length=2),
        Field("has_service", BOOLEAN, required=True, default=True),
    ),
    key=("rest_id",),
    unique=(("rest_name",),),
)

SERVER = Table(
    "server",
    (
        Field("server_id", BIGINT, required=True),
        Field("server_name", TEXT, required=True, max_length=100),
        Field("tin", TEXT, max_length=11),
        Field("birth_date", DATE),
        Field("work_start", DATE, required=True),
        Field("work_end", DATE, check="work_end >= work_start"),
        Field("hourly_rate", RATE, required=True, check="hourly_rate >= 0", default=10),
    ),
    key=("server_id",),
)

RESTAURANT_SERVER = Table(
    "restaurant_server",
    (
        Field("rest_id", BIGINT, required=True),
        Field("server_id", BIGINT, required=True),
    ),
    key=("rest_id", "server_id"),
    foreign_keys=(
        ForeignKey("rest_id", "restaurant", OnDelete.CASCADE),
        ForeignKey("server_id", "server", OnDelete.CASCADE),
    ),
)

CUSTOMER = Table(
    "customer",
    (
        Field("cust_id", BIGINT, required=True),
        Field("cust_name", TEXT, max_length=100),
        Field("cust_phone", TEXT, max_length=20),
        Field("cust_email", TEXT, max_length=100),
        Field("loyalty_member", BOOLEAN, required=True, default=False),
    ),
    key=("cust_id",),
    unique=(("cust_phone", "cust_email"),),
)

VISIT = Table(
    "visit",
    (
        Field("visit_id", BIGINT, required=True),
        # Source line in the extract; null for visits added by a call.
        Field("line_no", BIGINT),
        Field("rest_id", BIGINT, required=True),
        Field("server_id", BIGINT),
        Field("cust_id", BIGINT),
        Field("visit_date", DATE, required=True),
        Field("visit_time", TEXT),
        Field("wait_time", INT, check="wait_time >= 0", default=0),
        Field("party_size", INT, required=True, check="party_size > 0", default=1),
        Field("gender", TEXT, check=f"gender IN {PARTY_GENDERS}", default="unknown"),
    ),
    key=("visit_id",),
    foreign_keys=(
        ForeignKey("rest_id", "restaurant", OnDelete.CASCADE),
        ForeignKey("server_id", "server", OnDelete.SET_NULL),
        ForeignKey("cust_id", "customer", OnDelete.SET_NULL),
    ),
)

MEAL = Table(
    "meal",
    (
        Field("meal_type", INT, required=True),
        Field("meal_name", TEXT, required=True, max_length=20),
    ),
    key=("meal_type",),
    unique=(("meal_name",),),
)

ORDER = Table(
    "order",
    (
        Field("order_id", BIGINT, required=True),
        Field("visit_id", BIGINT, required=True),
        Field("meal_type", INT, required=True),
        Field("ordered_alcohol", BOOLEAN, required=True, default=False),
        Field("food_bill", MONEY, required=True, check="food_bill >= 0", default=0),
        Field(
            "alcohol_bill", MONEY, required=True, check="alcohol_bill >= 0", default=0
        ),
    ),
    key=("order_id",),
    foreign_keys=(
        ForeignKey("visit_id", "visit", OnDelete.CASCADE),
        ForeignKey("meal_type", "meal", OnDelete.RESTRICT),
    ),
)

PAYMENT_TYPE = Table(
    "payment_type",
    (
        Field("method_id", INT, required=True),
        Field("method_name", TEXT, required=True, max_length=50),
    ),
    key=("method_id",),
    unique=(("method_name",),),
)

PAYMENT = Table(
    "payment",
    (
        Field("pay_id", BIGINT, required=True),
        Field("order_id", BIGINT, required=True),
        Field("method_id", INT, required=True),
        Field("tip", MONEY, required=True, check="tip >= 0", default=0),
        Field(
            "discount",
            MONEY,
            required=True,
            check="discount BETWEEN 0 AND 1",
            default=0,
        ),
    ),
    key=("pay_id",),
    foreign_keys=(
        ForeignKey("order_id", "order", OnDelete.CASCADE),
        ForeignKey("method_id", "payment_type", OnDelete.RESTRICT),
    ),
)

# The core tables in dependency order: parents before children.
TABLES = (
    RESTAURANT,
    SERVER,
    RESTAURANT_SERVER,
    CUSTOMER,
    VISIT,
    MEAL,
    ORDER,
    PAYMENT_TYPE,
    PAYMENT,
)

# The entities that a visit references, in the order they are resolved for a call.
ENTITY_TABLES = (RESTAURANT, SERVER, CUSTOMER)
SEEDS = {MEAL: MEALS, PAYMENT_TYPE: PAYMENT_METHODS}

# Foreign keys and detail fields of a visit denormalized with its order and payment.
VISIT_ENTITY_KEYS = VISIT.pick("rest_id", "server_id", "cust_id")
VISIT_DETAILS = (
    *VISIT.pick("visit_date", "visit_time", "wait_time", "party_size", "gender"),
    *ORDER.pick("meal_type", "ordered_alcohol", "food_bill", "alcohol_bill"),
    *PAYMENT.pick("method_id", "tip", "discount"),
)

# The columns of the visits extract, all strings.
EMPLOYEE_COLUMNS = (
    "server_emp_id",
    "server_name",
    "server_birth_date",
    "start_date_hired",
    "end_date_hired",
    "hourly_rate",
    "server_tin",
)
EXTRACT_COLUMNS = (
    "restaurant",
    *EMPLOYEE_COLUMNS,
    "customer_name",
    "customer_phone",
    "customer_email",
    "loyalty_member",
    "visit_date",
    "visit_time",
    "wait_time",
    "party_size",
    "genders",
    "meal_type",
    "ordered_alcohol",
    "food_bill",
    "alcohol_bill",
    "payment_method",
    "tip_amount",
    "discount_applied",
)

RAW_VISITS = Table(
    "raw_visits",
    (Field("line_no", BIGINT), *(Field(name, TEXT) for name in EXTRACT_COLUMNS)),
    key=("line_no",),
)

RESTAURANT_MASTER = Table(
    "restaurants",
    (
        Field("row_no", BIGINT),
        *(Field(name, TEXT) for name in ("rname", "city", "state", "has_service")),
    ),
    key=("row_no",),
)

# Idempotency key: the sender numbers calls across all deliveries, so resent calls can be detected.
_CALL_NO = Field("call_no", BIGINT, required=True)

VISIT_CALLS = Table(
    "visit_calls", (_CALL_NO, *VISIT_ENTITY_KEYS, *VISIT_DETAILS), key=("call_no",)
)

NEW_VISIT_CALLS = Table(
    "new_visit_calls",
    (
        _CALL_NO,
        *RESTAURANT.attributes,
        Field("server_name", TEXT),
        Field("server_tin", TEXT),
        *SERVER.pick("birth_date", "work_start", "work_end", "hourly_rate"),
        *CUSTOMER.attributes,
        *VISIT_DETAILS,
    ),
    key=("call_no",),
)

INPUTS = (RAW_VISITS, RESTAURANT_MASTER, VISIT_CALLS, NEW_VISIT_CALLS)

_REASONS = Field("reasons", TEXT_LIST)
_REJECTION_FIELDS = (
    Field("first_line_no", BIGINT),
    Field("line_count", BIGINT),
    _REASONS,
)

_SERVER_FOREIGN_KEYS = (ForeignKey("server_id", "server", OnDelete.CASCADE),)


def _set_null_foreign_keys(*parents: Table) -> tuple[ForeignKey, ...]:
    return tuple(
        ForeignKey(table.key_column, table.name, OnDelete.SET_NULL) for table in parents
    )


# The mapping from extract employee ids to servers, and each server's raw source values.
EMPLOYEE_SERVER = Table(
    "employee_server",
    (Field("server_emp_id", TEXT), Field("server_id", BIGINT)),
    foreign_keys=_SERVER_FOREIGN_KEYS,
)
SERVER_RECORD = Table(
    "server_record",
    (*RAW_VISITS.pick(*EMPLOYEE_COLUMNS), Field("server_id", BIGINT)),
    foreign_keys=_SERVER_FOREIGN_KEYS,
)
# Visits added by incremental extracts, with their delivery number. The initial load is delivery 1.
DELIVERED_VISIT = Table(
    "delivered_visit",
    (Field("visit_id", BIGINT), Field("delivery_no", INT)),
    foreign_keys=(ForeignKey("visit_id", "visit", OnDelete.CASCADE),),
)
# Each customer's name, phone and email, normalized for case and accents, for matching calls.
NORMALIZED_CUSTOMER = Table(
    "folded_customer",
    (*CUSTOMER.pick("cust_id", "loyalty_member"), Field("customer_key", TEXT_LIST)),
    key=("cust_id",),
)

# Quarantine tables: the full records rejected by the load, with their rejection reasons.
REJECTED_LINE = Table("rejected_line", (*RAW_VISITS.fields, _REASONS))
REJECTED_RESTAURANT = Table(
    "rejected_restaurant", (*RESTAURANT.pick("rest_name"), *_REJECTION_FIELDS)
)
REJECTED_SERVER = Table(
    "rejected_server", (*RAW_VISITS.pick(*EMPLOYEE_COLUMNS), *_REJECTION_FIELDS)
)
REJECTED_CUSTOMER = Table(
    "rejected_customer",
    (*CUSTOMER.attributes, *_REJECTION_FIELDS, Field("kept_cust_id", BIGINT)),
    foreign_keys=(
        ForeignKey("kept_cust_id", "customer", OnDelete.SET_NULL, named="cust_id"),
    ),
)
REJECTED_ENTITIES = {
    "restaurant": REJECTED_RESTAURANT,
    "server": REJECTED_SERVER,
    "customer": REJECTED_CUSTOMER,
}

# Every processed call and its outcome. A logged call number is never reprocessed.
VISIT_CALL_LOG = Table(
    "visit_call_log",
    (
        *VISIT_CALLS.fields,
        *(Field(name, BIGINT) for name in ("visit_id", "order_id", "pay_id")),
        _REASONS,
    ),
    foreign_keys=_set_null_foreign_keys(*ENTITY_TABLES, VISIT, ORDER, PAYMENT),
)
NEW_VISIT_CALL_LOG = Table(
    "new_visit_call_log",
    (
        *NEW_VISIT_CALLS.fields,
        Field("outcome", TEXT),
        *VISIT_ENTITY_KEYS,
        Field("visit_id", BIGINT),
        _REASONS,
    ),
    foreign_keys=_set_null_foreign_keys(*ENTITY_TABLES, VISIT),
)
CALL_LOGS = (VISIT_CALL_LOG, NEW_VISIT_CALL_LOG)

# These tables reference the core tables, so deletes and key updates propagate to them.
AUXILIARY_TABLES = (
    EMPLOYEE_SERVER,
    SERVER_RECORD,
    DELIVERED_VISIT,
    REJECTED_CUSTOMER,
    *CALL_LOGS,
)
