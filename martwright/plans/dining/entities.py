"""Derive restaurants, servers and customers from the denormalized attributes of extract lines.

A record is a distinct combination of those attributes, with its `first_line_no` and `line_count`.
Records that satisfy their table's constraints get ids in order of first appearance. All lines are
used, including those whose visit is rejected. Records in `existing`, from an earlier extract, are
excluded, and new ids continue from the highest existing id.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.parsing import parse_decimal, parse_flag
from martwright.operators.constraints import (
    violated_rules,
    is_valid,
    deduplicate_by_key,
)
from martwright.operators.joins import join_on, lookup_join
from martwright.operators.matching import NO_MATCH, match_names
from martwright.operators.numbering import NumberingResult, number_rows
from martwright.plans.dining import cleaning
from martwright.plans.dining.schema import (
    CUSTOMER,
    EMPLOYEE_COLUMNS,
    RESTAURANT,
    SERVER,
)
from martwright.schema import RATE

# Defaults for restaurants that have no location in the master data.
UNKNOWN_CITY = "Unknown"
UNKNOWN_STATE = "XX"

(REST_NAME,) = RESTAURANT.pick("rest_name")
(CUSTOMER_CONTACT,) = CUSTOMER.unique
CUSTOMER_IDENTITY = ("cust_name", *CUSTOMER_CONTACT)
DUPLICATE_CONTACT = "phone and email belong to an earlier customer"


def restaurant_records(
    raw_visits: DataFrame, existing: NumberingResult | None = None
) -> NumberingResult:
    """Return one record per exact spelling of a restaurant name, with a `rest_id` if valid."""
    names = _aggregate_entity_records(
        raw_visits.filter("restaurant != ''"), {"rest_name": F.col("restaurant")}
    )
    names, id_offset = _filter_new_records(names, existing)
    return number_rows(
        names, ["first_line_no"], "rest_id", id_offset, only=is_valid([REST_NAME])
    )


def get_rejected_restaurants(records: DataFrame) -> DataFrame:
    """Return the restaurant records that were not assigned an id, with their `reasons`."""
    return records.filter("rest_id IS NULL").withColumn(
        "reasons", violated_rules([REST_NAME])
    )


def enrich_restaurants(names: DataFrame, master: DataFrame) -> DataFrame:
    """Add `city`, `state`, `has_service` and `match_tier` from the best match in `master`."""
    matched = match_names(
        names, "rest_name", master, "rname", "row_no", REST_NAME.max_length
    )
    is_unmatched = F.col("match_tier") == NO_MATCH
    return matched.select(
        *names.columns,
        F.coalesce("master.city", F.lit(UNKNOWN_CITY)).alias("city"),
        F.coalesce("master.state", F.lit(UNKNOWN_STATE)).alias("state"),
        (is_unmatched | parse_flag(F.col("master.has_service"), "yes")).alias(
            "has_service"
        ),
        "match_tier",
    )


def server_records(
    raw_visits: DataFrame, existing: NumberingResult | None = None
) -> NumberingResult:
    """Return one typed record per distinct set of raw employee values, with a `server_id` if valid.

    Any changed value therefore creates a new server. Grouping runs first, so parsing happens once
    per record rather than once per line. The `raw` struct preserves the unparsed values.
    """

    def parse_records(records: DataFrame) -> DataFrame:
        typed_columns = {
            "tin": cleaning.clean_optional_text("server_tin"),
            **cleaning.employment_date_columns(),
            "hourly_rate": parse_decimal(F.col("hourly_rate"), RATE),
            "raw": F.struct(*EMPLOYEE_COLUMNS),
        }
        passthrough_columns = (
            "first_line_no",
            "line_count",
            "server_emp_id",
            "server_name",
        )
        return records.select(*passthrough_columns, *cleaning.named(typed_columns))

    attributes = {name: F.expr(f"coalesce({name}, '')") for name in EMPLOYEE_COLUMNS}
    records, id_offset = _filter_new_records(
        _aggregate_entity_records(filter_lines_with_server(raw_visits), attributes),
        existing,
    )
    is_valid_server = is_valid(SERVER.attributes)
    return number_rows(
        records,
        ["first_line_no"],
        "server_id",
        id_offset,
        only=is_valid_server,
        prepare=parse_records,
    )


def get_rejected_servers(records: DataFrame) -> DataFrame:
    """Return the raw values and `reasons` of the server records that were not assigned an id."""
    reasons = violated_rules(SERVER.attributes).alias("reasons")
    return records.filter("server_id IS NULL").select(
        "raw.*", "first_line_no", "line_count", reasons
    )


def build_employee_server_map(servers: DataFrame) -> DataFrame:
    """Map each employee id to the lowest `server_id` with that employee's latest name."""
    employees = (
        servers.filter("server_emp_id != ''")
        .groupBy("server_emp_id")
        .agg(
            F.max_by("server_name", "server_id").alias("server_name"),
            F.count("*").alias("record_count"),
        )
    )
    first_id_by_name = servers.groupBy("server_name").agg(
        F.min("server_id").alias("server_id")
    )
    mapped = lookup_join(
        employees, first_id_by_name, ["server_name"], sample_from=servers
    )
    return mapped.select("server_emp_id", "server_name", "server_id", "record_count")


def get_restaurant_employee_pairs(raw_visits: DataFrame) -> DataFrame:
    """Return one record per restaurant name and employee id, from lines with a server name."""
    attributes = {
        "rest_name": F.col("restaurant"),
        "server_emp_id": F.col("server_emp_id"),
    }
    return _aggregate_entity_records(filter_lines_with_server(raw_visits), attributes)


def customer_records(raw_visits: DataFrame) -> DataFrame:
    """Return one record per name, phone, email and loyalty flag, excluding anonymous lines."""
    attributes = {
        **cleaning.customer_identity_columns(),
        "loyalty_member": cleaning.is_loyalty_member(),
    }
    return _aggregate_entity_records(raw_visits, attributes).dropna(
        how="all", subset=CUSTOMER_IDENTITY
    )


def assign_customer_ids(records: DataFrame, id_offset: int = 0) -> NumberingResult:
    """Deduplicate valid records by phone and email, keeping the earliest, and assign `cust_id`."""
    valid_records = records.filter(is_valid(CUSTOMER.attributes))
    deduplicated = deduplicate_by_key(valid_records, CUSTOMER_CONTACT, "first_line_no")
    deduplicated = deduplicated.select(
        "first_line_no", *CUSTOMER_IDENTITY, "loyalty_member"
    )
    return number_rows(deduplicated, ["first_line_no"], "cust_id", id_offset)


def get_rejected_customers(records: DataFrame, customers: DataFrame) -> DataFrame:
    """Return records that are invalid or duplicate the phone and email of `kept_cust_id`."""
    contact_owners = customers.dropna(subset=CUSTOMER_CONTACT).selectExpr(
        *CUSTOMER_CONTACT, "cust_id", "first_line_no AS holder_line_no"
    )
    is_valid_customer = is_valid(CUSTOMER.attributes)
    joined = lookup_join(
        records, contact_owners, CUSTOMER_CONTACT, spread_by="first_line_no"
    )
    is_duplicate = F.expr(
        "cust_id IS NOT NULL AND NOT first_line_no <=> holder_line_no"
    )
    rejected = joined.filter(~is_valid_customer | is_duplicate)
    reasons = F.when(is_valid_customer, F.lit([DUPLICATE_CONTACT])).otherwise(
        violated_rules(CUSTOMER.attributes)
    )
    return rejected.withColumns(
        {
            "reasons": reasons,
            "kept_cust_id": F.when(is_valid_customer, F.col("cust_id")),
        }
    )


def build_customer_lookup(customers: DataFrame) -> DataFrame:
    """Map each name, phone and email to its `cust_id`, using the highest if several match."""
    return customers.groupBy(*CUSTOMER_IDENTITY).agg(F.max("cust_id").alias("cust_id"))


def filter_lines_with_server(raw_visits: DataFrame) -> DataFrame:
    """Return the lines that have a server name."""
    return raw_visits.filter(~F.col("server_name").isin("", cleaning.NOT_AVAILABLE))


def _filter_new_records(
    records: DataFrame, existing: NumberingResult | None
) -> NumberingResult:
    if existing is None:
        return NumberingResult(records, 0)
    return NumberingResult(
        join_on(records, existing.rows, existing.rows.columns, "left_anti"),
        existing.highest,
    )


def _aggregate_entity_records(
    lines: DataFrame, attributes: Mapping[str, Column]
) -> DataFrame:
    return lines.groupBy(*cleaning.named(attributes)).agg(
        F.min("line_no").alias("first_line_no"), F.count("*").alias("line_count")
    )
