"""Parse and validate the lines of the visits extract.

All transformations are row-level, need no shuffle, and work on batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.parsing import (
    null_if_in,
    parse_decimal,
    parse_flag,
    parse_mixed_date,
    parse_time_of_day,
    parse_whole_number,
)
from martwright.operators.constraints import violated_rules, is_valid
from martwright.plans.dining import schema
from martwright.schema import MONEY

# Sentinel values the extract uses for a missing string, date and party size.
NOT_AVAILABLE = "N/A"
ZERO_DATE = "0000-00-00"
UNKNOWN_PARTY_SIZE = 99

# Raw source column for each amount, and for each other value that can fail validation.
AMOUNT_SOURCE_COLUMNS = {
    "food_bill": "food_bill",
    "alcohol_bill": "alcohol_bill",
    "tip": "tip_amount",
    "discount": "discount_applied",
}
VALIDATED_SOURCE_COLUMNS = {
    "rest_name": "restaurant",
    "visit_date": "visit_date",
    "party_size": "party_size",
    **AMOUNT_SOURCE_COLUMNS,
}
VALIDATED_FIELDS = tuple(
    field
    for field in (*schema.RESTAURANT.fields, *schema.VISIT_DETAILS)
    if field.name in VALIDATED_SOURCE_COLUMNS
)


def clean_optional_text(column: str) -> Column:
    """Replace empty strings and 'N/A' with null."""
    return null_if_in(F.col(column), "", NOT_AVAILABLE)


def is_loyalty_member() -> Column:
    """Parse the loyalty flag, which the extract encodes as a word or a digit."""
    return parse_flag(F.col("loyalty_member"), "true", "1")


def parse_party_size() -> Column:
    """Parse the recorded party size, returning null if it is missing or unknown."""
    return F.nullif(parse_whole_number(F.col("party_size")), F.lit(UNKNOWN_PARTY_SIZE))


def customer_identity_columns() -> dict[str, Column]:
    """Return expressions for customer name, phone and email, all null for an anonymous visit."""
    return {
        "cust_name": clean_optional_text("customer_name"),
        "cust_phone": clean_optional_text("customer_phone"),
        "cust_email": clean_optional_text("customer_email"),
    }


def natural_key_columns() -> dict[str, Column]:
    """Return expressions for the natural keys of the restaurant, employee and customer."""
    return {
        "rest_name": null_if_in(F.col("restaurant"), ""),
        "server_emp_id": F.col("server_emp_id"),
        **customer_identity_columns(),
    }


def employment_date_columns() -> dict[str, Column]:
    """Return expressions for the employee's birth, start and end dates."""
    return {
        "birth_date": parse_mixed_date(F.col("server_birth_date")),
        "work_start": parse_mixed_date(F.col("start_date_hired")),
        "work_end": parse_mixed_date(F.col("end_date_hired")),
    }


def visit_datetime_columns() -> dict[str, Column]:
    """Return expressions for the visit date and time."""
    return {
        "visit_date": parse_mixed_date(F.col("visit_date")),
        "visit_time": parse_time_of_day(F.col("visit_time")),
    }


def amount_columns() -> dict[str, Column]:
    """Return expressions for the bills, tip and discount, to two decimal places."""
    return {
        name: parse_decimal(F.col(source), MONEY)
        for name, source in AMOUNT_SOURCE_COLUMNS.items()
    }


def visit_value_columns() -> dict[str, Column]:
    """Return expressions for the visit's counts, codes, flags and amounts."""
    return {
        "wait_time": F.greatest(parse_whole_number(F.col("wait_time")), F.lit(0)),
        "party_size": F.coalesce(parse_party_size(), F.lit(1)),
        "gender": _classify_party_gender(F.col("genders")),
        "meal_type": _map_label_to_code("meal_type", schema.MEALS, schema.DEFAULT_MEAL),
        "method_id": _map_label_to_code(
            "payment_method", schema.PAYMENT_METHODS, schema.DEFAULT_PAYMENT_METHOD
        ),
        "ordered_alcohol": parse_flag(F.col("ordered_alcohol"), "yes"),
        **amount_columns(),
    }


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its name, for use in `select` or `groupBy`."""
    return [column.alias(name) for name, column in columns.items()]


def clean_dates(raw_visits: DataFrame) -> DataFrame:
    """Parse the visit date, visit time and three employee dates of each line."""
    return raw_visits.select(
        "line_no", *named(visit_datetime_columns() | employment_date_columns())
    )


def clean_values(raw_visits: DataFrame) -> DataFrame:
    """Parse the counts, codes, flags and amounts of each line."""
    return raw_visits.select("line_no", *named(visit_value_columns()))


def clean_lines(raw_visits: DataFrame) -> DataFrame:
    """Parse each line into typed visit columns and the natural keys of its entities.

    For a rejected line, the `refusal` struct holds its raw columns and rejection `reasons`.
    """
    columns = {
        **natural_key_columns(),
        **visit_datetime_columns(),
        **visit_value_columns(),
        "recorded_size": parse_party_size(),
        "refusal": F.expr(f"struct({', '.join(schema.EXTRACT_COLUMNS)})"),
    }
    validated_columns = {name: columns.pop(name) for name in VALIDATED_SOURCE_COLUMNS}
    # Spark would inline each parser into every rule that references it. Filters cannot be pushed
    # past a generator, so emitting the validated columns from one parses them only once per line.
    parsed_once = F.inline(F.array(F.struct(*named(validated_columns))))
    lines = raw_visits.select("line_no", parsed_once, *named(columns))
    rejection = F.col("refusal").withField("reasons", violated_rules(VALIDATED_FIELDS))
    return lines.withColumn("refusal", F.when(~is_valid_line(), rejection))


def is_valid_line() -> Column:
    """Check that a cleaned line meets all constraints of the visit, order and payment tables."""
    return is_valid(VALIDATED_FIELDS)


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the cleaned lines that pass validation and are loaded as visits."""
    return lines.filter(is_valid_line()).drop("refusal")


def filter_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw columns and rejection `reasons`."""
    return lines.filter("refusal IS NOT NULL").select("line_no", "refusal.*")


def _classify_party_gender(gender_codes: Column) -> Column:
    """Classify a party's gender mix. Codes other than lowercase 'f' and 'm' count as unknown."""
    has_f = gender_codes.contains("f")
    has_m = gender_codes.contains("m")
    category = (
        F.when(has_f & has_m, "mixed").when(has_f, "all_female").when(has_m, "all_male")
    )
    return category.otherwise("unknown")


def _map_label_to_code(column: str, labels: Mapping[int, str], default: int) -> Column:
    cases = " ".join(f"WHEN '{label}' THEN {code}" for code, label in labels.items())
    return F.expr(f"CASE {column} {cases} ELSE {default} END")
