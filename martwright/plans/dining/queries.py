"""Query entry points that run the dining jobs on a folder of raw inputs.

Queries that write tables use a temporary warehouse in shared scratch space. The others read the
extract directly and return the same rows as they would from a loaded warehouse.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.plans.dining import (
    calls,
    cleaning,
    duplicates,
    entities,
    insights,
    load,
    maintenance,
    models,
    networks,
    people,
    quarantine,
    schema,
)
from martwright.plans.dining.extract import Extract
from martwright.plans.dining.rebuild import rebuild
from martwright.plans.dining.sales import extract_sales, read_bills, visit_year
from martwright.schema import Table
from martwright.sources.inputs import InputFolder
from martwright.sources.jdbc import Database
from martwright.sources.scratch import materialize
from martwright.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def clean_visit_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line's four dates and time of day from their mixed formats."""
    return cleaning.clean_dates(_inputs(spark, data_dir)["raw_visits"])


def clean_visit_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each line's counts, codes, flags and amounts, and replace sentinel values."""
    return cleaning.clean_values(_inputs(spark, data_dir)["raw_visits"])


def quarantine_visits(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Quarantine invalid lines and return each failing column with its raw value."""
    return quarantine.quarantine_lines(
        Warehouse.temporary(spark), _inputs(spark, data_dir), strict
    )


def quarantine_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected restaurant, server and customer records with their reasons."""
    return quarantine.quarantine_entities(
        Warehouse.temporary(spark), _inputs(spark, data_dir)
    )


def build_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build restaurants, looking up locations in the master data by exact, then partial, match."""
    return _build_extract(spark, data_dir).restaurants


def build_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the extract's employee details and return the valid server records."""
    attribute_cols = (field.name for field in schema.SERVER.attributes)
    return _build_extract(spark, data_dir).servers.select(
        "server_id", "first_line_no", *attribute_cols
    )


def map_employees_to_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each employee id to a server by matching on server name."""
    return entities.build_employee_server_map(_build_extract(spark, data_dir).servers)


def build_restaurant_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table between restaurants and their servers."""
    return _build_extract(spark, data_dir).restaurant_servers


def build_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the identified customers, deduplicated by (phone, email)."""
    return _build_extract(spark, data_dir).customers


def dining_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the nine tables, and return each stored visit with its order and payment."""
    warehouse = _load_warehouse(spark, _inputs(spark, data_dir))
    detail_cols = (
        field.name for field in (*schema.VISIT_ENTITY_KEYS, *schema.VISIT_DETAILS)
    )
    visits = warehouse.read(schema.VISIT).join(read_bills(warehouse.read), "visit_id")
    return visits.select("visit_id", "line_no", "order_id", "pay_id", *detail_cols)


def dining_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline (reset, load, reconcile, apply calls, report) and return table row counts."""
    warehouse = Warehouse.temporary(spark)
    report_warehouse = Warehouse.temporary(spark)
    return rebuild(warehouse, report_warehouse, _inputs(spark, data_dir))


def store_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tables, then append visits from calls that reference entities by id."""
    inputs = _inputs(spark, data_dir)
    return calls.store_visits(_load_warehouse(spark, inputs), inputs["visit_calls"])


def store_new_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tables, then append visits from calls whose entities may not exist yet."""
    inputs = _inputs(spark, data_dir)
    return calls.store_new_visits(
        _load_warehouse(spark, inputs), inputs["new_visit_calls"]
    )


def get_or_create_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find or create each new-visit call's restaurant."""
    resolved = _resolve_entities_through(schema.RESTAURANT, _inputs(spark, data_dir))
    return resolved.selectExpr(
        "call_no", "action", "rest_id", "entity.rest_name AS stored_name"
    )


def get_or_create_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find or create the server of each call with a resolved restaurant, linking new ones to it."""
    resolved = _resolve_entities_through(schema.SERVER, _inputs(spark, data_dir))
    linked_rest_id = F.when(F.col("action") == "created", F.col("rest_id"))
    return resolved.select(
        "call_no", "action", "server_id", linked_rest_id.alias("linked_rest_id")
    )


def get_or_create_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find or create the customer of each call that passed restaurant and server resolution."""
    resolved = _resolve_entities_through(schema.CUSTOMER, _inputs(spark, data_dir))
    loyalty = F.col("entity.loyalty_member").alias("stored_loyalty")
    return resolved.select("call_no", "action", "cust_id", loyalty)


def check_call_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foreign keys in visit calls that have no parent row."""
    inputs = _inputs(spark, data_dir)
    parent_keys = Extract(inputs).parent_keys()
    return calls.split_by_reference_validity(
        Warehouse.temporary(spark), inputs["visit_calls"], parent_keys.get
    )


def delete_restaurants_cascade(
    spark: SparkSession,
    data_dir: str,
    condition: str = f"state = '{entities.UNKNOWN_STATE}'",
) -> DataFrame:
    """Load the tables, cascade-delete restaurants matching `condition`, and list the deletions."""
    return maintenance.delete_restaurants(
        _load_warehouse(spark, _inputs(spark, data_dir)), condition
    )


def delete_people_keep_visits(
    spark: SparkSession, data_dir: str, cutoff: date = date(2022, 1, 1)
) -> DataFrame:
    """Load the tables, delete inactive servers and customers, and return each visit's ids."""
    return maintenance.delete_inactive_people(
        _load_warehouse(spark, _inputs(spark, data_dir)), cutoff
    )


def rekey_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tables, rekey restaurants and visits, and return each order's old and new ids."""
    warehouse = _load_warehouse(spark, _inputs(spark, data_dir))
    old_keys = warehouse.read(schema.VISIT).selectExpr(
        "visit_id AS old_key", "rest_id AS old_rest_id"
    )
    maintenance.renumber(warehouse)
    key_map = warehouse.read(maintenance.key_map_name(schema.VISIT)).join(
        old_keys, "old_key"
    )
    rekeyed_orders = warehouse.read(schema.ORDER).join(
        warehouse.read(schema.VISIT), "visit_id"
    )
    return rekeyed_orders.join(
        key_map, F.col("visit_id") == F.col("new_key")
    ).selectExpr(
        "order_id", "old_key AS old_visit_id", "visit_id", "old_rest_id", "rest_id"
    )


def merge_duplicate_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tables, merge similarly spelt restaurants and customers, and return the id map."""
    return duplicates.merge_duplicates(_load_warehouse(spark, _inputs(spark, data_dir)))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly gross, net and paid amounts by restaurant, city, state and overall."""
    extract = _build_extract(spark, data_dir)
    return insights.revenue_rollup(
        extract_sales(extract, "rest_id"), extract.restaurants
    )


def meal_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate alcohol orders and revenue by payment method, per restaurant, year and meal."""
    return insights.meal_payment_mix(
        extract_sales(_build_extract(spark, data_dir), "rest_id")
    )


def server_tip_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each restaurant's servers by tip rate and include their guests' median wait time."""
    sales = extract_sales(_build_extract(spark, data_dir), "rest_id", "server_id")
    return insights.server_tip_ranking(sales)


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    extract = _build_extract(spark, data_dir)
    return insights.customer_value_scores(
        extract_sales(extract, "cust_id"), extract.customers
    )


def approx_visit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the median and tail quantiles of wait times and bills per restaurant and meal."""
    return insights.visit_quantiles(
        extract_sales(_build_extract(spark, data_dir), "rest_id")
    )


def server_pay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective-dated history of each employee's hourly rate."""
    return insights.pay_history(_inputs(spark, data_dir)["raw_visits"])


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer rows that are connected by shared phones or emails."""
    return networks.build_identity_groups(_build_extract(spark, data_dir).customers)


def restaurant_staff_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pools of restaurants connected by shared employees, with distances within each pool."""
    extract = _build_extract(spark, data_dir)
    return networks.build_staff_pools(extract.raw, extract.restaurant_names)


def link_similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link customer records in the extract and the calls that refer to the same person."""
    inputs = _inputs(spark, data_dir)
    return people.link_people(inputs["raw_visits"], inputs["new_visit_calls"])


def impute_party_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate party size from the bill, for unknown sizes and for the held-out final year."""
    return models.estimate_party_sizes(
        _build_extract(spark, data_dir).visits(*models.SIZE_COLUMNS)
    )


def predict_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the tip for each visit in the held-out final year."""
    return models.predict_tips(
        _build_extract(spark, data_dir).visits(*models.TIP_COLUMNS)
    )


def _inputs(spark: SparkSession, data_dir: str) -> InputFolder:
    return InputFolder(spark, data_dir, schema.INPUTS)


def _build_extract(spark: SparkSession, data_dir: str) -> Extract:
    return Extract(_inputs(spark, data_dir))


def _load_warehouse(spark: SparkSession, inputs: InputFolder) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    load.load(warehouse, inputs)
    return warehouse


def _resolve_entities_through(last_table: Table, inputs: InputFolder) -> DataFrame:
    """Load and resolve entities through `last_table`, and return the calls that reach that step."""
    extract = Extract(inputs)
    entity_tables = schema.ENTITY_TABLES[: schema.ENTITY_TABLES.index(last_table) + 1]
    warehouse = Warehouse.temporary(extract.spark)
    with warehouse.change() as txn:
        load.replace_entities(txn, extract, entity_tables)
    with warehouse.change() as txn:
        resolved = calls.resolve_parties(txn, inputs["new_visit_calls"], entity_tables)
    return resolved.filter(
        F.col("outcome").isNull() | (F.col("outcome") == last_table.name)
    )
