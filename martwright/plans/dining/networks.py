"""Find connected components of customers by shared contacts and of restaurants by shared staff."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.text import digits_only
from martwright.operators.graph import (
    build_edges_by_shared_key,
    shortest_distances,
    with_component_ids,
)
from martwright.operators.joins import lookup_join
from martwright.operators.numbering import number_rows
from martwright.sources.scratch import materialize

CONTACT_KEY = ("kind", "contact")


def build_identity_groups(customers: DataFrame) -> DataFrame:
    """Group customer rows that share a phone or email, directly or transitively."""
    contacts = normalize_contacts(
        customers.select("cust_id", "cust_phone", "cust_email")
    )
    edges = build_edges_by_shared_key(contacts, "cust_id", CONTACT_KEY)
    nodes = customers.select("cust_id", "loyalty_member")
    components = materialize(with_component_ids(nodes, "cust_id", edges, "group_id"))
    group_stats = components.groupBy("group_id").agg(
        F.count("*").alias("group_size"),
        F.bool_or("loyalty_member").alias("any_loyalty"),
    )
    enriched = lookup_join(components, group_stats, ["group_id"], spread_by="cust_id")
    return enriched.select("cust_id", "group_id", "group_size", "any_loyalty")


def build_staff_pools(raw_visits: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Group restaurants that share employees into pools, with `hops` from each pool's root."""
    lines = raw_visits.filter("server_emp_id != ''")
    pairs = materialize(
        lines.selectExpr("restaurant AS rest_name", "server_emp_id").distinct()
    )
    id_lookup = restaurants.select("rest_name", "rest_id")
    assignments = materialize(
        lookup_join(pairs, id_lookup, ["rest_name"], "inner").drop("rest_name")
    )

    restaurant_edges = build_edges_by_shared_key(
        assignments, "rest_id", ["server_emp_id"]
    )
    components = materialize(
        with_component_ids(
            id_lookup.select("rest_id"), "rest_id", restaurant_edges, "group_id"
        )
    )

    # Build a bipartite graph with shared employees as negative node ids, so each adds one edge per
    # restaurant rather than one per pair. A hop between restaurants is then two edges.
    shared_employees = (
        assignments.groupBy("server_emp_id").count().filter("count > 1").drop("count")
    )
    employee_nodes = number_rows(
        shared_employees, ["server_emp_id"], "employee_no"
    ).rows
    shared_assignments = lookup_join(
        assignments, employee_nodes, ["server_emp_id"], "inner", spread_by="rest_id"
    )
    bipartite_edges = shared_assignments.selectExpr("rest_id AS a", "-employee_no AS b")
    roots = components.filter("rest_id = group_id").selectExpr("rest_id AS node")
    distances = shortest_distances(bipartite_edges, roots).withColumnRenamed(
        "node", "rest_id"
    )
    with_distances = components.join(distances, "rest_id")
    pool_sizes = components.groupBy("group_id").agg(F.count("*").alias("pool_size"))
    return lookup_join(
        with_distances, pool_sizes, ["group_id"], sample_from=components
    ).selectExpr(
        "rest_id",
        "group_id AS pool_id",
        "pool_size",
        "CAST(distance DIV 2 AS int) AS hops",
    )


def normalize_contacts(customers: DataFrame) -> DataFrame:
    """Unpivot digits-only phones and trimmed, lowercased emails into `kind` and `contact` rows."""
    normalized = {
        "cust_phone": digits_only(F.col("cust_phone")),
        "cust_email": F.lower(F.trim("cust_email")),
    }
    id_columns = [name for name in customers.columns if name not in normalized]
    contacts = customers.withColumns(normalized).unpivot(
        id_columns, list(normalized), *CONTACT_KEY
    )
    return contacts.filter("contact != ''")
