"""Append visits to a loaded warehouse from batches of typed calls.

The result is always equivalent to processing the calls sequentially by `call_no`. Calls are
validated but not cleansed. Each call is logged in the same transaction as its rows, and logged
call numbers are skipped, so retrying an interrupted batch is idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.parsing import null_if_in
from martwright.functions.text import fold
from martwright.operators.constraints import (
    ReadTable,
    violated_rules,
    conform_to_schema,
    is_valid,
    with_missing_parents,
)
from martwright.operators.joins import prefilter_if_broadcastable
from martwright.operators.numbering import NumberingResult, number_rows
from martwright.operators.upsert import EntityMatchRule, get_or_create
from martwright.plans.dining import cleaning, entities, schema
from martwright.plans.dining.sales import net_amount
from martwright.plans.dining.tables import require_finished_load
from martwright.schema import Field, Table
from martwright.sources.scratch import materialize, scratch_scope
from martwright.sources.warehouse import Transaction, Warehouse

_CODE_TABLES = tuple(schema.SEEDS)
_PARENT_TABLES = (*schema.ENTITY_TABLES, *_CODE_TABLES)
_VISIT_TABLES = (schema.VISIT, schema.ORDER, schema.PAYMENT)

_MATCH_RULES = {
    rule.table: rule
    for rule in (
        EntityMatchRule(schema.RESTAURANT, "restaurant_key", reported=("rest_name",)),
        EntityMatchRule(schema.SERVER, "server_key", inherited=("rest_id",)),
        EntityMatchRule(
            schema.CUSTOMER,
            "customer_key",
            "customer_claim",
            reported=("loyalty_member",),
        ),
    )
}
_MATCH_COLUMNS = ("restaurant_key", "server_key", "customer_key", "customer_claim")


def conform_calls(feed: DataFrame) -> DataFrame:
    """Conform a feed to the visit call schema, filling missing columns with declared defaults."""
    return conform_to_schema(feed, schema.VISIT_CALLS.fields)


def with_unknown_ids(
    calls: DataFrame, read_table: ReadTable, parents: Sequence[Table] = _PARENT_TABLES
) -> DataFrame:
    """Add `unknown`, an array of the foreign key columns with no match in their parent table."""
    parent_dfs = {parent.key_column: read_table(parent.name) for parent in parents}
    return with_missing_parents(calls, parent_dfs, "unknown", spread_by="call_no")


def split_by_reference_validity(
    target: Warehouse, calls: DataFrame, read_table: ReadTable
) -> DataFrame:
    """Write calls with and without unknown ids to separate tables, and return each unknown id."""
    checked = with_unknown_ids(calls, read_table)
    valid_df = checked.filter("size(unknown) = 0")
    invalid_df = checked.filter("size(unknown) > 0")
    target.save({"sound_calls": valid_df.drop("unknown"), "broken_calls": invalid_df})
    foreign_keys = [parent.key_column for parent in _PARENT_TABLES]
    ids = target.read("broken_calls").unpivot(
        ["call_no", "unknown"], foreign_keys, "column_name", "missing_id"
    )
    return ids.filter("array_contains(unknown, column_name)").drop("unknown")


def store_visits(warehouse: Warehouse, calls: DataFrame) -> DataFrame:
    """Insert a visit, order and payment for each call that references existing entities by id.

    A call with a constraint violation or unknown id is rejected entirely and consumes no ids.
    Returns each call's status, current ids and net amount; an id is null once its row is deleted.
    """
    require_finished_load(warehouse)
    log = schema.VISIT_CALL_LOG
    with scratch_scope(), warehouse.change() as change:
        pending = with_unknown_ids(
            _get_unlogged_calls(calls, warehouse.read(log)), warehouse.read
        )
        reasons = _rejection_reasons((*schema.VISIT_ENTITY_KEYS, *schema.VISIT_DETAILS))
        change.append(
            log, _append_visits(change, pending.withColumn("reasons", reasons))
        )

    is_accepted = F.size("reasons") == 0
    return _get_logged_calls(calls, warehouse.read(log)).select(
        "call_no",
        is_accepted.alias("accepted"),
        *(table.key_column for table in _VISIT_TABLES),
        F.when(is_accepted, net_amount()).alias("net_amount"),
    )


def store_new_visits(warehouse: Warehouse, calls: DataFrame) -> DataFrame:
    """Run and commit `add_new_visits`, then return each call's outcome and resolved ids."""
    with scratch_scope(), warehouse.change() as change:
        add_new_visits(change, calls)
    return get_call_outcomes(
        _get_logged_calls(calls, warehouse.read(schema.NEW_VISIT_CALL_LOG))
    )


def add_new_visits(change: Transaction, calls: DataFrame) -> None:
    """Insert a visit for each call, creating its restaurant, server and customer if needed.

    A call stops at the first stage that fails. Entities it already created are not rolled back.
    """
    warehouse = change.warehouse
    log = schema.NEW_VISIT_CALL_LOG
    require_finished_load(warehouse)
    resolved = resolve_parties(change, _get_unlogged_calls(calls, warehouse.read(log)))
    reasons = F.when(F.isnull("outcome"), _rejection_reasons(schema.VISIT_DETAILS))
    for table in schema.ENTITY_TABLES:
        reasons = reasons.when(
            F.col("outcome") == table.name, _creation_failure_reasons(table)
        )
    checked = with_unknown_ids(resolved, warehouse.read, _CODE_TABLES).withColumn(
        "reasons", reasons
    )

    visit_outcome = F.when(F.isnull("visit_id"), schema.VISIT.name).otherwise("stored")
    processed = _append_visits(change, checked.drop(*_MATCH_COLUMNS, "entity"))
    change.append(
        log, processed.withColumn("outcome", F.coalesce("outcome", visit_outcome))
    )


def get_call_outcomes(log: DataFrame) -> DataFrame:
    """Return each logged new-visit call's `outcome` ('stored' or the failed stage) and its ids."""
    return log.select(
        "call_no", "outcome", "rest_id", "server_id", "cust_id", "visit_id"
    )


def resolve_parties(
    change: Transaction,
    calls: DataFrame,
    tables: Sequence[Table] = schema.ENTITY_TABLES,
) -> DataFrame:
    """Get or create the entities of each table in turn, ignoring case and accents when matching.

    Adds their ids, plus `action` and `entity` for the last table. A call that fails gets the
    table's name as its `outcome` and skips later stages. Only a newly created server is linked to
    the call's restaurant.
    """
    warehouse = change.warehouse
    keyed = materialize(
        _with_match_keys(calls.withColumn("tin", F.col("server_tin")), tables)
    )
    resolved = keyed.withColumn("outcome", F.lit(None).cast("string"))
    for table in tables:
        rule = _MATCH_RULES[table]
        prefiltered = prefilter_if_broadcastable(
            _known(change, table), keyed, [rule.claim or rule.match]
        )
        existing = NumberingResult(prefiltered, warehouse.highest_key(table))

        # A visit's server and customer are optional, but its restaurant is required.
        needs_entity = F.isnull("outcome") & (
            F.isnotnull(rule.match) | (table is schema.RESTAURANT)
        )
        requests, created = get_or_create(
            resolved.drop("action", "entity"), "call_no", needs_entity, existing, rule
        )
        if created.highest > existing.highest:
            change.append(table, created.rows, created.highest)
            if table is schema.SERVER:
                change.append(schema.RESTAURANT_SERVER, created.rows)

        outcome = F.expr(f"if(action = 'failed', '{table.name}', outcome)")
        resolved = requests.withColumns(
            {table.key_column: F.col(f"entity.{table.key_column}"), "outcome": outcome}
        )
        resolved = materialize(resolved)
    return resolved


def _known(change: Transaction, table: Table) -> DataFrame:
    """Return the existing entities with their match keys.

    The customer table is large, so each customer's key is normalized once and persisted.
    """
    warehouse = change.warehouse
    normalized_table = schema.NORMALIZED_CUSTOMER
    if table is not schema.CUSTOMER:
        return _with_match_keys(warehouse.read(table), [table])
    change.create(normalized_table)
    high_watermark = warehouse.highest_key(normalized_table)
    max_key = warehouse.highest_key(table)
    if max_key > high_watermark:
        new_customers = warehouse.read(table).filter(F.col("cust_id") > high_watermark)
        change.append(
            normalized_table, _with_match_keys(new_customers, [table]), max_key
        )
    return _with_unique_contact_key(change.read(normalized_table))


def _with_unique_contact_key(df: DataFrame) -> DataFrame:
    """Add the unique key `customer_claim`: phone and email if both are set, else `customer_key`."""
    has_pair = F.expr("customer_key[1] IS NOT NULL AND customer_key[2] IS NOT NULL")
    unique_key = F.when(has_pair, F.slice("customer_key", 2, 2)).otherwise(
        F.col("customer_key")
    )
    return df.withColumn("customer_claim", unique_key)


def _with_match_keys(df: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Add the match keys of the given entity tables. A key is null if the entity is unspecified."""
    if schema.RESTAURANT in tables:
        df = df.withColumn("restaurant_key", fold(F.col("rest_name")))
    if schema.SERVER in tables:
        df = df.withColumn("server_key", fold(F.col("server_name")))
        sentinel = cleaning.NOT_AVAILABLE.lower()
        df = df.withColumn("server_key", null_if_in(F.col("server_key"), sentinel))
    if schema.CUSTOMER in tables:
        key_parts = F.transform(F.array(*entities.CUSTOMER_IDENTITY), fold)
        has_identity = F.coalesce(*entities.CUSTOMER_IDENTITY).isNotNull()
        df = _with_unique_contact_key(
            df.withColumn("customer_key", F.when(has_identity, key_parts))
        )
    return df


def _rejection_reasons(fields: Sequence[Field]) -> Column:
    """Return a call's violations of the fields' rules, plus those found by `with_unknown_ids`."""
    unknown_id_reasons = F.expr("transform(unknown, name -> name || ' is unknown')")
    return F.concat(violated_rules(fields), unknown_id_reasons)


def _creation_failure_reasons(table: Table) -> Column:
    duplicate = F.lit([entities.DUPLICATE_CONTACT])
    return F.when(is_valid(table.attributes), duplicate).otherwise(
        violated_rules(table.attributes)
    )


def _append_visits(change: Transaction, calls: DataFrame) -> DataFrame:
    """Append a visit, order and payment for each call with no rejection `reasons`.

    Each row gets its own table's next id. Returns all calls, with those ids or nulls if rejected.
    """
    numbered, count = number_rows(
        calls, ["call_no"], "place", only=F.size("reasons") == 0
    )
    max_keys = {table: change.warehouse.highest_key(table) for table in _VISIT_TABLES}
    ids = {
        table.key_column: F.col("place") + max_key
        for table, max_key in max_keys.items()
    }
    processed = numbered.withColumns({**ids, "line_no": F.lit(None).cast("bigint")})
    if count:
        for table, max_key in max_keys.items():
            change.append(table, processed.filter("place IS NOT NULL"), max_key + count)
    return processed


def _get_unlogged_calls(calls: DataFrame, log: DataFrame) -> DataFrame:
    return calls.join(
        prefilter_if_broadcastable(log, calls, ["call_no"]), "call_no", "left_anti"
    )


def _get_logged_calls(calls: DataFrame, log: DataFrame) -> DataFrame:
    return log.join(calls.select("call_no"), "call_no", "left_semi")
