"""Batch insert, upsert and get-or-create, with the same results as row-by-row processing."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.constraints import is_valid
from martwright.operators.joins import lookup_join, union_all
from martwright.operators.numbering import NumberingResult, number_rows
from martwright.operators.ranking import first_per_group
from martwright.operators.screens import KeyScreen
from martwright.schema import Table
from martwright.sources.scratch import materialize


def classify_incoming_rows(
    incoming: DataFrame, existing: DataFrame, key_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Classify incoming rows for an append that skips duplicate keys. Key matching is null-safe.

    Adds `outcome` ('in_target' if the key exists, 'repeated' if an earlier incoming row has it,
    otherwise 'inserted') and `kept_position`, the `order_col` of the row retained for that key.
    """
    existing_keys = existing.select(*key_cols, F.col(order_col).alias("_stored"))
    incoming_keys = incoming.select(*key_cols, F.col(order_col).alias("_first"))
    min_positions = (
        union_all([existing_keys, incoming_keys])
        .groupBy(*key_cols)
        .agg(F.min("_stored").alias("_stored"), F.min("_first").alias("_first"))
        .dropna(subset=["_first"])
    )
    outcome = (
        F.when(F.col("_stored").isNotNull(), "in_target")
        .when(F.col("_first") < F.col(order_col), "repeated")
        .otherwise("inserted")
    )
    return lookup_join(
        incoming, min_positions, key_cols, null_safe=True, spread_by=order_col
    ).select(
        *incoming.columns,
        outcome.alias("outcome"),
        F.coalesce("_stored", "_first").alias("kept_position"),
    )


def resolve_upsert(
    incoming: DataFrame,
    existing: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Resolve an upsert that keeps the first row per key according to `order_by`.

    Returns one row per inserted or updated key, with two full-row structs: the incoming `winner`
    and `beaten`, the existing row it replaces (null for an insert). Ties keep the existing row.

    Only rows with a potentially duplicate key are shuffled, and their result is materialized. The
    other incoming rows bypass the shuffle, so every use of the result rescans `incoming`.
    """
    existing_flagged = existing.withColumn("_is_new", F.lit(False))
    combined = existing_flagged.unionByName(incoming.withColumn("_is_new", F.lit(True)))
    payload = F.struct(*(name for name in existing.columns if name not in key_cols))
    duplicate_filter = KeyScreen.of_repeats(combined, key_cols)
    possible_duplicates = duplicate_filter.passing(combined, key_cols)
    resolved = possible_duplicates.groupBy(*key_cols).agg(
        F.min(F.struct(*order_by, "_is_new", payload.alias("row"))).alias("_best"),
        F.min(F.when(~F.col("_is_new"), payload)).alias("_held"),
    )
    upserts = resolved.filter("_best._is_new").select(
        F.struct(*key_cols, "_best.row.*").alias("winner"),
        F.when(F.col("_held").isNotNull(), F.struct(*key_cols, "_held.*")).alias(
            "beaten"
        ),
    )
    row_struct = F.struct(*upserts.schema["winner"].dataType.names)
    unique_inserts = duplicate_filter.failing(incoming, key_cols).select(
        row_struct.alias("winner")
    )
    return union_all([materialize(upserts), unique_inserts])


@dataclass(frozen=True)
class EntityMatchRule:
    """Rule for matching requests to the rows of an entity table on shared columns."""

    table: Table
    # Match key: rows with the same value in this column are the same entity.
    match: str
    # Unique key enforced on insert. Rows with equal `match` values must have equal `claim` values.
    claim: str | None = None
    # Entity columns returned with each request, in addition to the key.
    reported: tuple[str, ...] = ()
    # Request columns carried over to a created row, in addition to the table's columns.
    inherited: tuple[str, ...] = ()


class Resolution(NamedTuple):
    """The requests with their `action` and `entity`, and the rows to insert into the table."""

    requests: DataFrame
    created: NumberingResult


def get_or_create(
    requests: DataFrame,
    order_col: str,
    condition: Column,
    existing: NumberingResult,
    rule: EntityMatchRule,
) -> Resolution:
    """Look up each request's entity, or create it from the first eligible request. Never updates.

    Equivalent to processing the requests sequentially by `order_col`. `action` is 'none' where
    `condition` is false, otherwise 'found', 'created' or 'failed'. The `entity` struct holds the
    lowest matching key and that row's `reported` columns; it is null for 'none' and 'failed'.

    Order only determines which row owns a unique key (`claim`): an existing row if there is one,
    otherwise the first valid request. One pass over the unique keys therefore finds all requests
    that create an entity, and a single join resolves the later requests.
    """
    key_col = rule.table.key_column
    entity = F.struct(key_col, *rule.reported)
    is_request = F.col(order_col).isNotNull()
    candidates = requests.filter(condition & is_valid(rule.table.attributes))
    entries = _entries(
        existing.rows.withColumn("_stored", entity), candidates, order_col, rule
    )
    entries, max_key = number_rows(
        entries,
        [order_col, "_stored"],
        key_col,
        after=existing.highest,
        only=is_request,
    )

    lookup_df = entries.select(
        rule.match,
        F.coalesce("_stored", entity).alias("entity"),
        F.col(order_col).alias("_since"),
    )
    exists = F.expr(f"entity IS NOT NULL AND (`{order_col}` < _since) IS NOT TRUE")
    action = (
        F.when(~condition, "none")
        .when(~exists, "failed")
        .when(F.col(order_col) == F.col("_since"), "created")
        .otherwise("found")
    )
    resolved = lookup_join(
        requests, lookup_df, [rule.match], spread_by=order_col
    ).withColumns(
        {"action": action, "entity": F.when(condition & exists, F.col("entity"))}
    )
    return Resolution(
        resolved.drop("_since"), NumberingResult(entries.filter(is_request), max_key)
    )


def _entries(
    existing: DataFrame, candidates: DataFrame, order_col: str, rule: EntityMatchRule
) -> DataFrame:
    """Keep the lowest-id existing row per match key and first candidate per unused unique key."""
    keys = [rule.match] if rule.claim is None else [rule.match, rule.claim]
    attribute_cols = (field.name for field in rule.table.attributes)
    source = candidates.select(*keys, order_col, *attribute_cols, *rule.inherited)
    target = existing.select(*keys, "_stored")
    existing_first = [F.asc_nulls_first(order_col), "_stored"]
    if rule.claim is None:
        return first_per_group(union_all([target, source]), keys, existing_first)

    # Emit existing rows twice: with the match key for lookups, and without it to enforce uniqueness.
    target = target.withColumn("_listed", F.explode(F.array(rule.match, F.lit(None))))
    deduped = first_per_group(
        union_all([target, source]), [rule.claim, "_listed"], existing_first
    )
    return deduped.dropna(how="all", subset=["_listed", order_col]).drop(
        "_listed", rule.claim
    )
