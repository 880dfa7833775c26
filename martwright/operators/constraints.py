"""Enforce a table's declared defaults, row-level constraints and keys on DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Container, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.measures import sum_or_zero
from martwright.operators.joins import (
    lookup_join,
    prune_lookup_table,
    find_orphan_keys,
    materialise_for_lookups,
    union_all,
)
from martwright.operators.ranking import first_per_group
from martwright.schema import Field, ForeignKey, Table

ReadTable = Callable[[str], DataFrame]


class ConstraintViolation(ValueError):
    """Raised when a job rejects rows that violate a declared constraint."""


def conform_to_schema(df: DataFrame, fields: Iterable[Field]) -> DataFrame:
    """Select and cast the given fields. Missing columns get defaults; explicit nulls are kept."""
    input_columns = set(df.columns)

    def column_or_default(field: Field) -> Column:
        return (
            F.col(field.name) if field.name in input_columns else F.lit(field.default)
        )

    return df.select(
        *(
            column_or_default(field).cast(field.type).alias(field.name)
            for field in fields
        )
    )


def is_valid(fields: Iterable[Field]) -> Column:
    """Return whether a row satisfies all field constraints. The result is never null."""
    return F.expr(
        f"NOT ({' OR '.join(_violation_conditions(fields).values()) or 'false'})"
    )


def violated_rules(fields: Iterable[Field]) -> Column:
    """Return an array column describing the rules that a row violates."""
    return _matching_labels(_violation_conditions(fields))


def deduplicate_by_key(df: DataFrame, key: Sequence[str], order_col: str) -> DataFrame:
    """Keep the first row per key by the unique `order_col`. Keys with a null never conflict."""
    has_null_key = F.expr(" OR ".join(f"`{name}` IS NULL" for name in key))
    return first_per_group(
        df, [*key, F.when(has_null_key, F.col(order_col))], [order_col]
    )


def with_missing_parents(
    df: DataFrame, parents: Mapping[str, DataFrame], output_col: str, spread_by: str
) -> DataFrame:
    """Add `output_col`, listing the columns whose non-null value is missing from the parent table.

    `parents` maps each foreign key column to the table that has it as its primary key.
    """
    df = materialise_for_lookups(
        df, (parent_df.select(column) for column, parent_df in parents.items())
    )
    flagged_df, orphan_conditions = df, {}
    for column, parent_df in parents.items():
        keys_df = parent_df.select(column, F.lit(True).alias(f"_has_{column}"))
        keys_df = prune_lookup_table(keys_df, df, column)
        flagged_df = lookup_join(
            flagged_df, keys_df, [column], spread_by=spread_by, sample_from=df
        )
        orphan_conditions[column] = (
            f"`{column}` IS NOT NULL AND `_has_{column}` IS NULL"
        )
    return flagged_df.select(
        *df.columns, _matching_labels(orphan_conditions).alias(output_col)
    )


def count_orphans(
    tables: Iterable[Table],
    read_table: ReadTable,
    parents: Container[str] | None = None,
) -> DataFrame:
    """Count orphan rows per foreign key, returning `table_name`, `rule` and `breaches`.

    If `parents` is given, only foreign keys that reference those tables are checked.
    """

    def read_parent_keys(fk: ForeignKey) -> DataFrame:
        return read_table(fk.parent).select(F.col(fk.parent_column).alias(fk.column))

    return union_all(
        find_orphan_keys(read_table(table.name), read_parent_keys(fk), fk.column).agg(
            F.lit(table.name).alias("table_name"),
            F.lit(f"{fk.column} is not in {fk.parent}").alias("rule"),
            sum_or_zero("child_rows").alias("breaches"),
        )
        for table in tables
        for fk in table.foreign_keys
        if parents is None or fk.parent in parents
    )


def count_violations(tables: Sequence[Table], read_table: ReadTable) -> DataFrame:
    """Count row-level, uniqueness and foreign key violations, in the schema of `count_orphans`."""
    count_dfs = []
    for table in tables:
        df = read_table(table.name)
        table_counts = [_count_row_violations(table, df)]
        table_counts += [
            _count_duplicates(df, key) for key in (table.key, *table.unique)
        ]
        count_dfs.append(
            union_all(table_counts).select(F.lit(table.name).alias("table_name"), "*")
        )
        if table.foreign_keys:
            count_dfs.append(count_orphans([table], read_table))
    return union_all(count_dfs)


def _violation_conditions(fields: Iterable[Field]) -> dict[str, str]:
    """Map each rule's description to the SQL condition that is true when a row violates it."""
    conditions = {}
    for field in fields:
        if field.required:
            conditions[f"{field.name} is missing"] = f"`{field.name}` IS NULL"
        if field.max_length is not None:
            too_long = f"length(`{field.name}`) > {field.max_length}"
            conditions[f"{field.name} is too long"] = f"({too_long}) IS TRUE"
        if field.check is not None:
            conditions[f"{field.name} is out of range"] = f"({field.check}) IS FALSE"
    return conditions


def _matching_labels(conditions: Mapping[str, str]) -> Column:
    """Return an array column of the labels whose SQL condition is true for a row."""
    labels = ", ".join(
        f"if({condition}, '{label}', '')" for label, condition in conditions.items()
    )
    return F.expr(f"array_remove(array({labels}), '')")


def _count_row_violations(table: Table, df: DataFrame) -> DataFrame:
    rules = _violation_conditions(table.fields)
    counts_df = df.selectExpr(
        *(f"count_if({condition}) AS `{rule}`" for rule, condition in rules.items())
    )
    return counts_df.unpivot([], list(rules), "rule", "breaches")


def _count_duplicates(df: DataFrame, key: Sequence[str]) -> DataFrame:
    key_counts_df = df.dropna(subset=list(key)).groupBy(*key).count()
    return key_counts_df.agg(
        F.lit(f"{', '.join(key)} is repeated").alias("rule"),
        sum_or_zero(F.col("count") - 1).alias("breaches"),
    )
