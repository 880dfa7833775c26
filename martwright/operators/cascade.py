"""Cascading deletes and key updates across tables, based on their declared foreign keys.

Tables must be listed in dependency order, parents first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.constraints import ConstraintViolation, ReadTable
from martwright.operators.joins import lookup_join, union_all
from martwright.schema import ForeignKey, OnDelete, Table
from martwright.sources.scratch import materialize


class DeleteResult(NamedTuple):
    """Result of a cascading delete, keyed by table name. Tables it cannot affect are omitted."""

    # Remaining rows. For each SET NULL foreign key, `<column>_cleared` flags whether it was nulled.
    kept: dict[str, DataFrame]
    # Keys of the deleted rows, with the requested key that triggered each deletion as `cause`.
    removed: dict[str, DataFrame]


def cascade_delete(
    tables: Sequence[Table], read_table: ReadTable, delete_keys: Mapping[str, DataFrame]
) -> DeleteResult:
    """Delete the rows with the given keys and apply each foreign key's ON DELETE action.

    Raises `ConstraintViolation` if a RESTRICT foreign key references a row to be deleted.
    """
    remaining: dict[str, DataFrame] = {}
    deleted: dict[str, DataFrame] = {}
    for table in tables:
        affected_fks = [fk for fk in table.foreign_keys if fk.parent in deleted]
        if table.name not in delete_keys and not affected_fks:
            continue
        source_df = read_table(table.name)
        flagged_df = source_df.withColumn("cause", F.lit(None).cast("bigint"))
        if table.name in delete_keys:
            self_fk = ForeignKey(table.key_column, table.name, OnDelete.CASCADE)
            keys_df = delete_keys[table.name].select(
                self_fk.column, F.col(self_fk.column).alias("cause")
            )
            flagged_df = _apply_on_delete(
                flagged_df, self_fk, keys_df.distinct(), source_df
            )
        for fk in affected_fks:
            flagged_df = _apply_on_delete(flagged_df, fk, deleted[fk.parent], source_df)

        remaining[table.name] = flagged_df.filter("cause IS NULL").drop("cause")
        if table.name in delete_keys or any(
            fk.on_delete is OnDelete.CASCADE for fk in affected_fks
        ):
            deleted_df = flagged_df.filter("cause IS NOT NULL").select(
                *table.key, "cause"
            )
            deleted[table.name] = materialize(deleted_df)
    return DeleteResult(remaining, deleted)


def count_children(
    tables: Sequence[Table], read_table: ReadTable, parent: Table, keys_df: DataFrame
) -> DataFrame:
    """Return each distinct parent key in `keys_df` and the count of `child_rows` referencing it."""
    key_col = parent.key_column
    reference_dfs = [
        read_table(table.name).select(key_col, F.lit(False).alias("_asked"))
        for table in tables
        if any(fk.parent == parent.name for fk in table.foreign_keys)
    ]
    requested_df = keys_df.select(key_col, F.lit(True).alias("_asked"))
    counts_df = (
        union_all([requested_df, *reference_dfs])
        .groupBy(key_col)
        .agg(
            F.count_if(~F.col("_asked")).alias("child_rows"),
            F.bool_or("_asked").alias("_asked"),
        )
    )
    return counts_df.filter("_asked").drop("_asked")


def cascade_rekey(
    tables: Sequence[Table], read_table: ReadTable, key_maps: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Remap all keys at once, so that swaps are safe, and return the updated tables.

    `key_maps` holds each table's `old_key` to `new_key` mapping; unmapped keys are unchanged.
    Raises `ConstraintViolation` if a mapping would create duplicate keys or maps a key twice.
    """
    updated = _remap_child_keys(tables, read_table, key_maps)
    for table in tables:
        if table.name in key_maps:
            source_df = read_table(table.name)
            key_map = key_maps[table.name]
            _validate_key_map(table, source_df, key_map)
            df = updated.get(table.name, source_df)
            updated[table.name] = _remap_keys(df, table.key_column, key_map, source_df)
    return updated


def cascade_merge(
    tables: Sequence[Table], read_table: ReadTable, key_maps: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Delete each `old_key`, reassign its children to `new_key` and return the updated tables.

    Updated junction tables are deduplicated.
    """
    updated = _remap_child_keys(tables, read_table, key_maps)
    for table in tables:
        if table.name in key_maps:
            old_keys_df = key_maps[table.name].select(
                F.col("old_key").alias(table.key_column)
            )
            df = updated.get(table.name, read_table(table.name))
            updated[table.name] = df.join(old_keys_df, table.key_column, "left_anti")
        elif table.name in updated and not table.attributes:
            updated[table.name] = updated[table.name].distinct()
    return updated


def _remap_child_keys(
    tables: Sequence[Table], read_table: ReadTable, key_maps: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    updated = {}
    for table in tables:
        for fk in table.foreign_keys:
            if fk.parent in key_maps:
                source_df = read_table(table.name)
                df = updated.get(table.name, source_df)
                updated[table.name] = _remap_keys(
                    df, fk.column, key_maps[fk.parent], source_df
                )
    return updated


def _apply_on_delete(
    df: DataFrame, fk: ForeignKey, deleted_df: DataFrame, source_df: DataFrame
) -> DataFrame:
    causes_df = deleted_df.withColumnsRenamed(
        {"cause": "_hit", fk.parent_column: fk.column}
    )
    joined_df = lookup_join(df, causes_df, [fk.column], sample_from=source_df)
    is_match = F.col("_hit").isNotNull()
    if fk.on_delete is OnDelete.RESTRICT:
        if not joined_df.filter(is_match).isEmpty():
            raise ConstraintViolation(
                f"A row of {fk.parent} that is in use cannot be deleted."
            )
        return df
    if fk.on_delete is OnDelete.CASCADE:
        updates = {"cause": F.coalesce("cause", "_hit")}
    else:
        updates = {
            fk.column: F.when(~is_match, F.col(fk.column)),
            f"{fk.column}_cleared": is_match,
        }
    return joined_df.withColumns(updates).drop("_hit")


def _remap_keys(
    df: DataFrame, key_col: str, key_map: DataFrame, source_df: DataFrame
) -> DataFrame:
    mapping_df = key_map.select(F.col("old_key").alias(key_col), "new_key")
    joined_df = lookup_join(df, mapping_df, [key_col], sample_from=source_df)
    return joined_df.withColumn(key_col, F.coalesce("new_key", key_col)).select(
        *df.columns
    )


def _validate_key_map(table: Table, df: DataFrame, key_map: DataFrame) -> None:
    def tag_keys(keys_df: DataFrame, key_col: str, tag: str) -> DataFrame:
        return keys_df.select(F.col(key_col).alias("key"), F.lit(1).alias(tag))

    tagged_dfs = [
        tag_keys(df, table.key_column, "held"),
        tag_keys(key_map, "old_key", "left"),
        tag_keys(key_map, "new_key", "taken"),
    ]
    count_exprs = (F.count(tag).alias(tag) for tag in ("held", "left", "taken"))
    counts_df = union_all(tagged_dfs).groupBy("key").agg(*count_exprs)
    conflicts_df = counts_df.filter(
        "key IS NULL OR `left` > 1 OR greatest(held - `left`, 0) + taken > 1"
    )
    conflict = conflicts_df.first()
    if conflict is not None:
        raise ConstraintViolation(
            f"The key map of {table.name} is ambiguous at {conflict.key}."
        )
