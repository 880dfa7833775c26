"""Skew-resistant joins for data in which a single key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.sources.files import java_class, count_parquet_rows
from martwright.sources.literals import create_literal_df
from martwright.sources.scratch import materialize

# Fraction of rows sampled to detect hot keys. The sample affects only partitioning, never the
# join result.
SAMPLE_FRACTION = 0.01
# Hot keys are split into salt buckets, sized so that this many fill an average shuffle partition.
SLICES_PER_PARTITION = 8
# Minimum in-memory size of a broadcast row.
BROADCAST_ROW_BYTES = 16
# Maximum lookup data in one task's hash table, estimated the same way as for a broadcast.
HASHED_BYTES_PER_TASK = 16 << 20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the table is within the session's `spark.sql.autoBroadcastJoinThreshold`.

    Both the bytes and the rows of the files behind it must be, since a few compressed bytes can
    stand for very many rows. Neither takes credit for filters or grouping, or sees growth by
    `explode`: materialize an exploded table before asking.
    """
    sql_conf = table.sparkSession._jsparkSession.sessionState().conf()
    return _is_broadcastable(table, sql_conf.autoBroadcastJoinThreshold())


def join_on(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str,
    null_safe: bool = False,
) -> DataFrame:
    """Join on columns of the same name. With `null_safe`, null matches null."""
    if not null_safe:
        return rows.join(other, list(on), how)
    aliases = {name: f"_other_{name}" for name in on}
    condition = " AND ".join(
        f"`{name}` <=> `{alias}`" for name, alias in aliases.items()
    )
    return rows.join(other.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    spread_by: str | None = None,
    sample_from: DataFrame | None = None,
    prefer_hash: bool = False,
) -> DataFrame:
    """Perform a many-to-one left, inner, semi or anti join against the lookup `table`.

    The table is broadcast if it is small enough. Otherwise each hot key, including null, is salted
    across tasks in proportion to its share of the rows, and only the lookup rows for those keys
    are replicated.

    `spread_by` is the column hashed for the salt and should vary within a key (default: all).
    `sample_from` is a cheaper DataFrame with about the same keys as `rows`, used to find hot keys.
    Without it, the output of a join, aggregate or window is materialized to avoid recomputation.
    `prefer_hash` uses a shuffle hash join to avoid sorting and spilling, provided each task can
    hold its partition of the table, which should be narrow.
    """
    if fits_broadcast(table):
        return join_on(rows, F.broadcast(table), on, how, null_safe)

    if sample_from is None and _is_expensive_to_recompute(rows):
        rows = materialize(rows)
    hot_keys_df = _hot_keys(rows if sample_from is None else sample_from, on)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    use_hash_join = prefer_hash and _is_broadcastable(
        table, num_partitions * HASHED_BYTES_PER_TASK
    )

    def apply_join_hint(df: DataFrame) -> DataFrame:
        return df.hint("shuffle_hash") if use_hash_join else df

    if hot_keys_df is None:
        return join_on(rows, apply_join_hint(table), on, how, null_safe)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        # Equal keys must have the same hash even if their types differ between the two sides.
        key_hash = F.xxhash64(
            *(F.col(name).try_cast(rows.schema[name].dataType) for name in on)
        )
        flagged_df = df.join(
            F.broadcast(hot_keys_df), key_hash == F.col("_hot_key"), "left"
        )
        return flagged_df.withColumn("_salt", salt).drop("_hot_key", "_slices")

    num_buckets = F.coalesce("_slices", F.lit(1))
    row_hash = F.xxhash64(*([spread_by] if spread_by else rows.columns))
    salted_df = add_salt(rows, F.pmod(row_hash, num_buckets))
    replicated_df = add_salt(table, F.explode(F.sequence(F.lit(0), num_buckets - 1)))
    return join_on(
        salted_df, apply_join_hint(replicated_df), [*on, "_salt"], how, null_safe
    ).drop("_salt")


def materialise_for_lookups(rows: DataFrame, tables: Iterable[DataFrame]) -> DataFrame:
    """Materialize `rows` if it is expensive to recompute and any lookup join would sample it."""
    return (
        materialize(rows)
        if _is_expensive_to_recompute(rows) and not all(map(fits_broadcast, tables))
        else rows
    )


def lookup_chain(
    rows: DataFrame,
    steps: Mapping[str, DataFrame],
    *,
    spread_by: str,
    sample_from: DataFrame,
) -> DataFrame:
    """Left-join a chain of lookup tables, each of which holds the join key of the next.

    `steps` maps each join key to its table. `rows` is shuffled at most once: later tables that are
    too large to broadcast are joined to the first table instead.
    """
    (key, lookup_df), *remaining_steps = steps.items()
    if not all(fits_broadcast(next_df) for _, next_df in remaining_steps):
        for next_key, next_df in remaining_steps:
            lookup_df = lookup_join(lookup_df, next_df, [next_key], spread_by=key)
        remaining_steps = []
    joined_df = lookup_join(
        rows,
        lookup_df,
        [key],
        spread_by=spread_by,
        sample_from=sample_from,
        prefer_hash=True,
    )
    for next_key, next_df in remaining_steps:
        joined_df = joined_df.join(F.broadcast(next_df), next_key, "left")
    return joined_df


def prune_lookup_table(table: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Prune a large lookup table with `prefilter_if_broadcastable`; return a small one as is."""
    if fits_broadcast(table):
        return table
    keys_df = batch_df.select(
        F.col(key).try_cast(table.schema[key].dataType).alias(key)
    )
    return prefilter_if_broadcastable(table, keys_df, [key])


def prefilter_if_broadcastable(
    rows: DataFrame, filter_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Apply `prefilter_by_key_hash` if the filter keys can be broadcast, or else keep all rows."""
    keys_df = filter_df.select(*on)
    return prefilter_by_key_hash(rows, keys_df, on) if fits_broadcast(keys_df) else rows


def prefilter_by_key_hash(
    rows: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter `rows` to the keys in `keys_df` with a broadcast semi join on key hashes.

    This avoids shuffling a large table for a small batch. Hash collisions can cause rare false
    positives. The caller must ensure that `keys_df` is small and that the key column types match.
    """
    hashes_df = keys_df.select(F.xxhash64(*on).alias("_wanted")).distinct()
    return rows.join(
        F.broadcast(hashes_df), F.xxhash64(*on) == F.col("_wanted"), "left_semi"
    )


def find_orphan_keys(child: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """Return each non-null child key missing from the parent, with its count of `child_rows`."""
    counts_df = (
        child.dropna(subset=[column])
        .groupBy(column)
        .agg(F.count("*").alias("child_rows"))
    )
    return counts_df.join(parent.select(column).distinct(), column, "left_anti")


def _is_broadcastable(table: DataFrame, limit: int) -> bool:
    size_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if int(str(size_bytes)) > limit:
        return False
    max_rows = limit // BROADCAST_ROW_BYTES
    files = table.inputFiles()
    if all(file.endswith(".parquet") for file in files):
        return count_parquet_rows(table.sparkSession, files) <= max_rows
    return table.limit(max_rows + 1).count() <= max_rows


def _is_expensive_to_recompute(rows: DataFrame) -> bool:
    patterns = java_class(
        rows.sparkSession, "org.apache.spark.sql.catalyst.trees.TreePattern"
    )
    plan = rows._jdf.queryExecution().optimizedPlan()
    return any(
        map(
            plan.containsPattern,
            (patterns.JOIN(), patterns.AGGREGATE(), patterns.WINDOW()),
        )
    )


def _hot_keys(rows: DataFrame, on: Sequence[str]) -> DataFrame | None:
    """Return the hash and salt bucket count of each hot key, or None if there are no hot keys.

    A key is hot if it needs more than one bucket. There are always fewer such keys than buckets,
    so the result size does not grow with the data.
    """
    spark = rows.sparkSession
    total_buckets = (
        int(spark.conf.get("spark.sql.shuffle.partitions")) * SLICES_PER_PARTITION
    )
    sample_df = rows.select(F.xxhash64(*on).alias("_hot_key")).sample(
        SAMPLE_FRACTION, seed=0
    )
    counts_df = sample_df.groupBy("_hot_key").count()
    num_buckets = F.ceil(
        total_buckets * F.col("count") / counts_df.agg(F.sum("count")).scalar()
    )
    hot_keys = (
        counts_df.select("_hot_key", num_buckets.alias("_slices"))
        .filter("_slices > 1")
        .collect()
    )
    return (
        create_literal_df(spark, hot_keys, "_hot_key bigint, _slices bigint")
        if hot_keys
        else None
    )
