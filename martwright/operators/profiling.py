"""Column profiling and functional dependency analysis for raw string columns."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from itertools import permutations
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.measures import sum_or_zero
from martwright.operators.joins import union_all
from martwright.sources.literals import create_literal_df

# Target number of value pairs per task, small enough to aggregate in memory.
PAIRS_PER_TASK = 1_000_000
# A value is frequent above this fraction of its column's rows, which bounds how many there are.
FREQUENT_SHARE = 0.005


class _ColumnDistribution(NamedTuple):
    """Value distribution of a column. `values` (distinct) and `lines` (rows) exclude nulls."""

    name: str
    values: int = 0
    lines: int = 0
    rare_lines: int = 0
    frequent_hashes: Sequence[int] = ()


def profile_text(df: DataFrame, sentinels: Mapping[str, Collection[str]]) -> DataFrame:
    """Profile each column in `sentinels`, which maps column names to missing-value placeholders.

    Returns one row per column with its null, empty string and sentinel counts. For the remaining
    values it reports the exact distinct count, maximum length and mode (the lowest on a tie).
    """
    columns = list(sentinels)
    unpivoted = df.unpivot([], columns, "column_name", "value")
    histogram = unpivoted.groupBy("column_name", "value").count()
    column_names_df = create_literal_df(
        df.sparkSession, zip(columns), "column_name string"
    )

    value, count = F.col("value"), F.col("count")
    sentinel_keys = [
        f"{name}={text}" for name, texts in sentinels.items() for text in texts
    ]
    is_sentinel = F.concat("column_name", F.lit("="), value).isin(sentinel_keys)
    is_populated = (value != "") & ~is_sentinel
    per_column = union_all([histogram, column_names_df]).groupBy("column_name")
    return per_column.agg(
        sum_or_zero(F.when(value.isNull(), count)).alias("null_count"),
        sum_or_zero(F.when(value == "", count)).alias("empty_count"),
        sum_or_zero(F.when(is_sentinel, count)).alias("sentinel_count"),
        F.count_if(is_populated).alias("distinct_count"),
        F.max(F.when(is_populated, F.length(value))).alias("max_length"),
        F.min_by(value, F.when(is_populated, F.struct(-count, value))).alias(
            "top_value"
        ),
        F.max(F.when(is_populated, count)).alias("top_count"),
    )


def find_dependency_violations(
    df: DataFrame, determinant: Sequence[str], dependents: Sequence[str], order_col: str
) -> DataFrame:
    """Return the determinant values that map to more than one combination of dependents.

    Each row has the lowest `order_col` as `first_row`, the determinant columns joined by '|' as
    `determinant`, `variants` and `row_count`. Rows with a null in the determinant are skipped.
    """
    variants = (
        df.dropna(subset=list(determinant))
        .groupBy(*determinant, *dependents)
        .agg(F.min(order_col).alias("first_row"), F.count("*").alias("row_count"))
    )
    per_determinant = variants.groupBy(*determinant).agg(
        F.min("first_row").alias("first_row"),
        F.concat_ws("|", *determinant).alias("determinant"),
        F.count("*").alias("variants"),
        F.sum("row_count").alias("row_count"),
    )
    return per_determinant.filter("variants > 1").drop(*determinant)


def compute_dependency_strengths(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Measure the approximate functional dependency for each ordered pair of string columns.

    `violating_lines` is the minimum number of rows to remove for the dependency to hold, out of
    the `checked_lines` with a non-null determinant. Each determinant value retains one row plus
    the duplicates of its most frequent pair, so pairs that occur once are filtered out right after
    counting. Each pair is counted once, under the higher-cardinality column, and reused for both
    directions. `df` is scanned about once per column.
    """
    encoded_df = df.select(
        *(_encode_value(F.col(name)).alias(name) for name in columns)
    )
    stats = _compute_distributions(encoded_df)
    rare_indices = (i for i in range(1, len(stats)) if stats[i].rare_lines)
    rare_counts = (_count_rare_pairs(encoded_df, stats, i) for i in rare_indices)
    repeated = union_all(
        [_count_frequent_pairs(encoded_df, stats), *rare_counts]
    ).filter("count > 1")

    directed = repeated.selectExpr(
        "stack(2, i, j, a, j, i, b) AS (i, j, value)", "count"
    )
    per_value = directed.filter("value != ''").groupBy("i", "j", "value")
    max_repeats = per_value.agg((F.max("count") - 1).alias("repeats"))
    totals = max_repeats.groupBy("i", "j").agg(F.sum("repeats").alias("repeats"))

    column_pairs = create_literal_df(
        df.sparkSession,
        (
            (i, first.name, j, second.name, first.lines, first.lines - first.values)
            for (i, first), (j, second) in permutations(enumerate(stats), 2)
        ),
        "i int, determinant string, j int, dependent string, checked_lines bigint, surplus bigint",
    )
    return column_pairs.join(totals, ["i", "j"], "left").selectExpr(
        "determinant",
        "dependent",
        "checked_lines",
        "surplus - coalesce(repeats, 0) AS violating_lines",
        "surplus = coalesce(repeats, 0) AS holds",
    )


def _encode_value(text: Column) -> Column:
    """Encode a string as a unique, comma-free token. Only null maps to the empty string."""
    escaped = F.replace(
        F.replace(text, F.lit("~"), F.lit("~~")), F.lit(","), F.lit("~.")
    )
    return F.when(text.isNull(), "").when(text == "", "~").otherwise(escaped)


def _compute_distributions(df: DataFrame) -> list[_ColumnDistribution]:
    """Return the exact distribution of each encoded column, by ascending cardinality."""
    histogram = (
        df.unpivot([], df.columns, "name", "value").groupBy("name", "value").count()
    )
    is_not_null = F.col("value") != ""
    count = F.col("count")
    is_frequent = count > FREQUENT_SHARE * df.count()
    per_column = histogram.groupBy("name").agg(
        F.count_if(is_not_null),
        sum_or_zero(F.when(is_not_null, count)),
        sum_or_zero(F.when(~is_frequent, count)),
        F.collect_list(F.when(is_frequent, F.xxhash64("name", "value"))),
    )
    stats_by_name = {
        row.name: _ColumnDistribution(*row) for row in per_column.collect()
    }
    stats = (stats_by_name.get(name, _ColumnDistribution(name)) for name in df.columns)
    return sorted(stats, key=lambda col_stats: col_stats.values)


def _is_frequent(
    name: Column, value_col: str, stats: Sequence[_ColumnDistribution]
) -> Column:
    hashes = [digest for col_stats in stats for digest in col_stats.frequent_hashes]
    return F.xxhash64(name, value_col).isin(hashes)


def _count_frequent_pairs(
    df: DataFrame, stats: Sequence[_ColumnDistribution]
) -> DataFrame:
    """Count pairs of a frequent value `a` in column `i` and a value `b` in an earlier column `j`.

    Map-side aggregation combines most of these pairs, and the shuffle then distributes each
    value's pairs across all tasks.
    """
    names = [col_stats.name for col_stats in stats]
    row_arrays = df.select(F.array(*names).alias("line"))
    # With `posexplode`, Spark would infer a filter on all columns and never finish planning.
    exploded = row_arrays.selectExpr("line", "posexplode_outer(line) AS (i, a)").filter(
        "i > 0"
    )
    frequent = exploded.filter(_is_frequent(F.lit(names)[F.col("i")], "a", stats))
    pairs = frequent.withColumn("j", F.expr("explode(sequence(0, i - 1))"))
    return pairs.groupBy("i", "j", "a", F.expr("line[j] AS b")).count()


def _count_rare_pairs(
    df: DataFrame, stats: Sequence[_ColumnDistribution], i: int
) -> DataFrame:
    """Count pairs like `_count_frequent_pairs`, but for the rare values of column `i`.

    These pairs gain little from map-side aggregation, so each row's earlier columns are packed
    into one string, repartitioned by value and exploded into pairs after the shuffle.
    """
    current = stats[i]
    earlier_cols = (col_stats.name for col_stats in stats[:i])
    rare = df.filter(~_is_frequent(F.lit(current.name), current.name, [current]))
    packed = rare.select(
        F.col(current.name).alias("a"), F.concat_ws(",", *earlier_cols).alias("line")
    )
    repartitioned = packed.repartition(
        ceil(current.rare_lines * i / PAIRS_PER_TASK), "a"
    )
    pairs = repartitioned.selectExpr(
        "a", "posexplode_outer(split(line, ',')) AS (j, b)"
    )
    return pairs.groupBy("j", "a", "b").count().withColumn("i", F.lit(i))
