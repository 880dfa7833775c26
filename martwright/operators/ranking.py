"""Top-k selection, ranking, quantile scores and medians."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.joins import lookup_join
from martwright.operators.numbering import with_prefix_sum


def top_per_group(
    df: DataFrame,
    group_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
    k: int,
    output_col: str,
) -> DataFrame:
    """Return the top `k` rows of each group, with their row number in `output_col`.

    Spark pushes limits of up to 1,000 down to each map task, so even a very large group shuffles
    at most `k` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(f"`{output_col}` <= {k}")


def first_per_group(
    df: DataFrame, group_by: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, treating null keys as equal.

    `dropDuplicates` would keep an arbitrary row instead.
    """
    return top_per_group(df, group_by, order_by, 1, "_place").drop("_place")


def top_rows(
    df: DataFrame, order_by: Sequence[Column | str], k: int, output_col: str
) -> DataFrame:
    """Return the global top `k` rows, with their row number in `output_col`.

    Only those rows are coalesced into a single partition.
    """
    top_k = df.orderBy(*order_by).limit(k).coalesce(1).sortWithinPartitions(*order_by)
    return top_k.withColumn(
        output_col, (F.monotonically_increasing_id() + 1).cast("int")
    )


def quantile_scores(
    df: DataFrame, measures: Mapping[str, Column], buckets: int
) -> DataFrame:
    """Score each row from 1 to `buckets` on each measure, which must be exact and non-null.

    The score is 1 + floor(`buckets` * fraction of rows with a lower value), so ties get the same
    score, unlike with `ntile`. Only distinct values are sorted, and only the lower bound of each
    score is collected to the driver. `df` is scanned twice.
    """
    values = df.select(
        F.posexplode(F.array(*measures.values())).alias("measure", "value")
    )
    histogram = values.groupBy("measure", "value").count()
    cumulative, total_count = with_prefix_sum(
        histogram, ["measure", "value"], "count", "before"
    )
    row_count = max(total_count // len(measures), 1)
    score = F.expr(f"1 + {buckets} * (before % {row_count}) div {row_count}").alias(
        "score"
    )
    bounds = (
        cumulative.groupBy("measure", score)
        .agg(F.min("value").alias("lowest"))
        .collect()
    )

    scores = {}
    for index, (name, value) in enumerate(measures.items()):
        scores[name] = F.lit(1)
        for bound in sorted(bound for bound in bounds if bound.measure == index):
            scores[name] = F.when(value >= bound.lowest, bound.score).otherwise(
                scores[name]
            )
    return df.withColumns(scores)


def with_median_contribution(
    histogram: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    count_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, which sums to the exact median of `value_col` within each group.

    `histogram` has one row per group and value, with its frequency in `count_col`. Spark's
    built-in `median` would hold all of a group's values in the memory of one task.
    """
    window = Window.partitionBy(*group_by)
    frequency = F.when(F.col(value_col).isNotNull(), F.col(count_col))
    running_count = F.sum(frequency).over(window.orderBy(value_col))
    size = F.sum(frequency).over(window)

    def covers_position(position: Column) -> Column:
        return (
            (running_count - frequency < position) & (position <= running_count)
        ).cast("int")

    middle_count = covers_position(F.floor((size + 1) / 2)) + covers_position(
        F.floor(size / 2) + 1
    )
    return histogram.withColumn(output_col, middle_count / 2 * F.col(value_col))


def with_rank(
    df: DataFrame, group_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each row's descending rank in its group, with gaps after ties; null for a null value.

    The window runs over each group's distinct values rather than its rows. `df` is scanned twice.
    """
    histogram = df.dropna(subset=[value_col]).groupBy(*group_by, value_col).count()
    running_count = F.sum("count").over(
        Window.partitionBy(*group_by).orderBy(F.desc(value_col))
    )
    rank = (running_count - F.col("count") + 1).cast("int")
    ranks = histogram.select(*group_by, value_col, rank.alias(output_col))
    return lookup_join(df, ranks, [*group_by, value_col]).select(
        *df.columns, output_col
    )
