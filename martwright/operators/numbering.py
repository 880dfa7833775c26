"""Globally ordered row numbers and running totals, without moving all rows to a single partition.

Both range-partition the rows and materialize the result, since range bounds are sampled and may
change on recomputation. Per-partition totals then give each partition its starting offset.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.sources.scratch import materialize

# `monotonically_increasing_id` stores the partition ID above this many bits of row position.
_POSITION_BITS = 33
# Keys sampled per range, enough to balance range sizes to within about 10%.
_SAMPLES_PER_RANGE = 100


class NumberingResult(NamedTuple):
    """The numbered rows and the final row number or running total."""

    rows: DataFrame
    highest: int


def range_partition_by_key(df: DataFrame, key: str, min_rows: int) -> DataFrame:
    """Range-partition `df` by an integer column in ascending order, nulls first.

    `repartitionByRange` rescans every column to sample its bounds; this scans only the key.
    Creates one range per shuffle partition, or fewer if they would hold under `min_rows` each.
    """
    row_count = max(df.count(), 1)
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = min(max(row_count // min_rows, 1), shuffle_partitions)
    sample_df = (
        df.select(key)
        .dropna()
        .sample(min(_SAMPLES_PER_RANGE * num_ranges / row_count, 1.0), seed=0)
    )
    samples = sorted(value for (value,) in sample_df.collect())
    bounds = _bigint_array(
        samples[len(samples) * n // num_ranges] for n in range(1, num_ranges) if samples
    )

    def advance_binary_search(index: Column, step: Column) -> Column:
        should_advance = F.get(bounds, index + step - 1) <= F.col(key)
        return F.when(should_advance, index + step).otherwise(index)

    step_sizes = F.lit([2**power for power in reversed(range(num_ranges.bit_length()))])
    return df.repartitionById(
        num_ranges, F.aggregate(step_sizes, F.lit(0), advance_binary_search)
    )


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    after: int = 0,
    *,
    only: Column | None = None,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    in_ranges: bool = False,
) -> NumberingResult:
    """Prepend `output_col` with consecutive row numbers from `after + 1`, in the given order.

    If the ordering has no ties, the numbers are independent of the input partitioning. Rows that
    fail the `only` condition are kept with a null number. `prepare` is an expensive row-wise
    transform to apply first; passed here it runs once, whereas `df` is also evaluated for sampling.
    Set `in_ranges` to skip the sampling and shuffle if `range_partition_by_key` has already
    partitioned the rows in this order.
    """
    partitioned_df = df if in_ranges else df.repartitionByRange(*order_by)
    prepared_df = partitioned_df if prepare is None else prepare(partitioned_df)
    if only is None:
        indexed_df = _with_monotonic_ids(prepared_df, order_by)
    else:
        indexed_df = _with_monotonic_ids(
            prepared_df.withColumn("_counts", only), [F.desc("_counts"), *order_by]
        )
        indexed_df = indexed_df.withColumn(
            "_slot", F.expr("if(_counts, _slot, NULL)")
        ).drop("_counts")

    materialized_df = materialize(indexed_df)
    offset, total = _compute_range_offsets(
        materialized_df, F.shiftright("_slot", _POSITION_BITS), F.lit(1)
    )
    row_number = offset + F.expr(f"(_slot & {2**_POSITION_BITS - 1}) + {after + 1}")
    return NumberingResult(
        materialized_df.select(row_number.alias(output_col), "*").drop("_slot"),
        after + total,
    )


def with_prefix_sum(
    df: DataFrame, order_by: Sequence[Column | str], weight_col: str, output_col: str
) -> NumberingResult:
    """Add `output_col` with the sum of the integer `weight_col` over all preceding rows."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_range", F.spark_partition_id())
    )
    offset, total = _compute_range_offsets(
        sorted_df, F.col("_range"), F.col(weight_col)
    )
    window = Window.partitionBy("_range").orderBy(*order_by)
    running_sum = F.sum(weight_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return NumberingResult(
        sorted_df.withColumn(output_col, offset + running_sum - F.col(weight_col)).drop(
            "_range"
        ),
        total,
    )


def _with_monotonic_ids(
    partitioned_df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    sorted_df = partitioned_df.sortWithinPartitions(*order_by)
    return sorted_df.withColumn("_slot", F.monotonically_increasing_id())


def _compute_range_offsets(
    df: DataFrame, range_id: Column, weight: Column
) -> tuple[Column, int]:
    """Return each row's offset (the total weight of all preceding ranges) and the grand total."""
    totals = dict(df.groupBy(range_id).agg(F.sum(weight)).collect())
    totals.pop(None, None)
    ordered_totals = (
        totals.get(index, 0) for index in range(max(totals, default=0) + 1)
    )
    offsets = list(accumulate(ordered_totals, initial=0))
    return F.get(_bigint_array(offsets), range_id.cast("int")), offsets[-1]


def _bigint_array(values: Iterable[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})").cast(
        "array<bigint>"
    )
