"""Approximate aggregations using bounded-size sketches that merge without rescanning the data."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
DISTINCT_PRECISION = 14
# Frequency sketches are first merged in this many groups, so no single task merges them all.
MERGE_GROUPS = 64


def distinct_sketch(value_col: str) -> Column:
    """Aggregate the distinct non-null values into a HyperLogLog sketch."""
    # Hash first, because the sketch would otherwise ignore empty strings.
    hashed = F.when(F.col(value_col).isNotNull(), F.xxhash64(value_col))
    return F.hll_sketch_agg(hashed, DISTINCT_PRECISION)


def distinct_estimate(sketch_col: str) -> Column:
    """Aggregate HyperLogLog sketches into an estimated distinct count of their union."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find the values in at least `min_share` of a string column's non-null rows, in one scan.

    There are no false negatives. `estimated_rows` never underestimates, and overestimates by less
    than `min_share` / 2 of the column's `total_rows`, so no value below that share is reported.
    """
    # A sketch that tracks n items overestimates by less than 3.5 / n of the rows.
    capacity = math.ceil(7 / min_share)
    k = math.ceil(2 / min_share)
    unpivoted = df.unpivot([], list(columns), "column_name", "value").dropna(
        subset=["value"]
    )
    partial = (
        unpivoted.withColumn("_merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("column_name", "_merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {capacity}) AS sketch"),
            F.count("*").alias("n"),
        )
    )
    merged = partial.groupBy("column_name").agg(
        F.expr(f"approx_top_k_combine(sketch, {capacity}) AS sketch"),
        F.sum("n").alias("total_rows"),
    )
    top_k = merged.selectExpr(
        "column_name",
        f"inline(approx_top_k_estimate(sketch, {k})) AS (key_value, estimated_rows)",
        "total_rows",
    )
    return top_k.filter(f"estimated_rows >= {min_share}BD * total_rows")
