"""Create small DataFrames from Python literals."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame of numbers, strings and booleans as a literal in the query plan.

    `createDataFrame` would start Python workers on every use and hide the size from the optimizer.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    records_array = F.from_json(F.lit(json.dumps(records)), ArrayType(struct_type))
    df = spark.range(0, 1, numPartitions=1).select(F.inline(records_array))
    return df if records else df.limit(0)
