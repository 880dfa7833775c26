"""Helpers for vectorized text processing in Spark tasks, using bounded-size chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

Built = TypeVar("Built")

# Target chunk size. Vectorized code needs tens of bytes of memory per byte of text.
CHUNK_BYTES = 1 << 20
# Per-row overhead, so that empty texts also count towards the chunk size.
ROW_BYTES = 64
# The JVM and Python each hold several copies of a batch, so stay below Spark's 64 MB default.
BATCH_BYTES = 4 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at `BATCH_BYTES`."""
    if spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch() > BATCH_BYTES:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def broadcast_cached_factory(
    spark: SparkSession, factory: Callable[[], Built]
) -> Callable[[], Built]:
    """Broadcast `factory` and return a function that tasks call to get its result.

    Each Python worker calls `factory` once and caches the result across tasks. Its closure is
    serialised with it and must be of bounded size. This also caps the Arrow batch size to leave
    memory for the result.
    """
    limit_arrow_batch_size(spark)
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "result" not in cache:
            cache["result"] = cloudpickle.loads(cache["recipe"])()
        return cache["result"]

    return get_or_create


def iter_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield rows in order, in chunks of about `size` bytes of `text`. Texts are never split."""
    for batch in filter(len, batches):
        row_sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + ROW_BYTES
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(row_sizes, dtype=np.int64) // size)) + 1
        )
        for start, end in pairwise([0, *split_points.tolist(), len(batch)]):
            yield batch[start:end]
        pa.default_memory_pool().release_unused()


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    result_type: DataType | str,
    size: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to the `text` column in chunks, treating nulls as empty strings."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": texts.fill_null("")})
        return pa.concat_arrays(
            [func(chunk["text"]) for chunk in iter_chunks([batch], size)]
        )

    return F.arrow_udf(apply_in_chunks, result_type)(F.col("text").cast("string"))


def with_text_udf_columns(
    docs: DataFrame,
    func: Callable[[pa.Array], list],
    schema_ddl: str,
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in `schema_ddl`, using `func` to compute one array per column from `text`."""
    schema = StructType.fromDDL(schema_ddl)
    names = schema.names
    result = apply_text_udf(
        lambda texts: pa.StructArray.from_arrays(func(texts), names), schema, size
    )
    return docs.withColumns({name: result[name] for name in names})


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as bigint and `text` as string, replacing null text with an empty string."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text")
    )
