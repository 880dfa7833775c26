"""Per-document shingle sets, sorted by ascending document frequency.

Documents are hash-partitioned into blocks, and shingles into the same number of buckets, both of
bounded size. Per-block counts are shuffled to the buckets and summed, and each block receives the
totals for its shingles that occur in at least two documents. Pre-aggregation limits skew: a bucket
receives at most one count per block for a shingle, regardless of its frequency.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from martwright.llm.ragged import RaggedArray, is_run_start
from martwright.llm.tasks import ROW_BYTES, select_id_and_text, iter_chunks
from martwright.llm.words import hash_shingles, hash_whitespace_tokens
from martwright.sources.scratch import materialize

# Approximate limit on the text a task holds in memory at once.
BLOCK_BYTES = 8 << 20

# A token packs a shingle's log frequency into the top 8 bits and its truncated hash into the rest.
_HASH_BITS = 56
_STEPS_PER_DOUBLING = 6

_COUNTS_SCHEMA = "block bigint, bucket bigint, cells binary, counts binary"
_SETS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "set_key": pa.binary(),
        "n_shared": pa.int64(),
        "shared": pa.binary(),
        "prefix": pa.list_(pa.int64()),
    }
)


def build_ranked_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return one row per row of `docs`, with `doc_id` and the `size` of its shingle set.

    Shingles unique to one document sort first and cannot match, so they are only counted. The
    remaining columns are null if a document has a null id, or too many unique shingles to be
    `percent` percent similar to any other:

    - `set_key`: a 128-bit hash of the set, equal for identical sets.
    - `shared`: the `n_shared` other shingles, as unsigned 64-bit tokens in ascending order.
    - `prefix`: the leading tokens, for prefix filtering. Prefixes of similar sets always overlap.

    Among identical sets, at least the one with the lowest id has all of these columns populated.
    The others may have only `set_key`.
    """
    blocks, n_blocks = _assign_blocks(select_id_and_text(docs))
    partial_counts = blocks.groupBy("block").applyInArrow(
        lambda rows: _count_block_cells(rows, width, n_blocks), _COUNTS_SCHEMA
    )
    frequencies = partial_counts.groupBy("bucket").applyInArrow(
        _merge_bucket_counts, _COUNTS_SCHEMA
    )
    cogrouped = blocks.groupBy("block").cogroup(frequencies.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda rows, cell_freqs: _rank_shingles(
            rows, cell_freqs, width, percent, n_blocks
        ),
        from_arrow_schema(_SETS_SCHEMA),
    )


def _assign_blocks(texts: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows with a `block` column that is stable across reads, and the block count."""
    row_hash = F.xxhash64("doc_id", "text")
    row_size = F.octet_length("text").cast("bigint") + ROW_BYTES
    sizes_by_hash = texts.groupBy(row_hash).agg(
        F.sum(row_size).alias("total"), F.max(row_size).alias("one")
    )
    n_bytes, max_duplicate_bytes = sizes_by_hash.agg(
        F.sum("total"), F.max(F.expr("total - one"))
    ).first()
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_blocks = max(ceil((n_bytes or 0) / BLOCK_BYTES), n_partitions)
    if (max_duplicate_bytes or 0) <= BLOCK_BYTES:
        return texts.withColumn("block", F.pmod(row_hash, n_blocks)), n_blocks
    # Spread heavily duplicated rows by position. That is nondeterministic, so materialize it.
    position_hash = F.xxhash64(F.monotonically_increasing_id())
    return (
        materialize(texts.withColumn("block", F.pmod(position_hash, n_blocks))),
        n_blocks,
    )


def _build_shingle_sets(rows: pa.Table, width: int) -> list[np.ndarray]:
    text_chunks = (chunk["text"] for chunk in iter_chunks(rows.to_batches()))
    sorted_hashes = (
        np.sort(row)
        for chunk in text_chunks
        for row in hash_shingles(hash_whitespace_tokens(chunk), width)
    )
    return [hashes[is_run_start(hashes)] for hashes in sorted_hashes]


def _hashes_to_cells(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map shingle hashes to counter cells, preserving order. The high 32 bits hold the bucket.

    Collisions are rare. They overestimate the frequency of both shingles, which can produce
    false-positive candidates but never false negatives.
    """
    return (hashes // np.uint64(ceil(2**32 / n_buckets))).view(np.int64)


def _count_block_cells(rows: pa.Table, width: int, n_buckets: int) -> pa.Table:
    """Count each cell's document frequency within a block, returning one row per bucket."""
    doc_cells = _hashes_to_cells(
        np.concatenate(_build_shingle_sets(rows, width)), n_buckets
    )
    cells, counts = np.unique(doc_cells, return_counts=True)
    bucket_starts = np.flatnonzero(is_run_start(cells >> 32))
    block = pa.repeat(rows["block"][0], len(bucket_starts))
    return _build_counts_table(
        block,
        cells[bucket_starts] >> 32,
        cells,
        counts,
        np.append(bucket_starts, len(cells)),
    )


def _merge_bucket_counts(sent: pa.Table) -> pa.Table:
    """Sum a bucket's partial counts and return each block's shared cells with log frequencies."""
    cells, counts = (
        RaggedArray.from_binary(sent[name], "<u4") for name in ("cells", "counts")
    )
    _, inverse = np.unique(cells.values, return_inverse=True)
    totals = np.bincount(inverse, counts.values)[inverse]
    shared_indices = np.flatnonzero(totals > 1)
    log_freqs = np.minimum(_STEPS_PER_DOUBLING * np.log2(totals[shared_indices]), 255)
    bounds = np.searchsorted(shared_indices, cells.bounds)
    cell_freqs = _build_counts_table(
        sent["block"], sent["bucket"], cells.values[shared_indices], log_freqs, bounds
    )
    return cell_freqs.filter(np.diff(bounds) > 0)


def _build_counts_table(
    block: pa.Array,
    bucket: pa.Array,
    cells: np.ndarray,
    counts: np.ndarray,
    bounds: np.ndarray,
) -> pa.Table:
    packed = (
        RaggedArray(values.astype("<u4"), bounds).to_binary()
        for values in (cells, counts)
    )
    return pa.table(
        [block, bucket, *packed], names=["block", "bucket", "cells", "counts"]
    )


def _rank_shingles(
    rows: pa.Table, cell_freqs: pa.Table, width: int, percent: int, n_buckets: int
) -> pa.Table:
    """Sort each shingle set in a block by corpus-wide frequency and compute its prefix."""
    rows, cell_freqs = rows.sort_by("doc_id"), cell_freqs.sort_by("bucket")
    low_bits, log_freqs = (
        RaggedArray.from_binary(cell_freqs[name], "<u4") for name in ("cells", "counts")
    )
    shared_cells = (
        cell_freqs["bucket"].to_numpy()[low_bits.owners()] << 32 | low_bits.values
    )
    shared_cells = np.append(shared_cells, np.iinfo(np.int64).max)
    ranks = log_freqs.values.astype(np.uint64) << _HASH_BITS

    records, seen_keys = [], set()
    for doc_id, hashes in zip(
        rows["doc_id"].to_pylist(), _build_shingle_sets(rows, width)
    ):
        records.append(record := {"doc_id": doc_id, "size": len(hashes)})
        cells = _hashes_to_cells(hashes, n_buckets)
        positions = shared_cells.searchsorted(cells)
        is_shared = shared_cells[positions] == cells
        overlap_slack = np.count_nonzero(is_shared) - max(
            -(-percent * len(hashes) // 100), 1
        )
        if doc_id is None or overlap_slack < 0:
            continue
        record["set_key"] = key = xxhash.xxh3_128_digest(hashes)
        if key not in seen_keys:
            seen_keys.add(key)
            tokens = np.sort(
                ranks[positions[is_shared]] | hashes[is_shared] >> 64 - _HASH_BITS
            )
            prefix = tokens[: overlap_slack + 1].view(np.int64)
            record.update(n_shared=len(tokens), shared=tokens.tobytes(), prefix=prefix)
    return pa.Table.from_pylist(records, _SETS_SCHEMA)
