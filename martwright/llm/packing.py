"""Pack documents into training sequences with harmonic bin packing (Lee and Lee, 1985).

A piece is in size class `k` if `k` pieces of its length fit in a sequence and `k + 1` do not. A
sequence holds exactly `k` pieces of class `k`, so tasks fill sequences independently and most token
ids are never shuffled. Only pieces of incomplete sequences carry over to the next pass, and each
pass uses fewer tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil, isqrt
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.encoding import ID_TYPE, broadcast_encoder
from martwright.llm.ragged import RaggedArray, lengths_to_bounds, concat_ranges
from martwright.llm.tasks import select_id_and_text, iter_chunks
from martwright.operators.joins import union_all
from martwright.sources.scratch import materialize

_PIECE_COLUMNS = ["doc_id", "start", "length", "doc_tokens", "ids"]
_PACKED_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, "
    "sequence_id bigint, offset bigint"
)

# Bit offsets of the pass number and partition id in a sequence id. Low bits are a per-task counter.
_PASS_SHIFT, _TASK_SHIFT = 58, 32
# In later passes, each task receives this multiple of the tokens that a task can leave unassigned.
_FAN_IN = 8


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    end_id: int,
    capacity: int = 2048,
    slack: int = 32,
) -> DataFrame:
    """Pack each text's token ids, followed by `end_id`, into sequences of up to `capacity` tokens.

    Returns one row per piece: `doc_id`, `start` in the document, `length`, `doc_tokens`, `ids`
    (little-endian uint32), `sequence_id` and `offset` in the sequence (contiguous from 0).
    Sequence ids are not consecutive, and how pieces are grouped depends on the input partitioning.

    A document is split every `capacity` tokens, and further while a piece would leave more than
    `slack` tokens of its slot in a sequence unused. With `slack=capacity`, documents that fit in
    one sequence are not split.

    A null text is treated as empty and yields only `end_id`. Rows with null or duplicate ids are
    still packed. Empty input produces no pieces.
    """
    if capacity < 1 or slack < 0:
        raise ValueError(
            "The capacity must be positive and the slack must not be negative."
        )
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def tokenize_and_pack(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pieces = (
            _split_documents(
                chunk["doc_id"], get_encoder()(chunk["text"], end_id), capacity, slack
            )
            for chunk in iter_chunks(batches)
        )
        return _fill_sequences(pieces, capacity, pass_no=0, is_last=False)

    pass_dfs = [
        materialize(
            select_id_and_text(docs).mapInArrow(
                tokenize_and_pack, _PACKED_PIECES_SCHEMA
            )
        )
    ]
    max_size_classes = 2 * isqrt(capacity)
    while True:
        unassigned_df = (
            pass_dfs[-1].filter("sequence_id IS NULL").select(*_PIECE_COLUMNS)
        )
        (num_tokens,) = unassigned_df.agg(F.sum("length")).first()
        if num_tokens is None:
            return union_all(pass_dfs).filter("sequence_id IS NOT NULL")
        num_partitions = ceil(num_tokens / (_FAN_IN * max_size_classes * capacity))
        repartitioned_df = unassigned_df.repartition(
            num_partitions
        ).sortWithinPartitions(*_PIECE_COLUMNS)
        pack_partition = partial(
            _fill_sequences,
            capacity=capacity,
            pass_no=len(pass_dfs),
            is_last=num_partitions == 1,
        )
        pass_dfs.append(
            materialize(
                repartitioned_df.mapInArrow(pack_partition, _PACKED_PIECES_SCHEMA)
            )
        )


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `n_tokens`, piece `offsets` and token `ids`.

    The ids are padded to `capacity` with `pad_id`, unless the token count is a power of two.
    """
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    pad_bytes = np.array(pad_id, ID_TYPE).tobytes()
    padded_ids = F.rpad(
        ids, (len(pad_bytes) * padded_length).cast("int"), F.lit(pad_bytes)
    )
    offsets = F.col("pieces.offset").alias("offsets")
    return sequences_df.select(
        "sequence_id", "n_tokens", offsets, padded_ids.alias("ids")
    )


def _split_documents(
    doc_ids: pa.Array, ids: RaggedArray, capacity: int, slack: int
) -> pa.RecordBatch:
    """Split documents into pieces that each nearly fill a slot of their size class."""
    full_counts, remainders = np.divmod(ids.lengths, capacity)
    split_points = [
        ids.bounds,
        np.repeat(ids.bounds[:-1], full_counts)
        + capacity * concat_ranges(1, full_counts),
    ]
    ends = ids.bounds[1:]
    while len(remainders):
        size_classes = capacity // np.maximum(remainders, 1)
        needs_split = (remainders > 0) & (capacity // size_classes - remainders > slack)
        ends = ends[needs_split]
        remainders = (remainders - capacity // (size_classes + 1))[needs_split]
        split_points.append(ends - remainders)
    pieces = RaggedArray(ids.values, np.unique(np.concatenate(split_points)))
    doc_indices = np.searchsorted(ids.bounds, pieces.bounds[:-1], "right") - 1
    starts = pieces.bounds[:-1] - ids.bounds[doc_indices]
    columns = [
        doc_ids.take(doc_indices),
        starts,
        pieces.lengths,
        ids.lengths[doc_indices],
    ]
    return pa.record_batch([*columns, pieces.to_binary()], names=_PIECE_COLUMNS)


def _fill_sequences(
    batches: Iterable[pa.RecordBatch], capacity: int, pass_no: int, is_last: bool
) -> Iterator[pa.RecordBatch]:
    """Emit each sequence once its slots are full, keeping at most one open per size class."""
    next_id = pass_no << _PASS_SHIFT | TaskContext.get().partitionId() << _TASK_SHIFT
    pending = None
    for batch in batches:
        pieces = pa.concat_batches([pending, batch]) if pending else batch
        lengths = pieces["length"].to_numpy()
        order = np.argsort(capacity // lengths, kind="stable")
        size_classes = capacity // lengths[order]
        unique_classes, counts = np.unique(size_classes, return_counts=True)
        ranks = concat_ranges(0, counts)
        is_assigned = ranks < np.repeat(counts - counts % unique_classes, counts)
        is_start = (ranks % size_classes == 0)[is_assigned]
        yield _assign_sequence_positions(
            pieces.take(order[is_assigned]), is_start, next_id
        )
        next_id += int(is_start.sum())
        pending = pieces.take(order[~is_assigned])
    if pending and is_last:
        yield _assign_sequence_positions(
            *_pack_first_fit_decreasing(pending, capacity), next_id
        )
    elif pending:
        nulls = pa.nulls(len(pending), pa.int64())
        yield pending.append_column("sequence_id", nulls).append_column("offset", nulls)


def _assign_sequence_positions(
    pieces: pa.RecordBatch, is_start: np.ndarray, first_id: int
) -> pa.RecordBatch:
    """Add sequence ids and offsets to ordered pieces. `is_start` marks where a sequence begins."""
    sequence_indices = np.cumsum(is_start) - 1
    starts = lengths_to_bounds(pieces["length"].to_numpy())[:-1]
    pieces_with_ids = pieces.append_column(
        "sequence_id", pa.array(first_id + sequence_indices)
    )
    return pieces_with_ids.append_column(
        "offset", pa.array(starts - starts[is_start][sequence_indices])
    )


def _pack_first_fit_decreasing(
    pieces: pa.RecordBatch, capacity: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Pack the final leftover pieces, longest first, each into the first sequence where it fits."""
    lengths = pieces["length"].to_numpy()
    free_space = np.full(len(lengths), capacity)
    sequence_indices = np.empty(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable"):
        sequence_indices[i] = np.argmax(free_space >= lengths[i])
        free_space[sequence_indices[i]] -= lengths[i]
    order = np.argsort(sequence_indices, kind="stable")
    return pieces.take(order), np.diff(sequence_indices[order], prepend=-1) > 0
