"""Binary storage for a corpus's token ids, using patched frame-of-reference (PFOR) compression.

A directory contains shard files and a Parquet `manifest` listing each shard and its global token
offset. A shard consists of a header, a document table, a block index, bit planes and exceptions,
all little-endian. The format supports random access to any range of ids.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from martwright.llm import pfor
from martwright.llm.encoding import broadcast_encoder
from martwright.llm.ragged import RaggedArray, lengths_to_bounds
from martwright.llm.tasks import select_id_and_text, iter_chunks
from martwright.operators.numbering import range_partition_by_key, with_prefix_sum
from martwright.sources.files import Folder
from martwright.sources.scratch import materialize, scratch_scope

MAGIC = b"PFORIDS1"
HEADER_DTYPE = np.dtype(
    [("magic", "S8"), ("documents", "<u8"), ("ids", "<u8"), ("high_bytes", "<u8")]
)
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])

_SHARDS_SCHEMA = "file string, n_documents bigint, n_tokens bigint, n_bytes bigint"
_MIN_DOCUMENTS_PER_TASK = 100


def write_token_files(
    docs: DataFrame,
    location: str,
    tokenizer_file: str | Path,
    end_id: int,
    *,
    shard_tokens: int = 2_000_000,
    percentile: float = 90,
) -> None:
    """Write each document's token ids, followed by `end_id`, in ascending `doc_id` order.

    `location` must be new or empty, and accessible to executors through PyArrow. Shards roll over
    at a document boundary soon after `shard_tokens` ids. Each is published only when complete and
    under a deterministic name, so task retries are idempotent. The manifest is written last.

    Null text is treated as empty and produces only `end_id`. Duplicate rows are preserved. Ties on
    `doc_id` are ordered by text, and null ids sort first. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    folder = Folder(spark, location)
    if folder.names():
        raise FileExistsError(f"{location} is not empty.")
    address = folder.uri()
    get_encoder = broadcast_encoder(spark, tokenizer_file)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (
            (chunk["doc_id"], get_encoder()(chunk["text"], end_id))
            for chunk in iter_chunks(batches)
        )
        for shard_index, (documents, ids) in enumerate(
            _iter_shards(encoded, shard_tokens)
        ):
            name = f"shard-{TaskContext.get().partitionId():07d}-{shard_index:06d}.pfor"
            content = serialise_shard(documents, ids, percentile)
            _publish(address, name, content)
            stats = {
                "n_documents": len(documents),
                "n_tokens": len(ids),
                "n_bytes": len(content),
            }
            yield pa.RecordBatch.from_pylist([{"file": name, **stats}])

    partitioned_docs = range_partition_by_key(
        select_id_and_text(docs), "doc_id", _MIN_DOCUMENTS_PER_TASK
    )
    sorted_docs = partitioned_docs.sortWithinPartitions("doc_id", "text")
    with scratch_scope():
        shards = materialize(sorted_docs.mapInArrow(write_shards, _SHARDS_SCHEMA))
        manifest = with_prefix_sum(shards, ["file"], "n_tokens", "start").rows
        manifest.write.parquet(f"{folder.location}/manifest")


def read_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per shard with `file`, `n_documents`, `n_tokens`, `n_bytes` and `start`."""
    return spark.read.schema(f"{_SHARDS_SCHEMA}, start bigint").parquet(
        f"{location.rstrip('/')}/manifest"
    )


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per document with `doc_id`, `start` (global offset), `n_tokens` and `ids`.

    `ids` is a binary column of little-endian unsigned 32-bit integers.
    """
    address = Folder(spark, location).uri()

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(address)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_file(f"{path}/{entry['file']}") as file:
                shard = ShardReader(file)
                documents = shard.documents()
                ids = RaggedArray(
                    shard.ids(0, shard.n_tokens),
                    lengths_to_bounds(documents["n_tokens"]),
                )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        documents["doc_id"].copy(), mask=~documents["has_id"]
                    ),
                    "start": entry["start"] + ids.bounds[:-1],
                    "n_tokens": ids.lengths,
                    "ids": ids.to_binary(),
                }
            )

    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = (
        read_manifest(spark, location).select("file", "start").repartition(n_partitions)
    )
    return shards.mapInArrow(
        read_shards, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def serialise_shard(documents: np.ndarray, ids: np.ndarray, percentile: float) -> bytes:
    """Serialise `DOCUMENT_DTYPE` records and their token ids into the shard format."""
    blocks = pfor.encode(ids, percentile)
    high_bytes = blocks.exceptions.dtype["high"].itemsize
    header = np.array([(MAGIC, len(documents), len(ids), high_bytes)], HEADER_DTYPE)
    return b"".join(section.tobytes() for section in (header, documents, *blocks))


class ShardReader:
    """A reader for an open shard file. Training data loaders can use it without Spark."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        magic, self.n_documents, self.n_tokens, high_bytes = self._read(
            0, HEADER_DTYPE, 0, 1
        ).item()
        if magic != MAGIC:
            raise ValueError("This is not a shard of token ids.")
        self._exception = pfor.exception_type(high_bytes)
        n_entries = -(-self.n_tokens // pfor.BLOCK_SIZE) + 1
        self._index_at = (
            HEADER_DTYPE.itemsize + self.n_documents * DOCUMENT_DTYPE.itemsize
        )
        self._planes_at = self._index_at + n_entries * pfor.INDEX_ENTRY.itemsize
        (last_entry,) = self._read(
            self._index_at, pfor.INDEX_ENTRY, n_entries - 1, n_entries
        )
        self._exceptions_at = (
            self._planes_at + int(last_entry["plane"]) * pfor.PLANE_BYTES
        )

    def documents(self) -> np.ndarray:
        """Return the `DOCUMENT_DTYPE` records in file order."""
        return self._read(HEADER_DTYPE.itemsize, DOCUMENT_DTYPE, 0, self.n_documents)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions `[start, end)`, reading only the blocks needed."""
        if not 0 <= start <= end <= self.n_tokens:
            raise IndexError(f"The shard has {self.n_tokens} ids.")
        start_block = start // pfor.BLOCK_SIZE
        end_block = -(-end // pfor.BLOCK_SIZE)
        index = self._read(self._index_at, pfor.INDEX_ENTRY, start_block, end_block + 1)
        plane_dtype = np.dtype((np.uint8, pfor.PLANE_BYTES))
        planes = self._read(
            self._planes_at, plane_dtype, *index["plane"][[0, -1]].tolist()
        )
        exception_range = index["exception"][[0, -1]].tolist()
        exceptions = self._read(self._exceptions_at, self._exception, *exception_range)
        values = pfor.decode(pfor.EncodedBlocks(index, planes, exceptions))
        return values[start - start_block * pfor.BLOCK_SIZE :][: end - start]

    def _read(
        self, section_offset: int, dtype: np.dtype, start: int, end: int
    ) -> np.ndarray:
        size = (end - start) * dtype.itemsize
        offset = section_offset + start * dtype.itemsize
        return np.frombuffer(self._file.read_at(size, offset), dtype, end - start)


def _iter_shards(
    encoded: Iterable[tuple[pa.Array, RaggedArray]], shard_tokens: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    doc_tables, token_arrays = [], []
    for doc_ids, ids in encoded:
        has_id = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        columns = [doc_ids.fill_null(0).to_numpy(), has_id, ids.lengths]
        doc_tables.append(np.rec.fromarrays(columns, DOCUMENT_DTYPE))
        token_arrays.append(ids.values)
        if sum(map(len, token_arrays)) >= shard_tokens:
            yield np.concatenate(doc_tables), np.concatenate(token_arrays)
            doc_tables, token_arrays = [], []
    if doc_tables:
        yield np.concatenate(doc_tables), np.concatenate(token_arrays)


def _publish(address: str, name: str, content: bytes) -> None:
    fs, path = FileSystem.from_uri(address)
    fs.create_dir(path)
    temp_path = f"{path}/.{uuid4().hex}.draft"
    with fs.open_output_stream(temp_path) as stream:
        stream.write(content)
    fs.move(temp_path, f"{path}/{name}")
