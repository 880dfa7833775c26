"""Round-trip tests for patched frame-of-reference (PFOR) blocks and token files."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from martwright.llm import pfor, queries, token_files
from martwright.llm.tables import tokenizer_file
from martwright.llm.token_files import (
    ShardReader,
    read_manifest,
    read_token_files,
    write_token_files,
)
from tests.llm.texts import documents, make_edge_case_rows, prose
from tests.support import rows

TOKENIZER_FILENAME = "word_bpe_49k.json"


def build_expected_rows(records):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(TOKENIZER_FILENAME)))
    ordered = sorted(
        records, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    )
    encoded = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in ordered
    ]
    starts = accumulate(map(len, encoded), initial=0)
    return [
        (start, doc_id, len(ids), np.array(ids, "<u4").tobytes())
        for start, (doc_id, _), ids in zip(starts, ordered, encoded)
    ]


def read_token_rows(spark, folder):
    return rows(
        read_token_files(spark, str(folder)), "start", "doc_id", "n_tokens", "ids"
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2**32 - 1) | st.integers(1000, 1020), max_size=40),
    st.integers(1, 30),
    st.sampled_from([1, 50, 90, 100]),
)
def test_pfor_round_trips_arbitrary_values(values, repeats, percentile):
    input_values = np.array(values * repeats, "<u4")
    decoded = pfor.decode(pfor.encode(input_values, percentile))
    assert decoded[: len(input_values)].tolist() == input_values.tolist()


def test_block_stores_minimum_narrow_bit_width_and_outliers_as_exceptions():
    values = np.concatenate([1000 + np.arange(256) % 8, np.full(256, 5)]).astype("<u4")
    values[[3, 200]] = [1000 + 8 * 5 + 3, 1000 + 8 * 70_000]
    index, planes, exceptions = pfor.encode(values)
    assert index.tolist() == [(1000, 0, 0), (5, 3, 2), (0, 3, 2)]
    assert (planes.shape, exceptions.tolist()) == ((3, 32), [(3, 5), (200, 70_000)])


def test_shard_supports_range_reads_via_block_index():
    rng = np.random.default_rng(1)
    ids = np.minimum(rng.zipf(1.3, 3000), 2**32 - 1).astype("<u4")
    doc_table = np.array([(9, True, 3000)], token_files.DOCUMENT_DTYPE)
    shard = ShardReader(
        pa.BufferReader(token_files.serialise_shard(doc_table, ids, 90))
    )
    for start, end in [
        (0, 0),
        (0, 3000),
        (255, 257),
        (256, 512),
        (1234, 2999),
        (3000, 3000),
    ]:
        assert shard.ids(start, end).tolist() == ids[start:end].tolist()
    with pytest.raises(IndexError):
        shard.ids(0, 3001)
    with pytest.raises(ValueError, match="not a shard"):
        ShardReader(pa.BufferReader(bytes(100)))


def test_edge_case_rows_round_trip_in_order_across_shards(
    spark, tmp_path, as_if_large, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    records = [
        *((n * 7919 % 1000 + 100, prose(n, n)) for n in range(120)),
        *make_edge_case_rows(),
    ]
    output_dir = tmp_path / "a folder"
    write_token_files(
        documents(spark, records),
        str(output_dir),
        tokenizer_file(TOKENIZER_FILENAME),
        2,
        shard_tokens=500,
    )
    assert read_token_rows(spark, output_dir) == build_expected_rows(records)

    manifest = rows(
        read_manifest(spark, str(output_dir)), "file", "n_bytes", "n_tokens"
    )
    shard_files = sorted(
        (file.name, file.stat().st_size) for file in output_dir.glob("*.pfor")
    )
    assert len(manifest) > 8 and [entry[:2] for entry in manifest] == shard_files
    assert sum(size for _, size, _ in manifest) < 2.2 * sum(
        tokens for _, _, tokens in manifest
    )


def test_write_is_idempotent_on_task_retry(spark, tmp_path, as_if_large, monkeypatch):
    original_publish = token_files._publish

    def publish_then_fail_once(*args):
        original_publish(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("The executor is gone.")

    monkeypatch.setattr(token_files, "_publish", publish_then_fail_once)
    records = [(n, prose(n, 20)) for n in range(40)]
    write_token_files(
        documents(spark, records), str(tmp_path), tokenizer_file(TOKENIZER_FILENAME), 2
    )
    assert read_token_rows(spark, tmp_path) == build_expected_rows(records)


def test_rejects_non_empty_output_folder(spark, tmp_path):
    (tmp_path / "kept.txt").touch()
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, ["a"]),
            str(tmp_path),
            tokenizer_file(TOKENIZER_FILENAME),
            2,
        )


def test_query_round_trips_every_document(spark, sample_dir):
    source = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    expected = build_expected_rows([(row["doc_id"], row["text"]) for row in source])
    assert rows(queries.stored_token_ids(spark, sample_dir)) == [
        (doc_id, start, count, zlib.crc32(ids))
        for start, doc_id, count, ids in expected
    ]
