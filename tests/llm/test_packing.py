"""Test that harmonic packing places each token once, packs by size class and limits padding."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from martwright.llm import packing, queries
from martwright.llm.packing import assemble_sequences, pack_documents
from martwright.llm.tables import tokenizer_file
from tests.llm.texts import EDGE_CASE_TEXTS, documents, prose
from tests.support import rows
from tests.test_task_failures import dying_once

TOKENIZER_FILENAME = "byte_bpe_50k.json"


def pack(docs, **options):
    return pack_documents(docs, tokenizer_file(TOKENIZER_FILENAME), 1, **options)


def make_docs_with_lengths(spark, lengths):
    """Create documents with exactly the given token counts, including the EOS token."""
    return documents(spark, [" a" * (length - 1) for length in lengths])


def encode_texts(texts):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(TOKENIZER_FILENAME)))
    encoded = (
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    )
    return [np.array([*ids, 1], "<u4").tobytes() for ids in encoded]


def get_validated_piece_lengths(pieces, capacity):
    """Return piece lengths per sequence, asserting pieces are contiguous and within capacity."""
    lengths_by_sequence = defaultdict(list)
    for sequence_id, offset, length in rows(pieces, "sequence_id", "offset", "length"):
        assert (
            offset == sum(lengths_by_sequence[sequence_id])
            and 0 < length <= capacity - offset
        )
        lengths_by_sequence[sequence_id].append(length)
    return sorted(lengths_by_sequence.values())


@pytest.mark.parametrize(("capacity", "slack"), [(64, 0), (100, 2), (64, 64), (1, 0)])
def test_every_token_is_packed_exactly_once(spark, monkeypatch, capacity, slack):
    monkeypatch.setattr(packing, "_FAN_IN", 2)
    rng = random.Random(2)
    texts = [*EDGE_CASE_TEXTS[:-2], *(prose(n, rng.randint(0, 60)) for n in range(400))]
    docs = dying_once(documents(spark, texts).repartition(8 if slack == 2 else 2))
    pieces = pack(docs, capacity=capacity, slack=slack)
    get_validated_piece_lengths(pieces, capacity)

    reassembled = [b""] * len(texts)
    expected = encode_texts(texts)
    for doc_id, start, length, total, ids in rows(pieces.drop("sequence_id", "offset")):
        assert (4 * start, 4 * length) == (len(reassembled[doc_id]), len(ids))
        assert 4 * total == len(expected[doc_id])
        reassembled[doc_id] += ids
    assert reassembled == expected


def test_documents_per_sequence_match_size_class(spark):
    lengths = [51, 100, *[34, 50] * 2, *[26, 30, 33] * 2, *[10] * 10]
    sequences = get_validated_piece_lengths(
        pack(make_docs_with_lengths(spark, lengths), capacity=100, slack=100), 100
    )
    assert sorted(map(len, sequences)) == [1, 1, 2, 2, 3, 3, 10]
    assert all(
        100 // length == len(sequence) for sequence in sequences for length in sequence
    )


def test_document_is_split_only_when_padding_would_exceed_slack(spark):
    pieces = pack(
        make_docs_with_lengths(spark, [200, 95, 94, 61]), capacity=100, slack=5
    )
    expected_lengths = {0: [100, 100], 1: [95], 2: [50, 33, 11], 3: [50, 11]}
    assert rows(pieces, "doc_id", "start", "length") == [
        (doc_id, *piece)
        for doc_id, lengths in expected_lengths.items()
        for piece in zip(accumulate(lengths, initial=0), lengths)
    ]


def test_remaining_partial_sequences_are_merged(spark):
    pieces = pack(
        make_docs_with_lengths(spark, [45, 30, 20, 4]), capacity=100, slack=100
    )
    assert get_validated_piece_lengths(pieces, 100) == [[45, 30, 20, 4]]


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    pieces = pack(make_docs_with_lengths(spark, [8, 7, 5, 4]), capacity=10, slack=10)
    assembled = rows(assemble_sequences(pieces, 9, 10), "n_tokens", "offsets", "ids")
    seq7, seq8, seq9 = (
        (n, offsets, np.frombuffer(ids, "<u4").tolist())
        for n, offsets, ids in assembled
    )
    assert (seq7, seq8) == (
        (7, [0], [257] * 6 + [1, 9, 9, 9]),
        (8, [0], [257] * 7 + [1]),
    )
    assert (seq9[2][seq9[1][1] - 1], seq9[2][8:]) == (1, [1, 9])


def test_query_packs_small_corpus_efficiently(spark, sample_dir):
    source = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    encoded = dict(zip(source["doc_id"], encode_texts(source["text"])))
    pieces = queries.packed_pieces(spark, sample_dir)
    for doc_id, start, length, checksum in rows(
        pieces, "doc_id", "start", "length", "ids_crc32"
    ):
        assert checksum == zlib.crc32(encoded[doc_id][4 * start : 4 * (start + length)])
    sequence_lengths = list(map(sum, get_validated_piece_lengths(pieces, 2048)))
    assert 4 * sum(sequence_lengths) == sum(map(len, encoded.values()))
    assert sum(sequence_lengths) > 0.98 * 2048 * len(sequence_lengths)
