"""Test that token counts from vectorized BPE merging exactly match SentencePiece."""

import random
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from martwright.llm import queries
from martwright.llm.tables import tokenizer_file
from martwright.llm.token_counts import WINDOW, TokenCounter, with_token_counts
from tests.llm.texts import EDGE_CASE_TEXTS, documents, prose
from tests.support import plan, rows

TOKENIZER_FILENAME = "piece_bpe_32k.model"


@cache
def both(window=WINDOW):
    model = tokenizer_file(TOKENIZER_FILENAME).read_bytes()
    return TokenCounter(model, window), SentencePieceProcessor(model_proto=model)


def assert_token_counts_match(texts, window=WINDOW):
    counter, tokenizer = both(window)
    assert counter.count(pa.array(texts)).tolist() == list(
        map(len, tokenizer.encode(texts))
    )


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.text() | st.text("ab e.-=\r\n▁é", max_size=80), min_size=1, max_size=8)
)
def test_counts_match_sentencepiece_for_arbitrary_text(texts):
    assert_token_counts_match(texts)


def test_tied_ranks_merge_left_to_right_at_every_length():
    lengths = [*range(3 * WINDOW), *range(8 * WINDOW - 3, 8 * WINDOW + 3)]
    assert_token_counts_match(
        [f"x{unit * n}y" for unit in (" ", "=", "a", "an") for n in lengths]
    )


@pytest.mark.parametrize("window", [2, 6, 16, 50, WINDOW])
def test_counts_are_independent_of_window_size(window):
    rng = random.Random(window)
    alphabets = [
        "ACGT",
        "aeinrst",
        "-=",
        " ",
        ["the", "re", "in", "ter"],
        ["*" * 9, "/", " " * 21],
    ]
    texts = [
        "".join(rng.choices(units, k=k))
        for units in alphabets
        for k in range(1, 500, 23)
    ]
    assert_token_counts_match([*texts, *filter(None, EDGE_CASE_TEXTS)], window)


def test_handles_very_long_pre_tokens():
    dna_sequence = "".join(random.Random(1).choices("acgt", k=100_000))
    assert_token_counts_match(
        [" " * 1_000_003, "x" + "=" * 300_000, "ana" * 100_000, dna_sequence]
    )


def test_handles_edge_cases_long_texts_and_token_limit(spark):
    texts = [*EDGE_CASE_TEXTS, prose(1, 30_000), "a a a", "a a a a"]
    result = with_token_counts(
        documents(spark, texts), tokenizer_file(TOKENIZER_FILENAME), limit=3
    )
    expected_counts = [len(both()[1].encode(text or "")) for text in texts]
    assert rows(result.drop("text")) == [
        (n, len((text or "").encode()), count, count > 3)
        for n, (text, count) in enumerate(zip(texts, expected_counts))
    ]


def test_query_counts_tokens_for_all_documents_in_one_pass(spark, sample_dir):
    source = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    result = queries.token_counts(spark, sample_dir)
    expected = [(row["doc_id"], len(both()[1].encode(row["text"]))) for row in source]
    assert plan(result).count(") ArrowEvalPython") == 1 and "Exchange" not in plan(
        result
    )
    assert rows(result, "doc_id", "n_tokens") == expected
