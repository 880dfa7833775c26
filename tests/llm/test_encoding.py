"""Test that per-word encoding matches the token IDs that `tokenizers` produces for full texts."""

import json
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from martwright.llm import encoding
from martwright.llm.encoding import Encoder
from martwright.llm.tables import tokenizer_file
from tests.llm.texts import EDGE_CASE_TEXTS, prose

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
FRAGMENTS = [*" \n\t\xa0 　\x85\x1c.,'!|aAsé1ßΣ́漢", "'ll", "<|endoftext|>", "\r\n"]


@cache
def both(name):
    definition = tokenizer_file(name).read_text("utf-8")
    return Encoder(definition), Tokenizer.from_str(definition)


def assert_encodings_match(encoder, tokenizer, texts):
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert [ids.tolist() for ids in encoder(pa.array(texts), 7)] == expected


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_matches_reference_tokenizer_on_arbitrary_text(name, texts):
    assert_encodings_match(*both(name), texts)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_cache_overflow_and_collisions_do_not_affect_encoding(name, monkeypatch):
    monkeypatch.setattr(encoding, "MEMO_BYTES", 20_000)
    monkeypatch.setattr(encoding, "_SLOTS", 50)
    encoder = Encoder(tokenizer_file(name).read_text("utf-8"))
    for seed in range(6):
        assert_encodings_match(
            encoder, both(name)[1], [prose(seed % 2, 300), *EDGE_CASE_TEXTS[1:]]
        )


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    definition = json.loads(tokenizer_file(TOKENIZER_FILES[0]).read_text("utf-8"))
    definition["pre_tokenizer"]["add_prefix_space"] = True
    modified_json = json.dumps(definition)
    assert_encodings_match(
        Encoder(modified_json),
        Tokenizer.from_str(modified_json),
        ["Yes, no.\nMaybe", ""],
    )
