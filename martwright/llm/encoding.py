"""Token id encoding with the tokenizers library, cached so each distinct word is encoded once."""

from __future__ import annotations

import json
import string
from array import array
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from martwright.llm.ragged import RaggedArray, RaggedBuffer, lengths_to_bounds
from martwright.llm.tasks import broadcast_cached_factory
from martwright.llm.words import split_and_dictionary_encode, hash_spans

# Token ids are serialised as binary values of little-endian unsigned 32-bit integers.
ID_TYPE = "<u4"

# A worker clears its cache of words and token ids once it exceeds this size.
MEMO_BYTES = 64 << 20
_SLOTS = 1 << 23
_WORDS_PER_CALL = 256

# Tokenizer steps whose output is unchanged if the text is first split at word boundaries.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_BYTE_MAPPER = {"type": "ByteLevel", "add_prefix_space": False}
_SPACES, _PUNCTUATION = " \n", '.,;:!?")#$%&*'
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = b"\xc2\x80\x81\x9a"


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str | Path
) -> Callable[[], Encoder]:
    """Return a factory for each worker's cached encoder. Only the driver reads the file."""
    return broadcast_cached_factory(
        spark, partial(Encoder, Path(tokenizer_file).read_text("utf-8"))
    )


class Encoder:
    """Caching encoder that matches the library's ids for whole texts, without special tokens.

    If the tokenizer is known never to merge across word boundaries, texts are split into words
    and the ids are cached per word. Any other tokenizer receives whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _respects_word_boundaries(json.loads(tokenizer_json))
        self._forget()

    def __call__(self, texts: pa.Array, end_id: int) -> RaggedArray:
        """Return the token ids of each text, with `end_id` appended."""
        text_bytes = RaggedArray.from_binary(texts)
        is_boundary = (
            _find_word_boundaries(text_bytes.values)
            if self._may_cut
            else np.zeros(len(text_bytes.values), bool)
        )
        words, word_indices = split_and_dictionary_encode(text_bytes, is_boundary)
        ids = self._ids_of(words).take(word_indices.values)
        bounds = ids.bounds[word_indices.bounds]
        return RaggedArray(
            np.insert(ids.values, bounds[1:], end_id), bounds + np.arange(len(bounds))
        )

    def _ids_of(self, words: pa.Array) -> RaggedArray:
        if self._words.nbytes + self._ids.nbytes > MEMO_BYTES:
            self._forget()
        word_bytes = RaggedArray.from_binary(words)
        slots = hash_spans(
            word_bytes.values, word_bytes.bounds[:-1], word_bytes.bounds[1:]
        ) % len(self._entries)
        entries = self._entries[slots]
        cached_words = self._words.take(entries).to_binary()
        is_cache_miss = pc.not_equal(cached_words, words.cast(pa.binary())).to_numpy(
            zero_copy_only=False
        )
        new_words = words.filter(is_cache_miss)
        entries[is_cache_miss] = len(self._words) + np.arange(len(new_words))

        self._ids.extend(self._ask(new_words.to_numpy(zero_copy_only=False).tolist()))
        self._words.extend(RaggedArray.from_binary(new_words))
        self._entries[slots] = entries
        return self._ids.take(entries)

    def _ask(self, words: list[str]) -> RaggedArray:
        ids, counts = array("I"), []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.fromlist(encoding.ids)
            counts += np.bincount(
                np.array(encoding.word_ids, int), minlength=len(batch)
            ).tolist()
        return RaggedArray(np.array(ids, ID_TYPE), lengths_to_bounds(counts))

    def _forget(self) -> None:
        # Direct-mapped cache: a word hashes to a slot, which indexes the entry to compare it with.
        self._entries = np.zeros(_SLOTS, np.int32)
        self._words, self._ids = RaggedBuffer("u1"), RaggedBuffer(ID_TYPE)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces not preceded by whitespace and punctuation preceded by a letter."""

    def byte_mask(byte_values: bytes) -> np.ndarray:
        table = bytes(byte in byte_values for byte in range(256))
        return np.frombuffer(data.tobytes().translate(table), bool)

    may_be_space = (data <= 0x20) | (
        (data >= 0x80) & np.roll(byte_mask(_UNICODE_SPACE_BYTES), 1)
    )
    after_letter = np.roll(byte_mask(string.ascii_letters.encode()), 1)
    at_space = byte_mask(_SPACES.encode()) & ~np.roll(may_be_space, 1)
    return at_space | (byte_mask(_PUNCTUATION.encode()) & after_letter)


def _respects_word_boundaries(config: dict) -> bool:
    def get_steps(stage: str, steps_key: str) -> list[dict]:
        return (
            config[stage].get(steps_key, [config[stage]]) if config.get(stage) else []
        )

    def matches_any(step: dict, *specs: dict) -> bool:
        return any(
            all(step.get(name) == value for name, value in spec.items())
            for spec in specs
        )

    splitter, *remaining_steps = get_steps("pre_tokenizer", "pretokenizers") or [{}]
    return (
        all(
            matches_any(step, *_LOCAL_NORMALIZERS)
            for step in get_steps("normalizer", "normalizers")
        )
        and matches_any(splitter, *_WORD_SPLITTERS)
        and all(matches_any(step, _BYTE_MAPPER) for step in remaining_steps)
        and all(
            matches_any(token, {"lstrip": False, "rstrip": False, "single_word": False})
            and set(token["content"]).isdisjoint(_SPACES + _PUNCTUATION)
            for token in config.get("added_tokens", [])
        )
    )
