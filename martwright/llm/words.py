"""Vectorized extraction and hashing of words, shingles and pre-tokens for batches of texts."""

from __future__ import annotations

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from martwright.llm.ragged import RaggedArray, lengths_to_bounds, concat_ranges

# SplitMix64 constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIXERS = ((30, np.uint64(0xBF58476D1CE4E5B9)), (27, np.uint64(0x94D049BB133111EB)))

# Kana and CJK ideographs are written without spaces, so each character counts as a word.
_UNSPACED_FIRST, _UNSPACED_LAST = 0x3040, 0x9FFF


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = values + _GOLDEN_GAMMA
    for shift, multiplier in _MIXERS:
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def code_points(texts: pa.Array) -> RaggedArray:
    """Return the Unicode code points of each text."""
    joined = str(RaggedArray.from_binary(texts).values, "utf-8")
    lengths = pc.utf8_length(texts).fill_null(0).to_numpy()
    return RaggedArray(
        np.frombuffer(joined.encode("utf-32-le"), "<u4"), lengths_to_bounds(lengths)
    )


class Words(NamedTuple):
    """A tokenized batch: word `hashes` per text, and word offsets into the case-folded `texts`."""

    hashes: RaggedArray
    texts: RaggedArray
    starts: np.ndarray
    ends: np.ndarray


class WordTokenizer:
    """A case-insensitive tokenizer matching runs of a regex character class, such as `\\p{L}`."""

    def __init__(self, char_class: str) -> None:
        all_code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
        all_chars = all_code_points.tobytes().decode("utf-32-le", "surrogatepass")
        self._folded = np.zeros_like(all_code_points)
        for run in regex.finditer(f"[{char_class}]+", all_chars):
            self._folded[run.start() : run.end()] = all_code_points[
                run.start() : run.end()
            ]
        for upper_match in regex.finditer(
            rf"(?=[{char_class}])[\p{{Lu}}\p{{Lt}}]", all_chars
        ):
            self._folded[upper_match.start()] = ord(upper_match[0].lower()[0])

    def __call__(self, texts: pa.Array) -> Words:
        chars = code_points(texts)
        folded = self._folded.take(chars.values)
        cjk_positions = np.flatnonzero(
            (folded >= _UNSPACED_FIRST) & (folded <= _UNSPACED_LAST)
        )
        starts, ends = _find_spans(
            folded != 0,
            np.concatenate([chars.bounds, cjk_positions, cjk_positions + 1]),
        )
        hashes = hash_spans(folded.view(np.uint8), 4 * starts, 4 * ends)
        hashes_by_text = RaggedArray(hashes, np.searchsorted(starts, chars.bounds))
        return Words(hashes_by_text, RaggedArray(folded, chars.bounds), starts, ends)


def hash_whitespace_tokens(texts: pa.Array) -> RaggedArray:
    """Split each text on ASCII whitespace, lowercase A-Z, and return the token hashes."""
    text_bytes = RaggedArray.from_binary(texts)
    data = text_bytes.values
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_upper = (data >= ord("A")) & (data <= ord("Z"))
    starts, ends = _find_spans(~is_space, text_bytes.bounds)
    hashes = hash_spans(data | (is_upper.view(np.uint8) << 5), starts, ends)
    return RaggedArray(hashes, np.searchsorted(starts, text_bytes.bounds))


def pad_words(words: RaggedArray, width: int) -> RaggedArray:
    """Right-pad each non-empty row with zeros to at least `width` words."""
    pad_lengths = np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0)
    values = np.insert(words.values, np.repeat(words.bounds[1:], pad_lengths), 0)
    return RaggedArray(values, lengths_to_bounds(words.lengths + pad_lengths))


def hash_ngrams(words: np.ndarray, width: int) -> np.ndarray:
    """Hash every complete n-gram of `width` consecutive words."""
    count = max(len(words) - width + 1, 0)
    hashes = words[:count].copy()
    for offset in range(1, width):
        hashes *= _GOLDEN_GAMMA
        hashes += words[offset : offset + count]
    return mix64(hashes)


def hash_shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each text's `width`-word shingles. A shorter, non-empty text produces one shingle."""
    words = pad_words(words, width)
    counts = np.maximum(words.lengths - width + 1, 0)
    hashes = hash_ngrams(words.values, width)
    return RaggedArray(
        hashes[concat_ranges(words.bounds[:-1], counts)], lengths_to_bounds(counts)
    )


def split_and_dictionary_encode(
    text_bytes: RaggedArray, split_before: np.ndarray
) -> tuple[pa.Array, RaggedArray]:
    """Split UTF-8 texts before marked bytes. Return the distinct pieces and each text's indices."""
    is_boundary = np.append(split_before, True)
    is_boundary[text_bytes.bounds] = True
    split_points = np.flatnonzero(is_boundary)
    encoded = (
        RaggedArray(text_bytes.values, split_points).to_binary().dictionary_encode()
    )
    indices_by_text = RaggedArray(
        encoded.indices.to_numpy(), np.searchsorted(split_points, text_bytes.bounds)
    )
    return encoded.dictionary.cast(pa.string()), indices_by_text


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    n_loads = (lengths + 7) >> 3
    offsets = concat_ranges(0, n_loads) << 3
    remaining_bytes = (np.repeat(lengths, n_loads) - offsets).view(np.uint64)
    blocks = uint64_view[np.repeat(starts, n_loads) + offsets] << (
        64 - 8 * np.minimum(remaining_bytes, 8)
    )
    prefix_sums = np.cumsum(mix64(mix64(blocks) + remaining_bytes))
    return np.diff(
        prefix_sums[lengths_to_bounds(n_loads)[1:] - 1], prepend=np.uint64(0)
    )


def _find_spans(
    mask: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of runs of true values in `mask`, split at `boundaries`."""
    is_continuation = np.zeros(len(mask) + 1, bool)
    is_continuation[1:-1] = mask[1:] & mask[:-1]
    is_continuation[boundaries] = False
    return (
        np.flatnonzero(mask & ~is_continuation[:-1]),
        np.flatnonzero(mask & ~is_continuation[1:]) + 1,
    )
