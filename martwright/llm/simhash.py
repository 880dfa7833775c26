"""Sliding-window SimHash fingerprints and an index for Hamming radius search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from martwright.llm.ragged import RaggedArray, lengths_to_bounds

_BLOCKS, _BLOCK_VALUES = 4, 1 << 16
# Windows per chunk, sized so that their bit counts fit in the CPU cache.
_CHUNK_SIZE = 4096


def window_fingerprints(
    features: np.ndarray, window_sizes: list[int]
) -> Iterator[np.ndarray]:
    """For each window size, yield the 64-bit SimHash of the window starting at each feature hash.

    Per-bit prefix sums are computed once, with several counters packed into each machine word. A
    window's bit counts are the difference of two prefix sums, so carries between counters cancel.
    """
    counter_dtype = np.min_scalar_type(max(window_sizes, default=0))
    bits = np.unpackbits(features.view(np.uint8)).astype(counter_dtype, copy=False)
    prefix_sums = np.zeros((len(features) + 1, 8 * counter_dtype.itemsize), np.uint64)
    np.cumsum(
        bits.view(np.uint64).reshape(-1, prefix_sums.shape[1]),
        axis=0,
        out=prefix_sums[1:],
    )
    for size in window_sizes:
        fingerprints = np.empty(max(len(features) - size + 1, 0), np.uint64)
        for start in range(0, len(fingerprints), _CHUNK_SIZE):
            end = min(start + _CHUNK_SIZE, len(fingerprints))
            bit_counts = (
                prefix_sums[start + size : end + size] - prefix_sums[start:end]
            ).view(counter_dtype)
            fingerprints[start:end] = np.packbits(bit_counts > size // 2).view(
                np.uint64
            )
        yield fingerprints


class HammingIndex:
    """Multi-index hashing (Norouzi et al., 2012) over four 16-bit blocks.

    Fingerprints within `radius` differ by at most `radius // 4` bits in at least one block. Each is
    indexed under every block value within that distance, so a probe needs one lookup per block.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._prints = fingerprints
        self._radius = radius
        self._tables = []
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // _BLOCKS]
        for block in _split_into_blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            entries = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            counts = np.bincount(keys, minlength=_BLOCK_VALUES)
            self._tables.append(
                (counts > 0, RaggedArray(entries, lengths_to_bounds(counts)))
            )
        # Size probe batches to compare about a million entries, regardless of the load factor.
        self._probes_at_once = max(
            2**20 // (1 + len(fingerprints) * len(flip_masks) // _BLOCK_VALUES), 1
        )

    def near(self, probes: np.ndarray) -> np.ndarray:
        """Return distinct (probe, fingerprint) index pairs within the radius as a 2 x N array."""
        pairs = [np.empty((2, 0), np.int64)]
        for start in range(0, len(probes), self._probes_at_once):
            batch = probes[start : start + self._probes_at_once]
            for block, (is_occupied, table) in zip(
                _split_into_blocks(batch), self._tables
            ):
                hits = np.flatnonzero(is_occupied.take(block))
                candidates = table.take(block[hits])
                diff_bits = np.repeat(
                    batch[hits], candidates.lengths
                ) ^ self._prints.take(candidates.values)
                matches = np.flatnonzero(np.bitwise_count(diff_bits) <= self._radius)
                probe_indices = hits[
                    np.searchsorted(candidates.bounds, matches, "right") - 1
                ]
                pairs.append([start + probe_indices, candidates.values[matches]])
        return np.unique(np.concatenate(pairs, axis=1), axis=1)


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T
