"""Patched frame-of-reference (PFOR) encoding (Zukowski et al., 2006), vectorised across blocks.

Each block stores its minimum, and each value's offset from it at a bit width that fits most offsets.
The higher bits, which only outliers have, are stored in an exception list.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from martwright.llm.ragged import lengths_to_bounds

BLOCK_SIZE = 256
PLANE_BYTES = BLOCK_SIZE // 8

# A block's minimum, and where its bit planes and exceptions start. A sentinel ends the last block.
INDEX_ENTRY = np.dtype([("base", "<u4"), ("plane", "<u4"), ("exception", "<u4")])


class EncodedBlocks(NamedTuple):
    """Encoded values. Each bit plane holds one bit of every value in a block, lowest bit first."""

    index: np.ndarray
    planes: np.ndarray
    exceptions: np.ndarray


def exception_type(high_bytes: int) -> np.dtype:
    """Return the dtype for an outlier's position in its block and its bits above the bit width."""
    return np.dtype([("place", "u1"), ("high", f"<u{high_bytes}")])


def encode(values: np.ndarray, percentile: float = 90) -> EncodedBlocks:
    """Encode uint32 values. Each block's bit width fits `percentile` percent of its values."""
    if not 0 < percentile <= 100:
        raise ValueError("The percentile must be above 0 and at most 100.")
    padding = np.repeat(values[-1:], -len(values) % BLOCK_SIZE)
    block_values = np.concatenate([values, padding]).reshape(-1, BLOCK_SIZE)
    bases = block_values.min(axis=1)
    offsets = block_values - bases[:, None]
    rank = int(np.ceil(BLOCK_SIZE * percentile / 100)) - 1
    _, bit_widths = np.frexp(np.partition(offsets, rank, axis=1)[:, rank])

    plane_starts = lengths_to_bounds(bit_widths)
    planes = np.empty((plane_starts[-1], PLANE_BYTES), np.uint8)
    for bit in range(bit_widths.max(initial=0)):
        has_bit = bit_widths > bit
        packed = np.packbits(offsets & (1 << bit) != 0, axis=1)
        planes[plane_starts[:-1][has_bit] + bit] = packed[has_bit]

    high_bits = (offsets >> bit_widths[:, None].astype(np.uint32)).ravel()
    outlier_indices = np.flatnonzero(high_bits != 0)
    high_bytes = np.min_scalar_type(high_bits.max(initial=0)).itemsize
    exceptions = np.empty(len(outlier_indices), exception_type(high_bytes))
    exceptions["place"], exceptions["high"] = (
        outlier_indices % BLOCK_SIZE,
        high_bits[outlier_indices],
    )

    index = np.zeros(len(block_values) + 1, INDEX_ENTRY)
    index["base"][:-1], index["plane"] = bases, plane_starts
    index["exception"] = np.searchsorted(
        outlier_indices, np.arange(len(index)) * BLOCK_SIZE
    )
    return EncodedBlocks(index, planes, exceptions)


def decode(blocks: EncodedBlocks) -> np.ndarray:
    """Decode consecutive blocks. The result includes any padding in the array's last block."""
    index, planes, exceptions = blocks
    bit_widths = np.diff(index["plane"])
    plane_starts = index["plane"][:-1] - index["plane"][0]
    block_values = np.zeros((len(bit_widths), BLOCK_SIZE), "<u4")
    for bit in range(bit_widths.max(initial=0)):
        has_bit = bit_widths > bit
        packed = np.zeros((len(bit_widths), PLANE_BYTES), np.uint8)
        packed[has_bit] = planes[plane_starts[has_bit] + bit]
        block_values |= np.left_shift(
            np.unpackbits(packed, axis=1), bit, dtype=np.uint32
        )

    block_indices = np.repeat(np.arange(len(bit_widths)), np.diff(index["exception"]))
    block_values[block_indices, exceptions["place"]] |= (
        exceptions["high"].astype(np.uint32) << bit_widths[block_indices]
    )
    block_values += index["base"][:-1, None]
    return block_values.ravel()
