"""Variable-length rows stored as flat values and offsets, for vectorized batch processing."""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


class RaggedArray:
    """An array of variable-length rows, where row `i` is `values[bounds[i]:bounds[i + 1]]`."""

    def __init__(self, values: np.ndarray, bounds: np.ndarray) -> None:
        self.values = values
        self.bounds = bounds

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: str = "u1"
    ) -> RaggedArray:
        """Reinterpret a string or binary column as `dtype` values. Nulls become empty rows."""
        array = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        if len(array) == 0:
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array containing the bytes of each row."""
        offsets = self.bounds.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Return the rows at `indices`, in that order."""
        starts = self.bounds[indices]
        lengths = self.bounds[1:][indices] - starts
        return RaggedArray(
            self.values[concat_ranges(starts, lengths)], lengths_to_bounds(lengths)
        )

    def sums(self) -> np.ndarray:
        """Return the sum of each row, or zero for an empty row."""
        totals = np.zeros((len(self), *self.values.shape[1:]), self.values.dtype)
        is_nonempty = self.lengths > 0
        totals[is_nonempty] = np.add.reduceat(
            self.values, self.bounds[:-1][is_nonempty]
        )
        return totals


class RaggedBuffer:
    """A ragged array that grows in place to avoid a second copy. Starts with one empty row."""

    def __init__(self, dtype: str) -> None:
        self._dtype = dtype
        self._values = bytearray()
        self._bounds = array("q", [0, 0])

    def __len__(self) -> int:
        return len(self._bounds) - 1

    @property
    def nbytes(self) -> int:
        """The size of the values and offsets in bytes."""
        return len(self._values) + self._bounds.itemsize * len(self._bounds)

    def extend(self, rows: RaggedArray) -> None:
        """Append `rows` to the buffer."""
        self._values += rows.values.tobytes()
        self._bounds.frombytes((self._bounds[-1] + rows.bounds[1:]).tobytes())

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Return a copy of the rows at `indices`."""
        values = np.frombuffer(self._values, self._dtype)
        return RaggedArray(values, np.frombuffer(self._bounds, np.int64)).take(indices)


def lengths_to_bounds(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert row lengths to cumulative offsets, starting at zero."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:], dtype=np.int64)
    return bounds


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start
