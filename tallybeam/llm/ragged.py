"""Ragged arrays: variable-length rows stored in one flat array, matching Arrow's string and list layout."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. The offsets run from 0 to ``len(values)``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Ragged:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def ranges(cls, starts: np.ndarray | int, lengths: np.ndarray) -> Ragged:
        """Build one row of consecutive integers for each start and length."""
        shifts = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
        return cls.of_lengths(np.arange(len(shifts)) + shifts, lengths)

    @classmethod
    def of_bytes(cls, column: pa.Array) -> Ragged:
        """Return a zero-copy view of the bytes of an Arrow string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    @property
    def firsts(self) -> np.ndarray:
        """The start offset of each non-empty row."""
        return self.offsets[:-1][self.lengths > 0]

    def like(self, values: np.ndarray) -> Ragged:
        """Return a ragged array with the given values and the same offsets."""
        return Ragged(values, self.offsets)

    def take(self, rows: np.ndarray) -> Ragged:
        indices = Ragged.ranges(self.offsets[rows], self.lengths[rows])
        return indices.like(self.values[indices.values])

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter the values by ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def reduce(self, ufunc: np.ufunc, fill_value: float = 0) -> np.ndarray:
        """Reduce each row with ``ufunc``, such as ``np.add``. Empty rows yield ``fill_value``."""
        result = np.full(
            (len(self), *self.values.shape[1:]), fill_value, self.values.dtype
        )
        result[self.lengths > 0] = ufunc.reduceat(self.values, self.firsts, axis=0)
        return result

    def mean(self) -> np.ndarray:
        return (
            self.reduce(np.add).T
            / np.maximum(self.lengths, 1).astype(self.values.dtype)
        ).T

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array containing the raw bytes of each row."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets, pa.py_buffer(self.values)]
        )

    def to_texts(self) -> pa.Array:
        return self.to_binary().view(pa.string())
