"""Ragged arrays: variable-length numeric lists stored contiguously for vectorized NumPy operations on a batch."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class Ragged:
    """A flat array of values with list offsets. List ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Ragged:
        return cls(values, prefix_sums(np.asarray(lengths, np.int64)))

    @classmethod
    def ranges(cls, starts: np.ndarray | int, lengths: np.ndarray) -> Ragged:
        """Build ranges of consecutive integers with the given starts and lengths."""
        bounds = prefix_sums(np.asarray(lengths, np.int64))
        return cls(
            np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths), bounds
        )

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> Ragged:
        return cls.of_lengths(
            pc.list_flatten(lists).to_numpy(),
            pc.list_value_length(lists).fill_null(0).to_numpy(),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def holding(self, values: np.ndarray) -> Ragged:
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.bounds)

    def where(self, mask: np.ndarray) -> Ragged:
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def take(self, list_indices: np.ndarray) -> Ragged:
        starts = self.bounds[list_indices]
        positions = Ragged.ranges(starts, self.bounds[1:][list_indices] - starts)
        return positions.holding(self.values[positions.values])

    def sums(self) -> np.ndarray:
        """Sum each list of integers or booleans. Unsigned sums wrap around on overflow."""
        return np.diff(prefix_sums(self.values)[self.bounds])

    def sorted(self) -> Ragged:
        values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        return self.holding(values)

    def run_starts(self) -> np.ndarray:
        """Return a mask of the values that start a list or differ from the previous value."""
        is_start = np.ones(len(self.values) + 1, bool)
        is_start[1:-1] = self.values[1:] != self.values[:-1]
        is_start[self.bounds] = True
        return is_start[:-1]

    def distinct(self) -> Ragged:
        sorted_lists = self.sorted()
        return sorted_lists.where(sorted_lists.run_starts())

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array, reinterpreting uint64 as int64 because Spark has no unsigned types."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return self.lists_of(pa.array(values))

    def lists_of(self, items: pa.Array) -> pa.ListArray:
        """Build an Arrow list array with the same offsets from items of any type."""
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), items)


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of ``values`` with a leading zero."""
    totals = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=totals[1:])
    return totals
