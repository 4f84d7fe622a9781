"""Ragged arrays stored as flat values plus offsets, for vectorized NumPy operations on a batch of texts."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, prefix_sums(lengths))

    @classmethod
    def from_arrow(cls, lists: pa.ListArray | pa.ChunkedArray) -> "Ragged":
        lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
        return cls.from_lengths(
            np.asarray(lists.flatten()), np.asarray(lists.value_lengths())
        )

    @classmethod
    def ranges(cls, starts: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Build rows of consecutive integers with the given starts and lengths."""
        offsets = prefix_sums(lengths)
        return cls(
            np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths), offsets
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    @property
    def places(self) -> np.ndarray:
        """The index of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.lengths)

    def with_values(self, values: np.ndarray) -> "Ragged":
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        return Ragged(self.values[mask], prefix_sums(mask)[self.offsets])

    def take(self, row_indices: np.ndarray) -> "Ragged":
        value_indices = Ragged.ranges(
            self.offsets[row_indices], self.lengths[row_indices]
        )
        return value_indices.with_values(self.values[value_indices.values])

    def sums(self) -> np.ndarray:
        """Sum each row of integers or booleans. Sums of hashes wrap around on int64 overflow."""
        return np.diff(prefix_sums(self.values)[self.offsets])

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )


def prefix_sums(counts: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums of ``counts``, followed by the grand total."""
    totals = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, dtype=np.int64, out=totals[1:])
    return totals


def occurrence_numbers(keys: np.ndarray) -> np.ndarray:
    """Return the number of earlier occurrences of each key."""
    order = np.argsort(keys, kind="stable")
    sorted_keys = keys[order]
    positions = np.arange(len(keys))
    is_run_start = np.diff(sorted_keys, prepend=sorted_keys[:1]) != 0
    occurrences = np.empty(len(keys), np.int64)
    occurrences[order] = positions - np.maximum.accumulate(positions * is_run_start)
    return occurrences
