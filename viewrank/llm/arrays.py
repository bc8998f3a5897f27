"""Ragged arrays backed by flat NumPy arrays, for vectorized processing of document batches."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Ragged(NamedTuple):
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def from_lists(cls, lists: pa.Array) -> "Ragged":
        """Build from an Arrow list array. Null lists become empty rows."""
        return cls.from_lengths(
            lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()
        )

    @classmethod
    def from_bytes(cls, strings: pa.Array) -> "Ragged":
        """Build from the bytes of an Arrow string or binary array. Nulls become empty rows."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths())

    def rows(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def ended_by(self, value: int) -> "Ragged":
        """Return a copy with ``value`` appended to each row."""
        return Ragged.from_lengths(
            np.insert(self.values, self.offsets[1:], value), self.lengths() + 1
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values within each row by a boolean ``mask``."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def row_sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` by row. ``terms`` must have one element per value."""
        sums = np.zeros(len(self.offsets) - 1)
        non_empty = self.lengths() > 0
        sums[non_empty] = np.add.reduceat(
            terms, self.offsets[:-1][non_empty], dtype=np.float64
        )
        return sums

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Return the raw bytes of each row as an Arrow binary array."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32())
        buffers = [
            None,
            offsets.buffers()[1],
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ragged_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> Ragged:
    """Build one row of ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return Ragged(
        np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1]), offsets
    )


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values bijectively, using the SplitMix64 finalizer constants."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one record batch per group from batches sorted by an integer ``key``.

    For many small groups this is far cheaper than ``applyInArrow``, which opens a stream per group.
    """
    buffered, current_key = [], None
    for batch in batches:
        keys = batch[key].to_numpy()
        for start, end in pairwise(run_bounds(keys).tolist()):
            if buffered and keys[start] != current_key:
                yield pa.concat_batches(buffered)
                buffered = []
            buffered.append(batch.slice(start, end - start))
            current_key = keys[start]
    if buffered:
        yield pa.concat_batches(buffered)
