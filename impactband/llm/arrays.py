"""NumPy views of the Arrow batches that tasks receive: text as bytes or word ids, and lists as flat arrays."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BATCH_BYTES = 4 * 2**20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to Arrow-style offsets: the start of each list, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_start)


def chain_hash(state: np.ndarray | int, values: np.ndarray) -> np.ndarray:
    """Update 64-bit sequence hashes with one element each, using the SplitMix64 mixer. The initial state is 0."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15) + state
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


class Lists(NamedTuple):
    """Ragged array in which list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_bytes(cls, column: pa.Array, dtype: str = "u1") -> "Lists":
        """View a string or binary column without nulls as lists of ``dtype``."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_arrow(cls, column: pa.Array) -> "Lists":
        """View a numeric list column without nulls as a ragged array."""
        return cls(
            column.flatten().to_numpy(),
            lengths_to_offsets(column.value_lengths().to_numpy()),
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the parent list index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def sums(self) -> np.ndarray:
        """Return the sum of each list, or 0 for an empty list."""
        sums = np.zeros(
            len(self.offsets) - 1,
            np.float64 if self.values.dtype.kind == "f" else np.int64,
        )
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=sums.dtype
        )
        return sums

    def take(self, indices: np.ndarray) -> "Lists":
        """Return the lists at ``indices``, in the given order."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return Lists(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def where(self, mask: np.ndarray) -> "Lists":
        """Filter each list using a boolean mask over the flat values."""
        return Lists(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def appended(self, value: int) -> "Lists":
        """Return a copy with ``value`` appended to each list."""
        return Lists(
            np.insert(self.values, self.offsets[1:], value),
            self.offsets + np.arange(len(self.offsets)),
        )

    def prepended(self, value: int) -> "Lists":
        """Return a copy with ``value`` prepended to each list."""
        return Lists(
            np.insert(self.values, self.offsets[:-1], value),
            self.offsets + np.arange(len(self.offsets)),
        )

    def to_bytes(self, arrow_type: pa.DataType = pa.binary()) -> pa.Array:
        """Return a binary or string column containing the bytes of each list."""
        offsets = pa.array(self.offsets * self.values.itemsize).cast(pa.int32())
        return pa.Array.from_buffers(
            arrow_type,
            len(offsets) - 1,
            [None, offsets.buffers()[1], pa.py_buffer(self.values)],
        )


def slice_by_bytes(sizes: np.ndarray, target_bytes: int) -> Iterator[slice]:
    """Split items into contiguous slices of similar total size, each roughly ``target_bytes`` or less."""
    offsets = lengths_to_offsets(sizes)
    n_slices = max(1, -(-int(offsets[-1]) // target_bytes))
    boundaries = np.searchsorted(
        offsets, np.arange(1, n_slices) * offsets[-1] // n_slices
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(sizes)])
        if stop > start
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of ``column`` to bound the size of intermediate arrays."""
    for batch in batches:
        for chunk in slice_by_bytes(
            Lists.from_bytes(batch[column]).lengths, target_bytes
        ):
            yield batch[chunk]


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_words(texts: pa.Array) -> tuple[Lists, pa.Array]:
    """Split texts on ASCII whitespace and return each text's word ids along with the dictionary they index."""
    data, text_offsets = Lists.from_bytes(texts)
    in_word = ~is_whitespace(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    words = (
        Lists(data[in_word], lengths_to_offsets(ends - starts + 1))
        .to_bytes(pa.string())
        .dictionary_encode()
    )
    return (
        Lists(words.indices.to_numpy(), np.searchsorted(starts, text_offsets)),
        words.dictionary,
    )
