"""A batch of sparse feature rows inside one task."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

_ROWS_PER_CHUNK = 256


@dataclass(frozen=True)
class SparseRows:
    """Row ``i`` holds the next ``lengths[i]`` of ``indices`` and ``values``."""

    lengths: np.ndarray
    indices: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def from_arrow(cls, features, width: int) -> "SparseRows":
        """Wrap an Arrow array of feature structs."""
        indices, values = features.flatten()
        return cls(
            indices.value_lengths().to_numpy(),
            indices.flatten().to_numpy(),
            values.flatten().to_numpy(),
            width,
        )

    @classmethod
    def stacked(cls, parts: Sequence["SparseRows"]) -> "SparseRows":
        """The rows of all ``parts``, one below the other."""
        arrays = (
            np.concatenate([getattr(part, name) for part in parts])
            for name in ("lengths", "indices", "values")
        )
        return cls(*arrays, parts[0].width)

    def __len__(self) -> int:
        return len(self.lengths)

    def row_numbers(self) -> np.ndarray:
        """The row of every stored value."""
        return np.repeat(np.arange(len(self), dtype=np.int32), self.lengths)

    def select(self, columns: np.ndarray) -> "SparseRows":
        """Only the rising ``columns``, numbered from 0 again."""
        if len(columns) == self.width:
            return self
        renumbered = np.full(self.width, -1, dtype=np.int32)
        renumbered[columns] = np.arange(len(columns))
        indices = renumbered[self.indices]
        kept = np.flatnonzero(indices >= 0)
        lengths = np.diff(np.searchsorted(kept, np.cumsum(self.lengths)), prepend=0)
        narrow = indices[kept].astype(np.min_scalar_type(len(columns)))
        return SparseRows(lengths, narrow, self.values[kept], len(columns))

    def where(self, is_kept: np.ndarray) -> "SparseRows":
        """Only the rows that ``is_kept`` marks."""
        stored = np.repeat(is_kept, self.lengths)
        return SparseRows(
            self.lengths[is_kept], self.indices[stored], self.values[stored], self.width
        )

    def cells(self, is_kept: np.ndarray) -> "SparseRows":
        """All rows with only the stored values that ``is_kept`` marks."""
        kept = np.flatnonzero(is_kept)
        lengths = np.diff(np.searchsorted(kept, np.cumsum(self.lengths)), prepend=0)
        return SparseRows(lengths, self.indices[kept], self.values[kept], self.width)

    def dense(self) -> np.ndarray:
        """The rows as an ordinary matrix."""
        matrix = np.zeros((len(self), self.width))
        matrix[self.row_numbers(), self.indices] = self.values
        return matrix

    def dense_pieces(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """A few hundred rows at a time, the columns that those use, and their values as a small matrix."""
        row_numbers = self.row_numbers()
        starts = np.append(0, np.cumsum(self.lengths))
        for first in range(0, len(self), _ROWS_PER_CHUNK):
            end = min(first + _ROWS_PER_CHUNK, len(self))
            stored = slice(starts[first], starts[end])
            indices = self.indices[stored].astype(np.intp)
            is_used = np.bincount(indices, minlength=self.width) > 0
            piece = np.zeros((end - first, is_used.sum()), dtype=np.float32)
            cells = (row_numbers[stored] - first) * piece.shape[1] + (
                np.cumsum(is_used) - 1
            ).take(indices)
            piece.ravel()[cells] = self.values[stored]
            yield slice(first, end), np.flatnonzero(is_used), piece

    def row_sums(self, weights: np.ndarray) -> np.ndarray:
        """``weights @ X.T``: for each line of column weights, every row's weighted sum."""
        sums = np.zeros((len(weights), len(self)))
        filled = self.lengths > 0
        starts = (np.cumsum(self.lengths) - self.lengths)[filled]
        indices = self.indices.astype(np.intp)
        for line, column_weights in zip(sums, weights):
            terms = column_weights.take(indices, mode="wrap")
            terms *= self.values
            line[filled] = np.add.reduceat(terms, starts)
        return sums

    def column_sums(self, weights: np.ndarray) -> np.ndarray:
        """``weights @ X``: for each line of row weights, every column's weighted sum."""
        sums = np.zeros((len(weights), self.width))
        indices = self.indices.astype(np.intp)
        for line, row_weights in zip(sums, weights):
            terms = np.repeat(row_weights, self.lengths)
            terms *= self.values
            line[:] = np.bincount(indices, terms, self.width)
        return sums


def log_softmax(margins: np.ndarray) -> np.ndarray:
    """Log probabilities from margins that have one line per class."""
    shifted = margins - margins.max(axis=0)
    return shifted - np.log(np.exp(shifted).sum(axis=0))


def softmax(margins: np.ndarray) -> np.ndarray:
    """Probabilities from margins that have one line per class."""
    return np.exp(log_softmax(margins))
