"""Feature batch layouts optimized for the two matrix products that a linear fit computes in every pass.

A *table* is a dense matrix with one row per column or row of the batch, plus a trailing row of zeros for padding. Its
columns hold the values for all models, so a single scan of the batch serves every model.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from impactband.features.pieces import (
    TokenWeighting,
    dictionary_encode_tokens,
    count_features,
)
from impactband.models.matrix import SparseRows

# Cells per group, chosen so that the gathered values fit in the CPU cache.
_GROUP_CELLS = 16_384

# Relative tolerance within which differences are treated as rounding error.
_ROUNDING_TOLERANCE = 1e-15

# Rows are stored as a dense matrix if the fraction of nonzero entries exceeds this.
_DENSITY_THRESHOLD = 1 / 8

# Token sums are converted to dense form this many columns at a time.
_COLUMNS_PER_CHUNK = 16


class _Lists(NamedTuple):
    """One index list per ID in ``owners``. Each matrix in ``groups`` holds similar-length lists as padded columns."""

    owners: np.ndarray
    groups: list[np.ndarray]
    padding: int

    @classmethod
    def of(cls, lengths: np.ndarray, indices: np.ndarray, padding: int) -> "_Lists":
        """Split ``indices`` into consecutive lists of the given ``lengths``. All indices must be below ``padding``."""
        list_ids = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
        starts = (np.cumsum(lengths) - lengths)[list_ids]
        sizes = lengths[list_ids]
        padded = np.append(indices, padding).astype(np.min_scalar_type(padding))
        neg_sizes = -sizes
        groups, start = [], 0
        while start < len(list_ids):
            max_length = sizes[start]
            end = min(
                start + max(1, _GROUP_CELLS // max_length),
                np.searchsorted(neg_sizes, -(max_length * 7 // 8)),
            )
            positions = np.arange(max_length)[:, None]
            groups.append(
                padded[
                    np.where(
                        positions < sizes[start:end], starts[start:end] + positions, -1
                    )
                ]
            )
            start = end
        return cls(list_ids.astype(np.min_scalar_type(len(lengths))), groups, padding)

    def add_sums(self, table: np.ndarray, totals: np.ndarray) -> None:
        """Sum the rows of ``table`` indexed by each list and add the result to that list's row of ``totals``."""
        if not self.groups:
            return
        ones = np.ones(len(self.groups[0]))
        list_sums = [
            ones[: len(group)] @ table.take(group, axis=0).reshape(len(group), -1)
            for group in self.groups
        ]
        sums = totals.take(self.owners, axis=0) + np.concatenate(list_sums).reshape(
            len(self.owners), -1
        )
        row_dtype = np.dtype((np.void, totals[0].nbytes))
        totals.view(row_dtype).put(self.owners, sums.view(row_dtype))

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Flatten the lists into parallel arrays of list IDs and indices."""
        list_ids = [self.owners[:0]]
        indices = [self.owners[:0]]
        start = 0
        for group in self.groups:
            is_valid = group != self.padding
            list_ids.append(
                np.broadcast_to(
                    self.owners[start : start + group.shape[1]], group.shape
                )[is_valid]
            )
            indices.append(group[is_valid])
            start += group.shape[1]
        return np.concatenate(list_ids), np.concatenate(indices)

    def in_order(self, n_lists: int) -> pa.ListArray:
        """Return all lists ordered by ID, including empty ones."""
        list_ids, indices = self.pairs()
        offsets = np.append(0, np.cumsum(np.bincount(list_ids, minlength=n_lists)))
        return pa.ListArray.from_arrays(
            offsets, indices[np.argsort(list_ids, kind="stable")].astype(np.int32)
        )


@dataclass(frozen=True)
class PatternRows:
    """Sparse rows whose nonzero values mostly equal the row minimum, as with indicators and terms that occur once.

    Those entries are stored as a sparsity pattern with one value per row in ``scales``. All others are in ``rest``.
    """

    scales: np.ndarray
    by_row: _Lists
    by_column: _Lists
    rest: SparseRows

    @classmethod
    def of(cls, rows: SparseRows) -> "PatternRows":
        rows = rows.cells(rows.values != 0)
        scales = np.zeros(len(rows))
        is_nonempty = rows.lengths > 0
        scales[is_nonempty] = np.minimum.reduceat(
            rows.values, (np.cumsum(rows.lengths) - rows.lengths)[is_nonempty]
        )
        is_row_min = rows.values <= np.repeat(
            scales + _ROUNDING_TOLERANCE * np.abs(scales), rows.lengths
        )
        pattern = rows.cells(is_row_min)
        return cls.listing(
            scales, pattern.lengths, pattern.indices, rows.cells(~is_row_min)
        )

    @classmethod
    def listing(
        cls,
        scales: np.ndarray,
        lengths: np.ndarray,
        columns: np.ndarray,
        rest: SparseRows,
    ) -> "PatternRows":
        """Build row ``i`` as row ``i`` of ``rest`` plus ``scales[i]`` at the next ``lengths[i]`` of ``columns``."""
        columns = columns.astype(np.min_scalar_type(rest.width), copy=False)
        row_indices = np.arange(len(rest), dtype=np.int32).repeat(lengths)[
            np.argsort(columns, kind="stable")
        ]
        by_column = _Lists.of(
            np.bincount(columns, minlength=rest.width), row_indices, len(rest)
        )
        return cls(scales, _Lists.of(lengths, columns, rest.width), by_column, rest)

    @classmethod
    def of_lists(
        cls, scales: np.ndarray, column_lists: pa.ListArray, width: int
    ) -> "PatternRows":
        """Build rows from lists of column indices. Each occurrence of a column adds the row's scale to it."""
        rest = SparseRows(
            np.zeros(len(column_lists), np.uint8),
            np.zeros(0, np.int32),
            np.zeros(0),
            width,
        )
        return cls.listing(
            scales,
            column_lists.value_lengths().to_numpy(),
            column_lists.flatten().to_numpy(),
            rest,
        )

    def row_sums(self, table: np.ndarray) -> np.ndarray:
        """Return ``X @ table``."""
        sums = np.zeros((len(self.scales), table.shape[1]))
        self.by_row.add_sums(table, sums)
        sums *= self.scales[:, None]
        return sums + self.rest.row_sums(table.T).T if len(self.rest.values) else sums

    def add_column_sums(self, table: np.ndarray, totals: np.ndarray) -> None:
        """Add ``X.T @ table`` to the table ``totals`` in place."""
        self.by_column.add_sums(table * np.append(self.scales, 0)[:, None], totals)
        if len(self.rest.values):
            totals[:-1] += self.rest.column_sums(table[:-1].T).T

    def power_sums(self) -> np.ndarray:
        """Return the nonzero count, sum and sum of squares of each column."""
        _, columns, values = self._cells()
        return np.array(
            [np.bincount(columns, values**power, self.rest.width) for power in range(3)]
        )

    def dense(self, columns: np.ndarray, rows: slice = slice(None)) -> np.ndarray:
        """Return ``columns`` (which must be sorted) of a contiguous slice of ``rows`` as a dense matrix."""
        start, end, _ = rows.indices(len(self.scales))
        matrix = np.zeros((end - start, len(columns)))
        if len(columns):
            row_indices, col_indices, values = self._cells()
            mask = (
                np.isin(col_indices, columns)
                & (row_indices >= start)
                & (row_indices < end)
            )
            matrix[
                row_indices[mask] - start, np.searchsorted(columns, col_indices[mask])
            ] = values[mask]
        return matrix

    def _cells(self) -> list[np.ndarray]:
        (rows, columns), rest = self.by_row.pairs(), self.rest
        parts = (
            (rows, rest.row_numbers()),
            (columns, rest.indices),
            (self.scales[rows], rest.values),
        )
        return [np.concatenate(part) for part in parts]


@dataclass(frozen=True)
class PiecedRows:
    """Rows factorized over shared tokens as ``holdings @ contents - excess``. Same interface as :class:`PatternRows`.

    A title has about ten words but two hundred character n-grams, so summing each word's n-grams once saves most of the
    work. ``excess`` corrects for the few terms repeated within a title, whose weight is sublinear in their count.
    """

    holdings: PatternRows
    contents: PatternRows
    excess: PatternRows
    strength: Callable[[np.ndarray], np.ndarray]

    @classmethod
    def of(
        cls, tokens: pa.ListArray, weighting: TokenWeighting, units: np.ndarray
    ) -> "PiecedRows":
        """Build rows from ``tokens`` with the column weights ``units`` factored out, never materializing the matrix."""
        token_ids, unique_tokens = dictionary_encode_tokens(tokens)
        token_features = weighting.positions(unique_tokens)
        scales = []
        excess = []
        for n_rows, rows, columns, counts in count_features(
            token_ids, token_features, len(units)
        ):
            tf_weights = weighting.strength(counts)
            repeated = np.flatnonzero(counts > 1)
            norms = np.sqrt(
                np.bincount(rows, np.square(tf_weights * units[columns]), n_rows)
            )
            scales.append(np.divide(1, norms, out=np.zeros(n_rows), where=norms > 0))
            values = (counts[repeated] - tf_weights[repeated]) * scales[-1][
                rows[repeated]
            ]
            lengths = np.bincount(rows[repeated], minlength=n_rows)
            excess.append(SparseRows(lengths, columns[repeated], values, len(units)))
        return cls(
            PatternRows.of_lists(
                np.concatenate(scales), token_ids, len(token_features)
            ),
            PatternRows.of_lists(
                np.ones(len(token_features)), token_features, len(units)
            ),
            PatternRows.of(SparseRows.stacked(excess)),
            weighting.strength,
        )

    def row_sums(self, table: np.ndarray) -> np.ndarray:
        token_sums = np.vstack([self.contents.row_sums(table), table[-1]])
        return self.holdings.row_sums(token_sums) - self.excess.row_sums(table)

    def add_column_sums(self, table: np.ndarray, totals: np.ndarray) -> None:
        token_sums = np.zeros((len(self.contents.scales) + 1, table.shape[1]))
        self.holdings.add_column_sums(table, token_sums)
        self.contents.add_column_sums(token_sums, totals)
        self.excess.add_column_sums(-table, totals)

    def power_sums(self) -> np.ndarray:
        token_ids, token_features = (
            part.by_row.in_order(len(part.scales))
            for part in (self.holdings, self.contents)
        )
        sums = np.zeros((3, self.excess.rest.width))
        row_offset = 0
        for n_rows, rows, columns, counts in count_features(
            token_ids, token_features, sums.shape[1]
        ):
            values = self.holdings.scales[row_offset + rows] * self.strength(counts)
            for power_sum, terms in zip(sums, (1.0, values, values * values)):
                np.add.at(power_sum, columns, terms)
            row_offset += n_rows
        return sums

    def dense(self, columns: np.ndarray, rows: slice = slice(None)) -> np.ndarray:
        chunks = [np.zeros((len(self.holdings.scales), 0))[rows]]
        col_indices = np.arange(self.excess.rest.width + 1)
        for start in range(0, len(columns), _COLUMNS_PER_CHUNK):
            one_hot = (
                col_indices[:, None] == columns[start : start + _COLUMNS_PER_CHUNK]
            )
            chunks.append(self.row_sums(one_hot.astype(float))[rows].copy())
        return np.hstack(chunks)


@dataclass(frozen=True)
class DenseRows:
    """Rows stored as a dense matrix, in float32 when that is lossless. Same interface as :class:`PatternRows`."""

    values: np.ndarray

    @classmethod
    def of(cls, rows: SparseRows) -> "DenseRows":
        values = rows.dense()
        downcast = values.astype(np.float32)
        return cls(downcast if (downcast == values).all() else values)

    def row_sums(self, table: np.ndarray) -> np.ndarray:
        return np.vstack([self.values[chunk] @ table[:-1] for chunk in self._pieces()])

    def add_column_sums(self, table: np.ndarray, totals: np.ndarray) -> None:
        totals[:-1] += sum(
            table[:-1][chunk].T @ self.values[chunk] for chunk in self._pieces()
        ).T

    def power_sums(self) -> np.ndarray:
        values = self.values.astype(np.float64)
        return np.array(
            [
                np.count_nonzero(values, axis=0),
                values.sum(axis=0),
                np.square(values).sum(axis=0),
            ]
        )

    def dense(self, columns: np.ndarray, rows: slice = slice(None)) -> np.ndarray:
        return self.values[rows, columns].astype(np.float64)

    def _pieces(self) -> list[slice]:
        chunk_size = max(1, 4 * _GROUP_CELLS // self.values.shape[1])
        return [
            slice(start, start + chunk_size)
            for start in range(0, len(self.values), chunk_size)
        ]


def choose_layout(rows: SparseRows) -> DenseRows | PatternRows:
    """Convert ``rows`` to a dense or sparse layout, depending on their density."""
    is_dense = (
        np.count_nonzero(rows.values) > _DENSITY_THRESHOLD * len(rows) * rows.width
    )
    return (DenseRows if is_dense else PatternRows).of(rows)


def stack_as_columns(arrays: list[np.ndarray]) -> np.ndarray:
    """Stack the rows of ``arrays`` as table columns, padded to at least four columns, which NumPy gathers fastest."""
    stacked = np.vstack(arrays)
    table = np.zeros((stacked.shape[1] + 1, max(4, len(stacked))))
    table[:-1, : len(stacked)] = stacked.T
    return table
