"""Binned rows packed into four bytes per value. Used by forests, which replicate every row to many tasks."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from impactband.models.levels import BIN_BITS, LevelRows

_ROWS_PER_CHUNK = 256


@dataclass(frozen=True, eq=False)
class PackedRows:
    """CSR-style rows. The sorted ``codes`` of row ``i`` begin at ``starts[i]``; each packs a column and a bin."""

    n_columns: int
    starts: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, data: LevelRows) -> "PackedRows":
        codes, starts = data.codes()
        return cls(
            data.n_columns,
            starts,
            codes.astype(np.int32) if data.n_columns << BIN_BITS < 2**31 else codes,
        )

    @classmethod
    def stacked(cls, batches: Sequence["PackedRows"]) -> "PackedRows":
        """Stack ``batches`` vertically."""
        starts = np.cumsum(
            np.concatenate([[0], *(np.diff(batch.starts) for batch in batches)])
        )
        return cls(
            batches[0].n_columns,
            starts,
            np.concatenate([batch.codes for batch in batches]),
        )

    def __reduce__(self) -> tuple:
        """Omit the block index (``_directory``) when rows are pickled for caching or shuffling."""
        return PackedRows, (self.n_columns, self.starts, self.codes)

    @property
    def n_rows(self) -> int:
        return len(self.starts) - 1

    @cached_property
    def _directory(self) -> tuple[int, int, np.ndarray]:
        """Index of equal-width column blocks, about one per value: (log2 of block width, blocks per row, offsets)."""
        shift = (self.n_rows * self.n_columns // (2 * len(self.codes) + 1)).bit_length()
        shift = min(shift, self.n_columns.bit_length())
        n_blocks = (self.n_columns >> shift) + 1
        offsets = np.zeros(self.n_rows * n_blocks + 1, np.int32)
        for first_row in range(0, self.n_rows, _ROWS_PER_CHUNK):
            starts = self.starts[first_row : first_row + _ROWS_PER_CHUNK + 1]
            ends = offsets[first_row * n_blocks + 1 :][: (len(starts) - 1) * n_blocks]
            block_ids = np.arange(0, len(ends), n_blocks).repeat(np.diff(starts))
            block_ids += self.codes[starts[0] : starts[-1]] >> (BIN_BITS + shift)
            sizes = np.bincount(block_ids, minlength=len(ends))
            sizes[0] += starts[0]
            ends[:] = np.cumsum(sizes, out=sizes)
        return shift, n_blocks, offsets

    def entries(
        self, rows: np.ndarray, start_cols: np.ndarray, end_cols: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the entries of ``rows`` in ``[start_cols, end_cols)`` as (positions in ``rows``, columns, bins)."""
        shift, n_blocks, offsets = self._directory
        first_blocks = rows * np.int64(n_blocks)
        starts = offsets.take(first_blocks + (start_cols >> shift))
        ends = offsets.take(first_blocks + ((end_cols + (2**shift - 1)) >> shift))
        sizes = (ends - starts).astype(np.intp)
        positions = np.arange(len(rows)).repeat(sizes)
        codes = self.codes.take(
            (ends - np.cumsum(sizes)).take(positions) + np.arange(len(positions))
        )
        columns = codes >> BIN_BITS
        in_range = np.flatnonzero(
            (columns >= start_cols.take(positions))
            & (columns < end_cols.take(positions))
        )
        return (
            positions.take(in_range),
            columns.take(in_range),
            codes.take(in_range).astype(np.uint8),
        )

    def level_at(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        positions, _, bins = self.entries(rows, columns, columns + 1)
        result = np.zeros(len(rows), np.uint8)
        result[positions] = bins
        return result

    def take(self, rows: np.ndarray) -> "PackedRows":
        itemsize = self.codes.itemsize
        buffers = [None, pa.py_buffer(self.starts * itemsize), pa.py_buffer(self.codes)]
        _, _, codes_buffer = (
            pa.Array.from_buffers(pa.large_binary(), self.n_rows, buffers)
            .take(rows)
            .buffers()
        )
        starts = np.append(0, np.cumsum(self.starts[1:][rows] - self.starts[rows]))
        return PackedRows(
            self.n_columns,
            starts,
            np.frombuffer(codes_buffer, self.codes.dtype, starts[-1]),
        )
