"""Quantile binning of sparse features for tree models.

Spark ML's trees store a bin for every feature of every row, which for titles means 100,000 entries of which 200 are
nonzero. Here only stored values are assigned a bin index (a "level"). Each feature maps to two columns, one for its
positive values and one for the magnitudes of its negative values, and zero is bin 0 in both. Bins are quantiles of
the column's own values, however sparse the column is, so an outlier occupies one bin without distorting the others.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from impactband.models.base import Batch
from impactband.models.matrix import SparseRows
from impactband.models.passes import Passes

BIN_BITS = 8
MAX_BINS = 2**BIN_BITS - 1

# Each edge sits below its bin's smallest value by a relative margin in this range, so rounding cannot re-bin a row.
_EDGE_MARGINS = (1e-9, 1e-3)


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts + lengths - np.cumsum(lengths), lengths
    )


@dataclass(frozen=True, eq=False)
class LevelRows:
    """A sparse matrix of nonzero bin indices. ``keys`` are sorted and encoded as ``row * n_columns + column``."""

    n_rows: int
    n_columns: int
    keys: np.ndarray
    levels: np.ndarray

    @classmethod
    def stacked(cls, parts: Sequence["LevelRows"]) -> "LevelRows":
        """Stack ``parts`` vertically."""
        offsets = np.cumsum([0, *(part.n_rows for part in parts)])
        keys = np.concatenate(
            [
                part.keys + offset * part.n_columns
                for part, offset in zip(parts, offsets)
            ]
        )
        return cls(
            int(offsets[-1]),
            parts[0].n_columns,
            keys,
            np.concatenate([part.levels for part in parts]),
        )

    def __reduce__(self) -> tuple:
        """Serialise for caching and shuffling, downcasting keys where possible and omitting the lookup index."""
        compact_keys = (
            self.keys.astype(np.int32)
            if self.n_rows * self.n_columns < 2**31
            else self.keys
        )
        return LevelRows, (self.n_rows, self.n_columns, compact_keys, self.levels)

    @cached_property
    def _directory(self) -> tuple[int, np.ndarray, np.ndarray]:
        """A radix index with few keys per bucket: the bit shift, bucket offsets and sentinel-terminated keys."""
        sentinel = self.n_rows * self.n_columns
        shift = (sentinel // (4 * len(self.keys) + 1)).bit_length()
        counts = np.bincount(
            (self.keys >> shift) + 1, minlength=(sentinel >> shift) + 1
        )
        return (
            shift,
            np.cumsum(counts, dtype=np.int32),
            np.append(self.keys, np.array(sentinel, self.keys.dtype)),
        )

    def _search(self, targets: np.ndarray) -> np.ndarray:
        """Return the position of the first key >= each target. A binary search would be memory-bound."""
        shift, bucket_offsets, keys = self._directory
        positions = bucket_offsets.take(targets >> shift).astype(np.intp)
        pending = np.flatnonzero(keys.take(positions) < targets)
        while len(pending):
            positions[pending] = next_positions = positions.take(pending) + 1
            pending = pending[keys.take(next_positions) < targets.take(pending)]
        return positions

    def level_at(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(rows), np.uint8)
        targets = rows * np.int64(self.n_columns) + columns
        positions = self._search(targets)
        return self.levels.take(positions, mode="clip") * (
            self.keys.take(positions, mode="clip") == targets
        )

    def entries(
        self,
        rows: np.ndarray,
        start_column: np.ndarray | int,
        end_column: np.ndarray | int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the index into ``rows``, column and bin of each entry in ``[start_column, end_column)``."""
        base_keys = rows * np.int64(self.n_columns)
        starts = self._search(base_keys + start_column)
        lengths = self._search(base_keys + end_column) - starts
        row_indices = np.repeat(np.arange(len(rows)), lengths)
        positions = spans(starts, lengths)
        return (
            row_indices,
            self.keys.take(positions) - base_keys.take(row_indices),
            self.levels.take(positions),
        )

    def take(self, rows: np.ndarray) -> "LevelRows":
        row_indices, columns, bins = self.entries(rows, 0, self.n_columns)
        return LevelRows(
            len(rows), self.n_columns, row_indices * self.n_columns + columns, bins
        )

    def codes(self) -> tuple[np.ndarray, np.ndarray]:
        """Encode each (column, bin) pair as an integer and return the codes with their row offsets."""
        row_offsets = np.searchsorted(
            self.keys, np.arange(self.n_rows + 1) * self.n_columns
        )
        return (
            self.keys % np.int64(self.n_columns) * (MAX_BINS + 1) + self.levels,
            row_offsets,
        )

    def distinct(self) -> tuple["LevelRows", np.ndarray]:
        """Deduplicate rows with identical bins, returning the unique rows and each original row's group ID."""
        codes, row_offsets = self.codes()
        buffers = [
            None,
            pa.py_buffer(row_offsets * codes.itemsize),
            pa.py_buffer(codes),
        ]
        groups = (
            pa.Array.from_buffers(pa.large_binary(), self.n_rows, buffers)
            .dictionary_encode()
            .indices.to_numpy()
        )
        return self.take(np.unique(groups, return_index=True)[1]), groups


class _Sketch(NamedTuple):
    """A per-column weighted quantile sketch. Each entry represents its own value and all those before the next."""

    columns: np.ndarray
    values: np.ndarray
    weights: np.ndarray

    def merge(self, other: "_Sketch", size: int) -> "_Sketch":
        return _Sketch(*map(np.concatenate, zip(self, other))).thinned(size)

    def parts(self, n_partitions: int, n_columns: int) -> Iterator["_Sketch"]:
        """Partition a compressed sketch into ``n_partitions`` consecutive column ranges."""
        boundaries = np.searchsorted(
            self.columns, np.arange(1, n_partitions) * n_columns // n_partitions
        )
        return map(_Sketch, *(np.split(array, boundaries) for array in self))

    def thinned(self, size: int) -> "_Sketch":
        """Sort and compress each column to its distinct values, or to ``size`` quantiles if it has more than that."""
        order = np.argsort(self.values)
        order = order[
            np.sort(self.columns[order] * len(order) + np.arange(len(order)))
            % max(1, len(order))
        ]
        ordered = _Sketch(*(array[order] for array in self))
        distinct = ordered._pooled(ordered.values)
        n_values, totals = (
            np.bincount(distinct.columns, weights)
            for weights in (None, distinct.weights)
        )
        ranks = (
            np.cumsum(distinct.weights)
            - distinct.weights
            - (np.cumsum(totals) - totals)[distinct.columns]
        )
        quantiles = ranks * size // totals[distinct.columns]
        return distinct._pooled(
            np.where(n_values[distinct.columns] > size, quantiles, distinct.values)
        )

    def _pooled(self, group_keys: np.ndarray) -> "_Sketch":
        """Collapse each run of equal keys within a column, keeping the first value and summing the weights."""
        run_starts = np.flatnonzero(
            (np.diff(self.columns, prepend=-1) != 0)
            | (np.diff(group_keys, prepend=0) != 0)
        )
        return _Sketch(
            self.columns[run_starts],
            self.values[run_starts],
            np.add.reduceat(self.weights, run_starts),
        )


class Levels(NamedTuple):
    """Per-column lower ``edges`` of bins 2 and up. Feature ``f`` maps to column ``2 * places[f]`` and the next."""

    places: np.ndarray
    starts: np.ndarray
    edges: np.ndarray

    @classmethod
    def fit(cls, passes: Passes, positions: np.ndarray, n_bins: int) -> "Levels":
        """Fit up to ``n_bins`` bins per column in one pass over all batches, collecting only the edges."""
        if not 1 <= n_bins <= MAX_BINS:
            raise ValueError(f"a feature can have 1 to {MAX_BINS} levels, not {n_bins}")
        size = 4 * n_bins

        def build_sketch(batch: Batch, feature_positions: np.ndarray) -> _Sketch:
            _, columns, values = _get_nonzero_entries(batch.features, feature_positions)
            return _Sketch(columns, values, np.ones(len(values))).thinned(size)

        def get_edges(merged: _Sketch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            columns, values, _ = merged.thinned(n_bins)
            is_edge = np.diff(columns, prepend=-1) == 0
            edges = values - np.clip(
                np.diff(values, prepend=0) / 2, *np.outer(_EDGE_MARGINS, values)
            )
            return *np.unique(columns[is_edge], return_counts=True), edges[is_edge]

        split = partial(_Sketch.parts, n_columns=2 * len(positions))
        merge = partial(_Sketch.merge, size=size)
        parts = passes.decide_in_parts(
            build_sketch,
            split,
            merge,
            get_edges,
            positions,
            n_numbers=len(positions) * size,
        )
        columns, n_edges, edges = map(np.concatenate, zip(*parts))
        edge_counts = np.zeros(2 * len(positions) + 1, np.int64)
        edge_counts[columns + 1] = n_edges
        return cls(positions, np.cumsum(edge_counts), edges)

    @classmethod
    def cut_at(
        cls, positions: np.ndarray, features: np.ndarray, thresholds: np.ndarray
    ) -> "Levels":
        """Build bins whose edges correspond to the given split ``thresholds`` of ``features``."""
        _, columns, edges = _get_nonzero_entries(
            _build_threshold_probe_rows(features, thresholds, len(positions)).where(
                thresholds != 0
            ),
            positions,
        )
        columns, edges, _ = _Sketch(columns, edges, np.ones(len(edges))).thinned(
            len(edges)
        )
        edge_counts = np.bincount(columns + 1, minlength=2 * len(positions) + 1)
        if edge_counts.max() >= MAX_BINS:
            raise ValueError(
                f"a feature can have {MAX_BINS} levels of each sign, not {edge_counts.max() + 1}"
            )
        return cls(positions, np.cumsum(edge_counts), edges)

    def splits_at(
        self, features: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert splits to columns and bins. ``thresholds`` must be among those the bins were built from."""
        binned = self.apply(
            _build_threshold_probe_rows(features, thresholds, len(self.places))
        )
        return binned.keys % self.n_columns, binned.levels

    @property
    def n_columns(self) -> int:
        return 2 * len(self.places)

    def thresholds(
        self, columns: np.ndarray, bins: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each split's feature and threshold, and whether it selects the rows at or below that threshold."""
        is_negative, has_edge = columns % 2 == 1, bins > 1
        lower_bounds = np.full(len(columns), np.finfo(float).tiny)
        lower_bounds[has_edge] = self.edges[(self.starts[columns] + bins)[has_edge] - 2]
        thresholds = np.where(
            is_negative, -lower_bounds, np.nextafter(lower_bounds, 0) * has_edge
        )
        return np.argsort(self.places)[columns // 2], thresholds, is_negative

    def apply(self, features: SparseRows) -> LevelRows:
        """Bin all nonzero values with a vectorised binary search over each column's edges."""
        rows, columns, values = _get_nonzero_entries(features, self.places)
        low = self.starts[columns]
        high = self.starts[columns + 1]
        for power in reversed(range(int((high - low).max(initial=0)).bit_length())):
            probe = low + 2**power
            low = np.where(
                (probe <= high) & (self.edges.take(probe - 1, mode="clip") <= values),
                probe,
                low,
            )
        keys = rows * np.int64(self.n_columns) + columns
        order = np.argsort(keys)
        bins = (1 + low - self.starts[columns]).astype(np.uint8)
        return LevelRows(len(features), self.n_columns, keys[order], bins[order])


def _build_threshold_probe_rows(
    features: np.ndarray, thresholds: np.ndarray, width: int
) -> SparseRows:
    """Build one row per threshold, holding the smallest-magnitude value that the threshold separates from zero."""
    values = np.where(thresholds < 0, thresholds, np.nextafter(thresholds, np.inf))
    return SparseRows(np.ones(len(values), np.intp), features, values, width)


def _get_nonzero_entries(
    features: SparseRows, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, sign-specific column and magnitude of every nonzero value."""
    nonzero = features.values != 0
    values = features.values[nonzero]
    return (
        features.row_numbers()[nonzero],
        2 * positions[features.indices[nonzero]] + (values < 0),
        np.abs(values),
    )
