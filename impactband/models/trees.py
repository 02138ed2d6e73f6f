"""Decision trees over binned sparse rows, and the histogram statistics used to choose their splits.

A split sends rows at or above a threshold bin (level) of one column to the right child, and all other rows, including
zeros, to the left child. Only explicitly stored values therefore need to be aggregated.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from impactband.models.levels import BIN_BITS, MAX_BINS, LevelRows
from impactband.models.packed_rows import PackedRows

_MIN_GAIN = 1e-9

# Rows per lookup batch, which bounds the size of a task's temporary arrays.
LOOKUP_BATCH_SIZE = 50_000

# Sums the statistics of the selected rows into a given number of groups. The first output row holds the row counts.
RowAggregator = Callable[[np.ndarray, np.ndarray, int], np.ndarray]


class Trees(NamedTuple):
    """The nodes of several trees. Leaves have column -1; an internal node's two children are stored consecutively."""

    columns: np.ndarray
    levels: np.ndarray
    children: np.ndarray

    @classmethod
    def leaves(cls, count: int) -> "Trees":
        return cls(
            np.full(count, -1), np.zeros(count, np.uint8), np.zeros(count, np.int32)
        )

    @classmethod
    def side_by_side(cls, parts: Sequence["Trees"]) -> tuple["Trees", np.ndarray]:
        """Concatenate ``parts`` and return the combined trees with each part's node offset."""
        offsets = np.cumsum([0, *(part.n_nodes for part in parts[:-1])])
        reindexed = [
            part._replace(children=part.children + offset)
            for part, offset in zip(parts, offsets)
        ]
        return cls(*map(np.concatenate, zip(*reindexed))), offsets

    @property
    def n_nodes(self) -> int:
        return len(self.columns)

    def split(self, nodes: np.ndarray, splits: "Splits") -> "Trees":
        """Add two children for each of ``nodes``, in order. A node may be a child added earlier in the same call."""
        expanded = Trees(*map(np.concatenate, zip(self, Trees.leaves(2 * len(nodes)))))
        expanded.columns[nodes], expanded.levels[nodes] = splits.columns, splits.levels
        expanded.children[nodes] = np.arange(self.n_nodes, expanded.n_nodes, 2)
        return expanded

    def descend(
        self, data: LevelRows | PackedRows, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Traverse the trees from ``nodes`` and return the leaf index for each of ``rows``."""
        nodes = nodes.copy()
        for start in range(0, len(nodes), LOOKUP_BATCH_SIZE):
            active = start + np.flatnonzero(
                self.columns.take(nodes[start : start + LOOKUP_BATCH_SIZE]) >= 0
            )
            while len(active):
                current = nodes.take(active).astype(np.intp)
                goes_right = data.level_at(
                    rows.take(active), self.columns.take(current)
                ) >= self.levels.take(current)
                nodes[active] = current = self.children.take(current) + goes_right
                active = active[self.columns.take(current) >= 0]
        return nodes


class Splits(NamedTuple):
    """Candidate splits by leaf index. ``moved`` has one row per split with the right child's summed statistics."""

    leaves: np.ndarray
    columns: np.ndarray
    levels: np.ndarray
    gains: np.ndarray
    moved: np.ndarray

    @classmethod
    def joined(cls, parts: Sequence["Splits"]) -> "Splits":
        return cls(*map(np.concatenate, zip(*parts)))

    def take(self, indexer: np.ndarray) -> "Splits":
        return Splits(*(field[indexer] for field in self))

    def best(self, count: int) -> "Splits":
        """Return the top ``count`` splits by gain for each leaf, breaking ties by lowest column index."""
        sorted_splits = self.take(np.lexsort((self.columns, -self.gains, self.leaves)))
        return sorted_splits.take(rank_in_run(sorted_splits.leaves) < count)


def rank_in_run(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values in a sorted array."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)


def argsort_with_run_starts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable argsort of non-negative keys and a mask of each key's first occurrence in sorted order."""
    n_bits = len(keys).bit_length()
    if int(keys.max(initial=0)) >> (63 - n_bits):
        order = np.argsort(keys, kind="stable")
        return order, np.diff(keys[order], prepend=-1) != 0
    # Sorting values is several times faster than argsort, so pack the indices into the low bits.
    packed = np.left_shift(keys, n_bits, dtype=np.int64)
    packed |= np.arange(len(keys))
    packed.sort()
    order = packed & (2**n_bits - 1)
    is_run_start = np.ones(len(keys), bool)
    packed >>= n_bits
    np.not_equal(packed[1:], packed[:-1], out=is_run_start[1:])
    return order, is_run_start


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values of non-negative ``keys`` and each key's index into them."""
    if keys.max(initial=0) < 4 * len(keys):
        is_present = np.bincount(keys) > 0
        return np.flatnonzero(is_present), (np.cumsum(is_present) - 1).take(keys)
    order, is_run_start = argsort_with_run_starts(keys)
    group_ids = np.empty_like(order)
    group_ids[order] = np.cumsum(is_run_start) - 1
    return keys[order[is_run_start]], group_ids


def iter_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Iterate over the distinct values, each paired with the indices where it occurs."""
    order = np.argsort(values, kind="stable")
    unique_values, run_starts = np.unique(values[order], return_index=True)
    return zip(unique_values.tolist(), np.split(order, run_starts[1:]))


class SplitStatistics(NamedTuple):
    """Sparse histograms: ``totals`` per leaf, and ``sums`` per (leaf, column, bin), encoded in the sorted ``keys``."""

    n_columns: int
    totals: np.ndarray
    keys: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(
        cls,
        n_columns: int,
        leaves: np.ndarray,
        n_leaves: int,
        entries: Sequence[np.ndarray],
        sum_rows: RowAggregator,
    ) -> "SplitStatistics":
        """Build histograms for the rows assigned to ``leaves`` from their :class:`LevelRows` ``entries``."""
        row_indices, columns, bins = entries
        keys = (leaves[row_indices] * np.int64(n_columns) + columns) * (
            MAX_BINS + 1
        ) + bins
        keys, group_ids = factorize_keys(keys)
        totals = sum_rows(np.arange(len(leaves)), leaves, n_leaves)
        return cls(n_columns, totals, keys, sum_rows(row_indices, group_ids, len(keys)))

    def merge(self, *others: "SplitStatistics") -> "SplitStatistics":
        _, totals, keys, sums = zip(self, *others)
        keys, group_ids = factorize_keys(np.concatenate(keys))
        stats = map(np.concatenate, zip(*sums))
        return SplitStatistics(
            self.n_columns, sum(totals), keys, group_sums(group_ids, stats, len(keys))
        )

    def parts(self, n_partitions: int) -> Iterator["SplitStatistics"]:
        """Hash-partition the histograms by (leaf, column), so each partition can evaluate its splits independently."""
        pair_keys = (self.keys >> BIN_BITS).astype(np.uint64)
        partition_ids = (
            pair_keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
        ) % np.uint64(n_partitions)
        order = np.argsort(
            partition_ids.astype(np.min_scalar_type(n_partitions)), kind="stable"
        )
        for indices in np.split(
            order, np.searchsorted(partition_ids[order], np.arange(1, n_partitions))
        ):
            yield self._replace(
                keys=self.keys[indices], sums=self.sums.take(indices, axis=1)
            )

    def splits(
        self,
        score_fn: Callable[[np.ndarray], np.ndarray],
        min_leaf_rows: int,
        per_leaf: int = 1,
        weights: np.ndarray | None = None,
    ) -> Splits:
        """Return each leaf's best splits on up to ``per_leaf`` distinct columns.

        A split's gain is the sum of its children's scores minus the parent's score. ``weights`` has the same shape
        as ``totals`` and scales each leaf's sums before scoring.
        """
        pair_keys = self.keys >> BIN_BITS
        bins = self.keys & MAX_BINS
        run_ends = np.flatnonzero(np.diff(pair_keys, append=-1))
        end_indices = run_ends.repeat(np.diff(run_ends, prepend=-1))
        leaves = pair_keys // self.n_columns
        prefix_sums = np.cumsum(self.sums, axis=1, dtype=np.float64)
        n_right = prefix_sums[0].take(end_indices) - prefix_sums[0] + self.sums[0]
        columns = pair_keys - leaves * self.n_columns

        valid = np.flatnonzero(
            np.minimum(n_right, self.totals[0].take(leaves) - n_right) >= min_leaf_rows
        )
        leaves = leaves[valid]
        right_sums = prefix_sums.take(end_indices[valid], axis=1)
        right_sums -= prefix_sums.take(valid, axis=1)
        right_sums += self.sums.take(valid, axis=1)
        parent, right = (
            (self.totals, right_sums)
            if weights is None
            else (self.totals * weights, right_sums * weights[:, leaves])
        )
        gains = (
            score_fn(right)
            + score_fn(parent.take(leaves, axis=1) - right)
            - score_fn(parent)[leaves]
        )
        group_ids = np.cumsum(
            np.diff(leaves if per_leaf == 1 else pair_keys[valid], prepend=-1) != 0
        )
        max_gains = np.full(len(group_ids) + 1, _MIN_GAIN)
        np.maximum.at(max_gains, group_ids, gains)
        best_indices = np.flatnonzero(gains == max_gains[group_ids])
        best_indices = best_indices[np.diff(group_ids[best_indices], prepend=-1) != 0]
        return (
            Splits(leaves, columns[valid], bins[valid], gains, right_sums.T)
            .take(best_indices)
            .best(per_leaf)
        )


def group_sums(
    group_ids: np.ndarray, values: Iterable[np.ndarray], n_groups: int
) -> np.ndarray:
    """Sum each row of ``values`` by ``group_ids``."""
    return np.array(
        [np.bincount(group_ids, row, n_groups) for row in values], dtype=np.float64
    )
