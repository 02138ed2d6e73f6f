"""One step of random forest growth: sample candidate features for each open leaf and apply the best split.

Feature sampling is determined by the tree index and the leaf's path, and all sums are integers. A tree is therefore
the same whether its steps run as Spark passes over all papers or locally in the task that holds a leaf's papers.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from impactband.models.levels import BIN_BITS
from impactband.models.packed_rows import PackedRows
from impactband.models.trees import (
    LOOKUP_BATCH_SIZE,
    Splits,
    SplitStatistics,
    Trees,
    factorize_keys,
)


class Sample(NamedTuple):
    """Rows assigned to tree ``nodes``, each with a paper count (``papers``) and a bootstrap draw count (``times``)."""

    rows: np.ndarray
    papers: np.ndarray
    times: np.ndarray
    nodes: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "Sample":
        return Sample(*(array[indexer] for array in self))

    def descended(self, trees: Trees, data: PackedRows) -> "Sample":
        return self._replace(nodes=trees.descend(data, self.rows, self.nodes))


class OpenLeaves(NamedTuple):
    """Leaves that may still split. ``misses`` counts each leaf's failed split attempts."""

    nodes: np.ndarray
    seeds: np.ndarray
    depths: np.ndarray
    misses: np.ndarray

    @classmethod
    def joined(cls, parts: Sequence["OpenLeaves"]) -> "OpenLeaves":
        return cls(*map(np.concatenate, zip(*parts)))

    def take(self, indexer: np.ndarray) -> "OpenLeaves":
        return OpenLeaves(*(array[indexer] for array in self))


class ForestGrowthState(NamedTuple):
    """Tree state during training. ``counts`` holds each node's paper count, distinct row count and draws per class.

    ``owners`` holds each node's tree index.
    """

    trees: Trees
    counts: np.ndarray
    owners: np.ndarray
    open: OpenLeaves

    @property
    def n_rows(self) -> np.ndarray:
        return self.counts[:, 1]

    def open_numbers(self, sample: Sample) -> np.ndarray:
        """Return the index of each sample row's leaf among the open leaves, or -1 if it is not open."""
        leaf_indices = np.full(self.trees.n_nodes, -1, np.int32)
        leaf_indices[self.open.nodes] = np.arange(len(self.open.nodes))
        return leaf_indices[sample.nodes]


@dataclass(frozen=True, eq=False)
class GiniSplitRule:
    """Splits by weighted Gini impurity. Each leaf samples a circular window of the randomly permuted features.

    The first window has ``sqrt(n_features)`` features. After a failed attempt the leaf retries with one twice as
    large, so the search stops only when no feature can split it. ``class_weights`` has one row per tree.
    """

    n_features: int
    class_weights: np.ndarray
    min_leaf_rows: int
    max_depth: int | None

    def statistics(
        self,
        growth: ForestGrowthState,
        data: PackedRows,
        labels: np.ndarray,
        sample: Sample,
    ) -> SplitStatistics:
        """Aggregate split statistics for the rows in open leaves, over each leaf's sampled features."""
        sample, (starts, ends) = sample._replace(
            nodes=growth.open_numbers(sample)
        ), self._stretches(growth.open)
        totals, indices, keys = 0, [], []
        for offset in range(0, max(1, len(sample.rows)), LOOKUP_BATCH_SIZE):
            open_indices = offset + np.flatnonzero(
                sample.nodes[offset : offset + LOOKUP_BATCH_SIZE] >= 0
            )
            batch = sample.take(open_indices)
            positions, entry_keys = _get_sampled_feature_keys(data, batch, starts, ends)
            totals += self._sums(labels, batch, batch.nodes, len(starts)).astype(
                np.float64
            )
            indices.append(open_indices.take(positions))
            keys.append(entry_keys)
        sample, (keys, group_ids) = sample.take(
            np.concatenate(indices)
        ), factorize_keys(np.concatenate(keys))
        return SplitStatistics(
            data.n_columns,
            totals,
            keys,
            self._sums(labels, sample, group_ids, len(keys)),
        )

    def finished(
        self,
        growth: ForestGrowthState,
        data: PackedRows,
        labels: np.ndarray,
        sample: Sample,
    ) -> ForestGrowthState:
        """Grow the trees to completion. ``sample`` must contain all rows of their open leaves."""
        while len(growth.open.nodes):
            leaf_indices = growth.open_numbers(sample)
            sample = sample._replace(nodes=leaf_indices).take(
                np.flatnonzero(leaf_indices >= 0)
            )
            positions, entry_keys = _get_sampled_feature_keys(
                data, sample, *self._stretches(growth.open)
            )
            (keys, group_ids), leaves = factorize_keys(entry_keys), growth.open.nodes
            sums = self._sums(labels, sample.take(positions), group_ids, len(keys))
            stats = SplitStatistics(
                data.n_columns,
                np.ascontiguousarray(growth.counts[leaves].T),
                keys,
                sums,
            )
            splits = self.best_splits(growth.owners[leaves], stats)
            growth = self.grown(growth, stats.totals, splits)

            # Splits use sampled columns, so every row routed to a right child is among the entries fetched above.
            split_keys = np.full(len(leaves), -1)
            next_nodes = leaves.copy()
            split_keys[splits.leaves] = (
                (splits.leaves * data.n_columns + splits.columns) << BIN_BITS
            ) + splits.levels
            next_nodes[splits.leaves] = growth.trees.children[leaves[splits.leaves]]
            split_keys = split_keys.take(sample.nodes.take(positions))
            nodes = next_nodes.take(sample.nodes)
            nodes[
                positions[
                    (entry_keys >= split_keys)
                    & (entry_keys >> BIN_BITS == split_keys >> BIN_BITS)
                ]
            ] += 1
            sample = sample._replace(nodes=nodes)
        return growth

    def best_splits(self, tree_ids: np.ndarray, stats: SplitStatistics) -> Splits:
        """Return the best split for each open leaf; ``tree_ids`` holds each leaf's tree index."""
        weights = np.vstack(
            [np.ones((2, len(tree_ids))), self.class_weights[tree_ids].T]
        )
        return stats.splits(_purity, self.min_leaf_rows, weights=weights)

    def grown(
        self, growth: ForestGrowthState, totals: np.ndarray, splits: Splits
    ) -> ForestGrowthState:
        """Apply ``splits`` to the open leaves, whose sums are ``totals``, and return the new state."""
        parents = growth.open.take(splits.leaves.repeat(2))
        trees = growth.trees.split(parents.nodes[::2], splits)
        child_counts = np.hstack(
            [totals.T[splits.leaves] - splits.moved, splits.moved]
        ).reshape(-1, len(totals))
        counts = np.vstack([growth.counts, child_counts])
        counts[growth.open.nodes] = totals.T

        sides = np.arange(len(parents.nodes), dtype=np.uint64) % np.uint64(2)
        seeds = (parents.seeds ^ parents.seeds >> np.uint64(29) ^ sides) * np.uint64(
            0xBF58476D1CE4E5B9
        )
        nodes = np.arange(growth.trees.n_nodes, trees.n_nodes)
        children = OpenLeaves(nodes, seeds, parents.depths + 1, np.zeros_like(nodes))
        unsplit = OpenLeaves(
            *(np.delete(array, splits.leaves) for array in growth.open)
        )
        leaves = OpenLeaves.joined(
            [unsplit._replace(misses=unsplit.misses + 1), children]
        )

        n_papers = counts[leaves.nodes, 0]
        n_classes = np.count_nonzero(counts[leaves.nodes, 2:], axis=1)
        can_split = (n_papers >= 2 * self.min_leaf_rows) & (n_classes > 1)
        can_sample = (self._n_tried(leaves.misses) < self.n_features) & (
            leaves.depths < (self.max_depth or math.inf)
        )
        tree_ids = np.append(growth.owners, growth.owners[parents.nodes])
        return ForestGrowthState(
            trees, counts, tree_ids, leaves.take(can_split & can_sample)
        )

    def shares(self, growth: ForestGrowthState) -> np.ndarray:
        """Return each node's weighted class proportions, with one row per class."""
        weights = (growth.counts[:, 2:] * self.class_weights[growth.owners]).T
        return weights / np.maximum(weights.sum(axis=0), 1e-12)

    def _n_tried(self, n_attempts: np.ndarray) -> np.ndarray:
        return np.minimum(
            math.isqrt(self.n_features) * (2**n_attempts - 1), self.n_features
        )

    def _stretches(self, leaves: OpenLeaves) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end column of each leaf's feature window. Ends past the last column wrap around."""
        n_tried = self._n_tried(leaves.misses)
        starts = (
            (leaves.seeds >> np.uint64(20)).astype(np.int64) + n_tried
        ) % self.n_features
        return np.int32(2 * starts), np.int32(
            2 * (starts + self._n_tried(leaves.misses + 1) - n_tried)
        )

    def _sums(
        self, labels: np.ndarray, sample: Sample, group_ids: np.ndarray, size: int
    ) -> np.ndarray:
        """Count papers, rows and per-class draws in each of ``size`` groups, using the smallest integer dtype."""
        flat_indices = labels.take(sample.rows) * np.int64(size) + group_ids
        n_classes = self.class_weights.shape[1]
        class_counts = np.bincount(
            flat_indices, sample.times, n_classes * size
        ).reshape(n_classes, size)
        counts = [
            np.bincount(group_ids, sample.papers, size),
            np.bincount(group_ids, minlength=size),
            class_counts,
        ]
        dtype = np.min_scalar_type(int(max(array.max(initial=0) for array in counts)))
        return np.vstack(counts, dtype=dtype, casting="unsafe")


def _get_sampled_feature_keys(
    data: PackedRows, sample: Sample, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``sample`` positions and (leaf, column, bin) keys of the entries in each leaf's feature window."""
    rows = sample.rows
    leaves = sample.nodes.astype(np.intp)
    entries = data.entries(
        rows, starts.take(leaves), np.minimum(ends, data.n_columns).take(leaves)
    )
    if len(wraps := np.flatnonzero((ends > data.n_columns).take(leaves))):
        positions, *wrapped = data.entries(
            rows[wraps], np.zeros_like(wraps), ends[leaves[wraps]] - data.n_columns
        )
        entries = [
            np.concatenate(parts)
            for parts in zip(entries, (wraps[positions], *wrapped))
        ]
    positions, columns, bins = entries
    return (
        positions,
        ((leaves.take(positions) * data.n_columns + columns) << BIN_BITS) + bins,
    )


def _purity(sums: np.ndarray) -> np.ndarray:
    weights = sums[2:]
    return sum(weights * weights) / np.maximum(sum(weights), 1e-12)
