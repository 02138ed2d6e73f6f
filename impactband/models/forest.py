"""A random forest of fully grown trees, based on PLANET (Panda, Herbach, Basu and Bayardo, 2009).

The upper nodes of all trees grow in shared Spark passes, from statistics aggregated across tasks. Once a leaf is
down to a few thousand distinct rows, they are shuffled to a task that grows its whole subtree. Full trees are about
as large as the data, so the subtrees stay in a table, and rows are shuffled to them for scoring too.
Each row is needed once per tree, so rows are replicated for one wave of tasks at a time.
"""

import math
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from impactband.models.base import Classifier, TrainingData, FeatureView, view_columns
from impactband.models.bootstrap import draw_bootstrap_samples, poisson_sampled
from impactband.models.ensembles import TreeLearner, find_splits
from impactband.models.forest_growth import (
    ForestGrowthState,
    GiniSplitRule,
    OpenLeaves,
    Sample,
)
from impactband.models.levels import Levels
from impactband.models.node_table import (
    NODE_COLUMNS,
    PART_BITS,
    Part,
    DistributedTrees,
    node_columns,
)
from impactband.models.packed_rows import PackedRows
from impactband.models.passes import Passes
from impactband.models.row_groups import RowGroups, merge_across_partitions
from impactband.models.trees import (
    SplitStatistics,
    Trees,
    factorize_keys,
    iter_indices_by_value,
)
from impactband.models.waves import PACKED_SCHEMA, run_in_waves
from impactband.settings import BANDS, SEED

# Subtrees are grown and stored in bundles of up to about this many rows, to keep vectorised operations efficient.
_BUNDLE_ROWS = 150_000

# Approximate limit on the stored values in a bundle's rows, which bounds the memory of the task that grows it.
_BUNDLE_VALUES = 12_000_000

# Steps between saving the rows' leaf assignments to the cached batch. Each pass replays the splits made since.
_STORE_EVERY = 4

# Fixed-point scale for a tree's per-class votes. Integer sums do not depend on the order of aggregation.
_VOTE_PARTS = 2**24


class _Parcel(NamedTuple):
    """A batch of rows with their class labels and per-tree node assignments."""

    data: PackedRows
    labels: np.ndarray
    sample: Sample

    @classmethod
    def at_roots(cls, groups: RowGroups) -> "_Parcel":
        """Assign bootstrapped rows to the roots of the trees that sampled them."""
        papers, draws = np.hsplit(groups.sums, 2)
        in_bag, n_rows = papers > 0, len(papers)
        rows = np.arange(n_rows, dtype=np.min_scalar_type(n_rows)).repeat(
            in_bag.sum(axis=1)
        )
        tree_ids = np.broadcast_to(
            np.arange(papers.shape[1], dtype=np.int32), papers.shape
        )[in_bag]
        return cls(
            PackedRows.of(groups.data),
            groups.labels,
            Sample(rows, papers[in_bag], draws[in_bag], tree_ids),
        )

    @classmethod
    def stacked(cls, parcels: list["_Parcel"]) -> "_Parcel":
        data, labels, samples = zip(*parcels)
        offsets = np.cumsum([0, *map(len, labels)])
        reindexed = [
            sample._replace(rows=sample.rows + offset)
            for sample, offset in zip(samples, offsets)
        ]
        return cls(
            PackedRows.stacked(data),
            np.concatenate(labels),
            Sample(*map(np.concatenate, zip(*reindexed))),
        )

    def descended(self, trees: Trees) -> "_Parcel":
        return self._replace(sample=self.sample.descended(trees, self.data))


class TreeTops(NamedTuple):
    """The upper nodes of all trees. Leaves ``firsts[b]:firsts[b + 1]`` are the subtree roots of bundle ``b``."""

    trees: Trees
    firsts: np.ndarray

    def roots(self, bundle: int) -> np.ndarray:
        return np.flatnonzero(self.trees.columns < 0)[
            self.firsts[bundle] : self.firsts[bundle + 1]
        ]

    def node_numbers(self, n_trees: int) -> np.ndarray:
        """Return the IDs of these nodes in a node table, where bundle ``b`` is part ``b + 1``."""
        node_ids = np.arange(self.trees.n_nodes)
        bundles = self._leaf_bundles()
        node_ids[self.trees.columns < 0] = (
            ((bundles + 1) << PART_BITS)
            + np.arange(len(bundles))
            - self.firsts[bundles]
        )
        node_ids[:n_trees] = 0
        return node_ids

    def _leaf_bundles(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.firsts) - 1), np.diff(self.firsts))

    def dispatch(
        self, parcel: _Parcel, bundles: range
    ) -> Iterator[tuple[int, _Parcel]]:
        """Yield each bundle's rows, keyed by partition ID. Rows are deduplicated across trees within a bundle."""
        leaves = np.flatnonzero(self.trees.columns < 0)
        offsets = self.firsts[bundles.start : bundles.stop + 1]
        nodes = parcel.sample.nodes
        subset = parcel.sample.take(
            np.flatnonzero(
                (nodes >= leaves[offsets[0]]) & (nodes <= leaves[offsets[-1] - 1])
            )
        )
        leaf_ids = (np.cumsum(self.trees.columns < 0) - 1)[subset.nodes]
        for partition_id, indices in iter_indices_by_value(
            np.searchsorted(offsets, leaf_ids, side="right") - 1
        ):
            sample = subset.take(indices)
            unique_rows, inverse = factorize_keys(sample.rows)
            sample = sample._replace(
                rows=np.int32(inverse),
                nodes=np.int32(leaf_ids[indices] - offsets[partition_id]),
            )
            yield partition_id, _Parcel(
                parcel.data.take(unique_rows), parcel.labels[unique_rows], sample
            )


@dataclass(frozen=True, eq=False)
class Forest(Classifier):
    """Predicts band probabilities by averaging over trees. ``subtrees`` is the stored table of all bundles."""

    n_trees: int
    levels: Levels
    tops: TreeTops
    subtrees: DataFrame
    rule: GiniSplitRule
    top_growth: ForestGrowthState

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Return all trees as a node table, with a 1-based ``tree`` and each node's weighted band ``shares``."""
        build_batch = partial(_build_node_batch, self.rule, self.levels, self.bands)
        tops = self.tops
        top_node_ids = self.tops.node_numbers(self.n_trees)

        def unpack_bundles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for bundle, content in zip(batch["part"].to_pylist(), batch["content"]):
                    growth = pickle.loads(content.as_buffer())
                    roots = tops.roots(bundle)
                    node_ids = ((bundle + 1) << PART_BITS) + np.arange(
                        growth.trees.n_nodes
                    )
                    node_ids[: len(roots)] = top_node_ids[roots]
                    yield build_batch(growth, node_ids)

        subtree_df = self.subtrees.mapInArrow(
            unpack_bundles, f"tree int, {NODE_COLUMNS}, shares array<double>"
        )
        top_table = pa.Table.from_batches(
            [build_batch(self.top_growth, top_node_ids)]
        ).filter(tops.trees.columns >= 0)
        return spark.createDataFrame(top_table, subtree_df.schema).union(subtree_df)

    def add_scores(self, rows: DataFrame, output_col: str) -> DataFrame:
        keys = self.tops.node_numbers(n_trees=0)
        is_split = self.tops.trees.columns >= 0
        keys[is_split] = ~keys[is_split]
        tops = Part.of_trees(
            self.tops.trees,
            keys,
            np.zeros((len(self.bands), len(keys)), np.uint8),
            self.n_trees,
        )

        def read_parts(parts: range) -> DataFrame:
            bundles_df = self.subtrees.filter(
                col("part").between(parts.start - 1, parts.stop - 2)
            )
            return bundles_df.mapInArrow(
                partial(_build_scoring_parts, self.rule), PACKED_SCHEMA
            )

        # A fully grown tree has about as many nodes as rows.
        n_nodes = int(self.top_growth.n_rows[: self.n_trees].sum()) + self.n_trees
        return DistributedTrees(
            self.columns, self.width, self.levels, tops, read_parts, n_nodes
        ).score(rows, output_col)


@dataclass(frozen=True)
class RandomForest(TreeLearner):
    """Fits trees on bootstrap samples, sampling ``sqrt(n_features)`` candidate features per split.

    Without a ``max_depth``, nodes are split until they are pure, too small, or no feature can split them. Leaves of
    up to ``task_rows`` distinct rows are grown to completion in a single task. Neither that threshold nor the
    partitioning affects the trees, and each tree's random draws are determined by the seed and its index.

    With ``exact_samples``, which costs an extra shuffle, each bootstrap sample is exactly the size of the training
    set, and class weights are balanced on the band counts of that sample instead of the full training set.
    """

    n_trees: int = 300
    max_depth: int | None = None
    min_leaf_rows: int = 2
    n_levels: int = 32
    balanced: bool = True
    exact_samples: bool = False
    seed: int = SEED
    task_rows: int = 6_000

    def fit_view(
        self, batches: Passes, data: TrainingData, view: FeatureView
    ) -> Forest:
        spark = data.rows.sparkSession
        columns = view_columns(view)
        levels = Levels.fit(
            batches,
            np.random.default_rng(self.seed).permutation(len(columns)),
            self.n_levels,
        )
        if self.exact_samples:
            samples = draw_bootstrap_samples(
                batches, data, levels, self._tree_seeds()[0]
            )
        else:
            samples = batches.batches.map(
                partial(poisson_sampled, levels, self._tree_seeds()[0])
            )
        with Passes(
            merge_across_partitions(samples, data).map(_Parcel.at_roots)
        ) as passes:
            class_weights = self._class_weights(passes, data)
            rule = GiniSplitRule(
                len(columns), class_weights, self.min_leaf_rows, self.max_depth
            )
            growth = self._grow_tops(passes, rule)
            tops = TreeTops(growth.trees, _compute_bundle_starts(growth, passes))
            passes.advance(partial(_Parcel.descended, trees=growth.trees))
            grow = partial(
                _grow_bundles,
                passes.batches,
                rule,
                spark.sparkContext.broadcast((tops, growth)),
            )
            subtrees = run_in_waves(spark, len(tops.firsts) - 1, grow)
        return Forest(
            data.bands,
            columns,
            data.width,
            self.n_trees,
            levels,
            tops,
            subtrees,
            rule,
            growth,
        )

    def _tree_seeds(self) -> np.ndarray:
        """Return two seeds per tree: one for its bootstrap sample and one for its root."""
        sequences = (
            np.random.SeedSequence([self.seed, tree_id])
            for tree_id in range(self.n_trees)
        )
        return np.array(
            [sequence.generate_state(2, np.uint64) for sequence in sequences]
        ).T

    def _class_weights(self, passes: Passes, data: TrainingData) -> np.ndarray:
        """Return the weight of a single bootstrap draw for each tree and class."""
        n_classes = len(data.bands)
        n_weights = self.n_trees * len(data.bands)
        if not (self.balanced and self.exact_samples):
            return np.tile(data.class_weights(self.balanced), (self.n_trees, 1))

        def count_draws(parcel: _Parcel, _: None) -> np.ndarray:
            rows, _, draws, tree_ids = parcel.sample
            return np.bincount(
                tree_ids * n_classes + parcel.labels[rows], draws, n_weights
            )

        class_counts = passes.total(count_draws, np.add, n_numbers=n_weights).reshape(
            self.n_trees, n_classes
        )
        return class_counts.mean(axis=1, keepdims=True) / np.maximum(class_counts, 1)

    def _grow_tops(self, passes: Passes, rule: GiniSplitRule) -> ForestGrowthState:
        """Split the roots, and then every leaf that is too large for a single task."""

        def compute_stats(parcel: _Parcel, state: ForestGrowthState) -> SplitStatistics:
            return rule.statistics(state, *parcel.descended(state.trees))

        zeros = np.zeros(self.n_trees, np.int64)
        roots = OpenLeaves(np.arange(self.n_trees), self._tree_seeds()[1], zeros, zeros)
        counts = np.zeros((self.n_trees, 2 + rule.class_weights.shape[1]))
        growth = ForestGrowthState(
            Trees.leaves(self.n_trees),
            counts,
            np.arange(self.n_trees, dtype=np.int32),
            roots,
        )
        small_leaves = []
        for step in count(1):
            stats_size = (
                len(growth.open.nodes)
                * math.isqrt(rule.n_features)
                * self.n_levels
                * growth.counts.shape[1]
            )
            select_splits = partial(rule.best_splits, growth.owners[growth.open.nodes])
            totals, splits = find_splits(
                passes, compute_stats, select_splits, growth, stats_size
            )
            growth = rule.grown(growth, totals, splits.best(1))
            is_large = growth.n_rows[growth.open.nodes] > self.task_rows
            small_leaves.append(growth.open.take(~is_large))
            if not is_large.any():
                return growth._replace(open=OpenLeaves.joined(small_leaves))
            growth = growth._replace(open=growth.open.take(is_large))
            if step % _STORE_EVERY == 0:
                passes.advance(partial(_Parcel.descended, trees=growth.trees))


def _compute_bundle_starts(growth: ForestGrowthState, passes: Passes) -> np.ndarray:
    """Range-partition the leaves into bundles of similar row count: at least one per task, smaller for wide rows."""
    n_rows, n_values = passes.total(
        lambda parcel, _: (parcel.data.n_rows, len(parcel.data.codes)), np.add
    )
    max_rows = (
        _BUNDLE_ROWS
        if n_values <= _BUNDLE_VALUES
        else min(_BUNDLE_ROWS, _BUNDLE_VALUES * n_rows / n_values)
    )
    sizes = growth.n_rows[growth.trees.columns < 0]
    n_bundles = max(
        passes.batches.getNumPartitions(), math.ceil(sizes.sum() / max_rows)
    )
    boundaries = np.searchsorted(
        np.cumsum(sizes),
        np.arange(1, n_bundles) * sizes.sum() / n_bundles,
        side="right",
    )
    return np.unique([0, *boundaries, len(sizes)])


def _grow_bundles(
    parcels: RDD, rule: GiniSplitRule, shared: Broadcast, bundles: range
) -> RDD:
    """Return ``(bundle, pickled subtrees)`` pairs. Rows in ``parcels`` must already be routed to the subtree roots."""

    def grow_bundle(
        partition_id: int, records: Iterable[tuple[int, _Parcel]]
    ) -> Iterator[tuple[int, bytes]]:
        tops, top_growth = shared.value
        roots = tops.roots(bundles[partition_id])
        leaves = top_growth.open.take(np.isin(top_growth.open.nodes, roots))
        leaves = leaves._replace(nodes=np.searchsorted(roots, leaves.nodes))
        growth = ForestGrowthState(
            Trees.leaves(len(roots)),
            top_growth.counts[roots],
            top_growth.owners[roots],
            leaves,
        )
        if len(leaves.nodes):
            growth = rule.finished(
                growth, *_Parcel.stacked([parcel for _, parcel in records])
            )
        downcast_counts = growth.counts.astype(
            np.min_scalar_type(int(growth.counts.max()))
        )
        yield bundles[partition_id], pickle.dumps(
            growth._replace(counts=downcast_counts)
        )

    keyed_parcels = parcels.flatMap(
        lambda parcel: shared.value[0].dispatch(parcel, bundles)
    )
    return keyed_parcels.partitionBy(len(bundles)).mapPartitionsWithIndex(grow_bundle)


def _build_node_batch(
    rule: GiniSplitRule,
    levels: Levels,
    bands: tuple[int, ...],
    growth: ForestGrowthState,
    numbers: np.ndarray,
) -> pa.RecordBatch:
    shares = np.zeros((len(numbers), len(BANDS)))
    shares[:, bands] = rule.shares(growth).T
    shares_array = pa.ListArray.from_arrays(
        np.arange(0, shares.size + 1, len(BANDS), dtype=np.int32), shares.ravel()
    )
    columns = node_columns(growth.trees, levels, numbers, growth.counts[:, 0])
    return pa.record_batch(
        {"tree": growth.owners + 1, **columns, "shares": shares_array}
    )


def _build_scoring_parts(
    rule: GiniSplitRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for bundle, content in zip(batch["part"].to_pylist(), batch["content"]):
            growth = pickle.loads(content.as_buffer())
            keys = ((bundle + 1) << PART_BITS) + np.arange(growth.trees.n_nodes)
            part = Part.of_trees(
                growth.trees,
                keys,
                np.rint(rule.shares(growth) * _VOTE_PARTS).astype(np.int32),
            )
            yield pa.record_batch(
                {"part": np.int32([bundle + 1]), "content": [pickle.dumps(part)]}
            )
