"""Gradient-boosted trees, with one tree per band per round and one Spark pass per round."""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from impactband.errors import InvalidRequest
from impactband.models.base import (
    Batch,
    BatchClassifier,
    TrainingData,
    FeatureView,
    view_columns,
)
from impactband.models.ensembles import BATCH_VALUES, TreeLearner, find_splits, narrowed
from impactband.models.level_columns import LevelColumns
from impactband.models.levels import BIN_BITS, MAX_BINS, Levels
from impactband.models.matrix import SparseRows, log_softmax, softmax
from impactband.models.node_table import node_columns
from impactband.models.passes import Passes
from impactband.models.row_groups import RowGroups, merge_across_partitions
from impactband.models.trees import (
    Splits,
    SplitStatistics,
    Trees,
    group_sums,
    factorize_keys,
    rank_in_run,
)
from impactband.settings import SEED

log = logging.getLogger(__name__)

# Each pass re-evaluates the most recent rounds; once this many accumulate, they are added to the cached margins.
_CHECKPOINT_INTERVAL = 6

# Minimum decrease in mean loss that counts as an improvement.
_LOSS_TOLERANCE = 1e-7

# Keeps a leaf value finite when all of the leaf's rows are predicted with near certainty.
_MIN_HESSIAN = 1e-3

# Shortlist size per class, as a multiple of the number of candidate columns sampled per round.
_SHORTLIST_FACTOR = 4


class Round(NamedTuple):
    """A boosting round with one tree per class, roots first. ``steps`` holds the leaf values added to the margins.

    Open leaves search the round's ``candidates``, or all columns if that is None. ``is_stuck`` marks the leaves of a
    tree that is below the leaf limit but found no split; they search all columns. ``sizes`` holds leaf sample counts.
    """

    trees: Trees
    classes: np.ndarray
    is_open: np.ndarray
    is_stuck: np.ndarray
    candidates: np.ndarray | None
    steps: np.ndarray | None = None
    sizes: np.ndarray | None = None

    @classmethod
    def roots(cls, n_classes: int, candidates: np.ndarray | None = None) -> "Round":
        is_open = np.full(n_classes, True)
        return cls(
            Trees.leaves(n_classes), np.arange(n_classes), is_open, ~is_open, candidates
        )

    @property
    def searches_all(self) -> np.ndarray:
        return self.is_open if self.candidates is None else self.is_stuck

    def n_numbers(self, levels: Levels) -> int:
        """Estimate the number of values in the split statistics of the open leaves."""
        n_candidate_bins = (
            0
            if self.candidates is None
            else (np.diff(levels.starts)[self.candidates] + 1).sum()
        )
        n_total_bins = len(levels.places) + len(levels.edges)
        return 4 * (
            self.searches_all.sum() * n_total_bins
            + self.is_open.sum() * n_candidate_bins
        )

    def described(self, levels: Levels) -> dict[str, pa.Array]:
        """Return the node table columns for a finished round. Node ids are local to each tree."""
        is_leaf = self.trees.columns < 0
        sizes = self.sizes.copy()
        for node in np.flatnonzero(~is_leaf)[::-1]:
            sizes[node] = (
                sizes[self.trees.children[node]] + sizes[self.trees.children[node] + 1]
            )
        class_order = np.argsort(self.classes, kind="stable")
        node_ids = rank_in_run(self.classes[class_order])[np.argsort(class_order)]
        return {
            **node_columns(self.trees, levels, node_ids, sizes),
            "value": pa.array(self.steps, mask=~is_leaf),
        }


def _accumulate_margins(
    rounds: Sequence[Round], data: LevelColumns, margins: np.ndarray
) -> np.ndarray:
    for start in range(0, len(rounds), _CHECKPOINT_INTERVAL):
        chunk = rounds[start : start + _CHECKPOINT_INTERVAL]
        margins = margins + sum(
            round_.steps.take(data.leaves(round_.trees, round_.classes))
            for round_ in chunk
        )
    return margins


class _Rows(NamedTuple):
    """Deduplicated rows. ``sums`` stacks training counts, per-class training weights and per-class held-out weights."""

    data: LevelColumns
    sums: np.ndarray
    margins: np.ndarray

    @classmethod
    def starting_at(cls, prior: np.ndarray, groups: RowGroups) -> "_Rows":
        data = LevelColumns.of(groups.data)
        return cls(
            data, np.ascontiguousarray(groups.sums.T), prior.repeat(data.n_rows, axis=1)
        )

    def adding(self, rounds: Sequence[Round]) -> "_Rows":
        return self._replace(
            margins=_accumulate_margins(rounds, self.data, self.margins)
        )

    def errors(self) -> tuple[np.ndarray, np.ndarray, float, float]:
        """Return residuals and Hessians of shape (n_classes, n_rows), and the total held-out loss and weight."""
        train, held_out = np.split(self.sums[1:], 2)
        log_probabilities = log_softmax(self.margins)
        weights = train.sum(axis=0)
        probabilities = np.exp(log_probabilities)
        residuals = train - probabilities * weights
        hessians = probabilities * (1 - probabilities) * weights
        return (
            residuals,
            hessians,
            -(held_out * log_probabilities).sum(),
            held_out.sum(),
        )


@dataclass(frozen=True, eq=False)
class BoostedTrees(BatchClassifier):
    """Predicts band probabilities as the softmax of ``prior`` plus the leaf values from all rounds."""

    levels: Levels
    prior: np.ndarray
    rounds: tuple[Round, ...]

    def scores(self, features: SparseRows) -> np.ndarray:
        data = LevelColumns.of(self.levels.apply(features))
        return softmax(
            _accumulate_margins(
                self.rounds, data, self.prior.repeat(len(features), axis=1)
            )
        )

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Export all trees as a node table by 1-based ``round`` and ``band``. Round 1 values include the prior."""
        if not self.rounds:
            raise InvalidRequest("not_savable", "boosting has kept no tree")
        first, *rest = self.rounds
        first = first._replace(
            steps=first.steps + (self.prior - self.prior.max())[first.classes, 0]
        )

        def build_node_table(number: int, round_: Round) -> pa.Table:
            bands = np.int32(self.bands)[round_.classes]
            return pa.table(
                {
                    "round": np.full_like(bands, number),
                    "band": bands,
                    **round_.described(self.levels),
                }
            )

        tables = [
            build_node_table(number, round_)
            for number, round_ in enumerate([first, *rest], 1)
        ]
        return spark.createDataFrame(pa.concat_tables(tables).combine_chunks())


@dataclass(frozen=True)
class GradientBoosting(TreeLearner):
    """Newton boosting on the log loss. Each round adds one tree per band, with no depth limit.

    Rows with identical binned features are first merged across partitions, so a pass scales with the distinct rows.
    Rounds are pipelined: they start one pass apart and grow concurrently, so each pass finishes one round regardless
    of tree depth. As a result, a tree's upper splits use slightly stale residuals; its leaf values use current ones.

    Titles produce too many columns to search at every leaf. If ``n_candidates`` is set, a pass every few rounds ranks
    all columns by gain on the current residuals, and each round samples that many of the top columns, weighted by gain.
    A tree that exhausts its candidates falls back to all columns, so it never stops early while a split has gain.

    Training stops early after ``patience`` rounds without improvement in the held-out loss. If ``rewinds`` is set,
    rounds after the best one are discarded. The loss is the unweighted log loss on the validation set or, if there is
    none, the weighted log loss on a ``held_out_share`` fraction of the training set.
    """

    max_rounds: int = 400
    learning_rate: float = 0.05
    max_leaves: int = 31
    min_leaf_rows: int = 20
    n_levels: int = MAX_BINS
    held_out_share: float = 0.1
    patience: int = 10
    rewinds: bool = True
    n_candidates: int | None = None
    least_curvature: float = _MIN_HESSIAN
    balanced: bool = True
    seed: int = SEED

    def fit_view(
        self, batches: Passes, data: TrainingData, view: FeatureView
    ) -> BoostedTrees:
        columns = view_columns(view)
        class_weights = data.class_weights(self.balanced)
        levels = Levels.fit(batches, np.arange(len(columns)), self.n_levels)
        prior = np.log(class_weights * [data.band_sizes[band] for band in data.bands])[
            :, None
        ]

        groups = merge_across_partitions(
            self._weighed_rows(batches, data, columns, levels), data
        )
        with Passes(groups.map(partial(_Rows.starting_at, prior))) as passes:
            rounds = self._boost(
                passes, levels, _bundle_exclusive_features(batches, view), len(prior)
            )
        return BoostedTrees(
            data.bands, columns, data.width, levels, prior, tuple(rounds)
        )

    def _weighed_rows(
        self, batches: Passes, data: TrainingData, columns: np.ndarray, levels: Levels
    ) -> RDD:
        apply_weights = partial(
            _build_weighted_row_groups, levels, data.class_weights(self.balanced)
        )
        if data.validation is None:
            return batches.batches.map(partial(apply_weights, self.held_out_share))
        validation_data = replace(
            data, rows=data.validation.filter(col("band").isin(*data.bands))
        )
        held_out = validation_data.batches(BATCH_VALUES).map(partial(narrowed, columns))
        return batches.batches.map(partial(apply_weights, 0)).union(
            held_out.map(
                partial(
                    _build_weighted_row_groups,
                    levels,
                    data.class_weights(balanced=False),
                    math.inf,
                )
            )
        )

    def _shortlist(
        self, passes: Passes, levels: Levels, n_classes: int
    ) -> Splits | None:
        """Return the best root splits for each class, using residuals from the cached margins."""
        if self.n_candidates is None:
            return None

        def select_splits(stats: SplitStatistics) -> Splits:
            return stats.splits(_gain, self.min_leaf_rows, per_leaf=top_k)

        top_k = _SHORTLIST_FACTOR * self.n_candidates
        roots = Round.roots(n_classes)
        return find_splits(
            passes,
            _compute_root_statistics,
            select_splits,
            None,
            roots.n_numbers(levels),
        )[1].best(top_k)

    def _candidates(
        self, shortlist: Splits | None, round_number: int
    ) -> np.ndarray | None:
        """Sample shortlisted columns without replacement, weighted by gain (Efraimidis-Spirakis sampling)."""
        if shortlist is None:
            return None
        columns, group_ids = np.unique(shortlist.columns, return_inverse=True)
        random_keys = np.random.default_rng([self.seed, round_number]).exponential(
            size=len(columns)
        )
        return columns[
            np.argsort(random_keys / np.bincount(group_ids, shortlist.gains))[
                : self.n_candidates
            ]
        ]

    def _boost(
        self, passes: Passes, levels: Levels, bundle_ids: np.ndarray, n_classes: int
    ) -> list[Round]:
        def select_splits(stats: SplitStatistics) -> Splits:
            return stats.splits(_gain, self.min_leaf_rows, per_leaf=self.max_leaves)

        finished: list[Round] = []
        active: list[Round] = []
        n_cached, best_loss, best_round = 0, math.inf, 0
        shortlist = self._shortlist(passes, levels, n_classes)
        while len(finished) <= min(self.max_rounds, best_round + self.patience):
            if len(finished) - n_cached >= _CHECKPOINT_INTERVAL:
                passes.advance(partial(_Rows.adding, rounds=finished[n_cached:]))
                n_cached = len(finished)
                shortlist = self._shortlist(passes, levels, n_classes)
            active.append(
                Round.roots(
                    n_classes, self._candidates(shortlist, len(finished) + len(active))
                )
            )

            stats_size = sum(round_.n_numbers(levels) for round_ in active)
            totals, splits = find_splits(
                passes,
                _compute_leaf_statistics,
                select_splits,
                (finished[n_cached:], active),
                stats_size,
            )
            _, loss, weight = totals[:, -1]
            if not weight or loss < best_loss - _LOSS_TOLERANCE * weight:
                best_loss, best_round = loss, len(finished)

            offsets = np.cumsum([0, *(round_.trees.n_nodes for round_ in active)])
            if (active[0].is_open == active[0].is_stuck).all() and (
                splits.leaves >= offsets[1]
            ).all():
                sizes, residuals, hessians = totals[:, : offsets[1]].copy()
                leaf_values = (
                    self.learning_rate
                    * residuals
                    / np.maximum(hessians, self.least_curvature)
                )
                finished.append(active.pop(0)._replace(steps=leaf_values, sizes=sizes))
                offsets = offsets[1:]
            splits = self._successive(
                splits.best(self.max_leaves), totals[0], bundle_ids
            )
            active = [
                self._grown(round_, splits._replace(leaves=splits.leaves - offset))
                for round_, offset in zip(active, offsets)
            ]
        n_rounds = best_round if self.rewinds else len(finished) - 1
        log.info(
            "boosting keeps %d rounds; the held-out loss is lowest after %d",
            n_rounds,
            best_round,
        )
        return finished[:n_rounds]

    def _successive(
        self, splits: Splits, n_rows: np.ndarray, bundle_ids: np.ndarray
    ) -> Splits:
        """Select each leaf's best split, plus the next best while they stay in the same exclusive feature bundle.

        Splits on mutually exclusive columns, such as different venues, move the same rows regardless of the earlier
        splits, so they can be applied without another pass.
        """
        leaf_starts = np.searchsorted(splits.leaves, splits.leaves)

        def cumsum_by_leaf(values: np.ndarray) -> np.ndarray:
            cumulative = np.cumsum(values)
            return cumulative - (cumulative - values)[leaf_starts]

        split_bundles = bundle_ids[splits.columns]
        has_min_rows = (
            n_rows[splits.leaves] - cumsum_by_leaf(splits.moved[:, 0])
            >= self.min_leaf_rows
        )
        return splits.take(
            (cumsum_by_leaf(split_bundles != split_bundles[leaf_starts]) == 0)
            & has_min_rows
        )

    def _grown(self, round_: Round, splits: Splits) -> Round:
        """Apply the splits that belong to this round, highest gain first, up to ``max_leaves`` leaves per tree."""
        n_nodes = round_.trees.n_nodes
        splits = splits.take((splits.leaves >= 0) & (splits.leaves < n_nodes))
        leaf_budget = self.max_leaves - np.bincount(
            round_.classes[round_.trees.columns < 0]
        )
        order = np.lexsort((-splits.gains, round_.classes[splits.leaves]))
        ordered_classes = round_.classes[splits.leaves[order]]
        splits = splits.take(
            np.sort(order[rank_in_run(ordered_classes) < leaf_budget[ordered_classes]])
        )

        remainder_nodes = n_nodes + 2 * (np.arange(len(splits.leaves)) - 1)
        trees = round_.trees.split(
            np.where(rank_in_run(splits.leaves) == 0, splits.leaves, remainder_nodes),
            splits,
        )
        classes = np.append(round_.classes, round_.classes[splits.leaves].repeat(2))
        below_max_leaves = np.bincount(classes[trees.columns < 0]) < self.max_leaves
        can_split = (trees.columns < 0) & below_max_leaves[classes]
        is_new = np.arange(trees.n_nodes) >= n_nodes
        is_stuck = can_split & ~np.isin(classes, classes[is_new])
        return Round(
            trees, classes, can_split & is_new | is_stuck, is_stuck, round_.candidates
        )


def _build_weighted_row_groups(
    levels: Levels, class_weights: np.ndarray, held_out_share: float, batch: Batch
) -> RowGroups:
    is_train = batch.draws / 2.0**64 >= held_out_share
    weights = np.diag(class_weights)[:, batch.classes]
    sums = np.vstack([is_train, weights * is_train, weights * ~is_train])
    return RowGroups(levels.apply(batch.features), np.zeros_like(batch.classes), sums.T)


def _gain(sums: np.ndarray) -> np.ndarray:
    _, residuals, hessians = sums
    return residuals**2 / np.maximum(hessians, _MIN_HESSIAN)


def _bundle_exclusive_features(batches: Passes, view: FeatureView) -> np.ndarray:
    """Assign a bundle id to each column. A block's columns share an id if no row has more than one value in it."""
    blocks = np.repeat(np.arange(len(view)), [len(span) for span in view])

    def detect_overlaps(batch: Batch, block_ids: np.ndarray) -> np.ndarray:
        keys = (
            batch.features.row_numbers() * np.int64(len(view))
            + block_ids[batch.features.indices]
        )
        return (
            np.bincount(keys, minlength=len(batch.features) * len(view)).reshape(
                -1, len(view)
            )
            > 1
        ).any(axis=0)

    is_overlapping = batches.total(detect_overlaps, np.logical_or, blocks)[
        blocks
    ].repeat(2)
    return np.where(
        is_overlapping, len(view) + np.arange(2 * len(blocks)), blocks.repeat(2)
    )


def _compute_root_statistics(rows: _Rows, _: None) -> SplitStatistics:
    """Compute each class's root histograms over all columns. Roots hold every row, so bins need no regrouping."""
    (residuals, hessians, _, _), (codes, code_indices, row_indices) = (
        rows.errors(),
        rows.data.cells(),
    )

    def sum_by_bin(values: np.ndarray) -> np.ndarray:
        return np.bincount(code_indices, values.take(row_indices), len(codes))

    bin_counts = sum_by_bin(rows.sums[0])
    n_classes = len(residuals)
    nonempty_bins = np.flatnonzero(bin_counts)
    root_ids = np.zeros(rows.data.n_rows, np.intp)
    totals = []
    sums = np.empty((3, n_classes, len(nonempty_bins)))
    sums[0] = bin_counts[nonempty_bins]
    for class_index, stats in enumerate(zip(residuals, hessians)):
        totals.append(group_sums(root_ids, [rows.sums[0], *stats], 1))
        sums[1, class_index], sums[2, class_index] = (
            sum_by_bin(values)[nonempty_bins] for values in stats
        )
    keys = (np.arange(n_classes)[:, None] * rows.data.n_columns << BIN_BITS) + codes[
        nonempty_bins
    ]
    return SplitStatistics(
        rows.data.n_columns, np.hstack(totals), keys.ravel(), sums.reshape(3, keys.size)
    )


def _iter_candidate_histograms(
    data: LevelColumns, round_: Round, leaves: np.ndarray, row_stats: list[tuple]
) -> Iterator[tuple]:
    """Yield nodes, bin codes and ``row_stats`` summed over training rows, for the columns that open leaves search."""
    searches = [
        (None, round_.searches_all),
        (round_.candidates, round_.is_open & ~round_.searches_all),
    ]
    for columns, is_searching in searches:
        if not is_searching.any():
            continue
        codes, code_indices, row_indices = data.cells(columns)
        for tree in np.unique(round_.classes[is_searching]):
            node_mask = is_searching & (round_.classes == tree)
            selected = np.flatnonzero(
                (node_mask.take(leaves[tree]) & (row_stats[tree][0] > 0)).take(
                    row_indices
                )
            )
            rows, offsets = row_indices.take(selected), (
                np.cumsum(node_mask) - 1
            ) * len(codes)
            keys, group_ids = factorize_keys(
                offsets.take(leaves[tree].take(rows)) + code_indices.take(selected)
            )
            sums = group_sums(
                group_ids, (values.take(rows) for values in row_stats[tree]), len(keys)
            )
            node_indices, bin_indices = np.divmod(keys, len(codes))
            yield np.flatnonzero(node_mask)[node_indices], codes[bin_indices], sums


def _compute_leaf_statistics(
    rows: _Rows, rounds: tuple[Sequence[Round], Sequence[Round]]
) -> SplitStatistics:
    """Sum counts, residuals and Hessians per leaf of the active rounds. The last total is held-out loss and weight."""
    (recent, active), data = rounds, rows.data
    residuals, hessians, loss, weight = rows.adding(recent).errors()
    row_stats = [(rows.sums[0], *stats) for stats in zip(residuals, hessians)]
    totals, keys, sums, offset = [], [], [], 0
    for round_ in active:
        leaves = data.leaves(round_.trees, round_.classes)
        totals.append(
            sum(
                group_sums(nodes, stats, round_.trees.n_nodes)
                for nodes, stats in zip(leaves, row_stats)
            )
        )
        for nodes, codes, histogram in _iter_candidate_histograms(
            data, round_, leaves, row_stats
        ):
            keys.append(((offset + nodes) * data.n_columns << BIN_BITS) + codes)
            sums.append(histogram)
        offset += round_.trees.n_nodes
    totals = np.hstack([*totals, [[0], [loss], [weight]]])
    keys = np.concatenate(keys)
    order = np.argsort(keys, kind="stable")
    return SplitStatistics(
        data.n_columns, totals, keys[order], np.hstack(sums).take(order, axis=1)
    )
