"""Tests for feature binning, split selection, and tree growth in random forests and gradient boosting."""

from dataclasses import replace

import numpy as np
import pytest

from impactband.models import base
from impactband.models import passes as passes_module
from impactband.models.boosting import GradientBoosting
from impactband.models.forest import RandomForest
from impactband.models.levels import Levels
from impactband.models.passes import Passes
from impactband.models.row_groups import RowGroups, merge_across_partitions
from impactband.models.trees import Splits, SplitStatistics, Trees, group_sums
from tests.matrices import predict_scores, to_sparse_rows, make_training_data


def fit_levels(spark, matrix, n_levels: int) -> Levels:
    with Passes(
        make_training_data(spark, matrix, np.arange(len(matrix)) % 4, 3).batches(10**6)
    ) as passes:
        return Levels.fit(passes, np.arange(matrix.shape[1]), n_levels)


def fit(spark, learner, matrix, classes, n_partitions: int = 3):
    return learner.fit(
        make_training_data(spark, matrix, classes, n_partitions),
        [(range(matrix.shape[1]),)],
    )[0]


def venues(n_venues: int, papers_per_venue: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one-hot venue features and class labels that are fully determined by the venue."""
    venue_ids = np.arange(n_venues).repeat(papers_per_venue)
    return np.eye(n_venues)[venue_ids], venue_ids % 4


def test_quantile_bins_are_robust_to_outliers_and_sparse_features(spark):
    matrix = np.zeros((800, 3))
    matrix[:, 0], matrix[:, 1], matrix[:6, 2] = (
        2019 + np.arange(800) % 5,
        1.01 ** np.arange(800),
        -np.arange(1, 7),
    )
    matrix[-1, :2] = 1e12
    binned = fit_levels(spark, matrix, 8).apply(to_sparse_rows(matrix))
    rows = np.arange(800)
    assert (binned.level_at(rows, np.full(800, 0))[:-1] == matrix[:-1, 0] - 2018).all()
    assert np.bincount(binned.level_at(rows, np.full(800, 2)))[1:] == pytest.approx(
        [100] * 8, abs=25
    )
    assert binned.level_at(rows, np.full(800, 5))[:7].tolist() == [1, 2, 3, 4, 5, 6, 0]


def test_rows_with_identical_bins_are_deduplicated(spark, matrix):
    distinct, groups = (
        fit_levels(spark, matrix, 1).apply(to_sparse_rows(matrix)).distinct()
    )
    signs = np.sign(matrix)
    assert (
        distinct.n_rows
        == len(np.unique(signs, axis=0))
        == len(np.unique(np.column_stack([signs, groups]), axis=0))
    )


def test_duplicate_rows_are_merged_globally_into_fewer_partitions(spark, monkeypatch):
    monkeypatch.setattr(base, "_TASK_ROWS", 20)
    matrix = np.eye(3)[np.arange(240) // 80]
    classes = np.arange(240) % 4
    levels = fit_levels(spark, matrix, 4)
    data = make_training_data(spark, matrix, classes, 3)

    def to_singleton_groups(batch):
        return RowGroups(
            levels.apply(batch.features),
            batch.classes % 2,
            np.full((len(batch.classes), 1), 9, np.uint8),
        )

    merged_rdd = merge_across_partitions(
        data.batches(10).map(to_singleton_groups), data
    )
    assert merged_rdd.getNumPartitions() < data.tasks_for(240)
    assert [total for groups in merged_rdd.collect() for (total,) in groups.sums] == [
        9 * 40
    ] * 6


def gini_cost(leaves: np.ndarray, classes: np.ndarray) -> float:
    counts = [np.bincount(classes[leaves == leaf]) for leaf in np.unique(leaves)]
    return sum(count.sum() - (count**2).sum() / count.sum() for count in counts)


def test_best_split_per_leaf_matches_exhaustive_search(spark, matrix, classes):
    binned = fit_levels(spark, matrix, 4).apply(to_sparse_rows(matrix))
    row_stats = np.vstack([[1] * 600, np.eye(3)[classes].T])
    trees, leaves = Trees.leaves(1), np.zeros(600, int)

    def compute_split_stats(rows: np.ndarray) -> SplitStatistics:
        def sum_rows(indices, group_ids, n_groups):
            return group_sums(group_ids, row_stats[:, rows[indices]], n_groups)

        return SplitStatistics.of(
            12, leaves[rows], trees.n_nodes, binned.entries(rows, 0, 12), sum_rows
        )

    def compute_purity(sums: np.ndarray) -> np.ndarray:
        return (sums[1:] ** 2).sum(axis=0) / np.maximum(sums[0], 1)

    def find_min_gini_cost(row_mask: np.ndarray) -> float:
        split_masks = [
            matrix[row_mask, feature] > threshold
            for feature in range(6)
            for threshold in range(-4, 4)
        ]
        valid_masks = [
            mask for mask in split_masks if min(mask.sum(), (~mask).sum()) >= 5
        ]
        return min(
            gini_cost(mask, classes[row_mask])
            for mask in [np.zeros(row_mask.sum()), *valid_masks]
        )

    for _ in range(4):
        expected_cost = sum(
            find_min_gini_cost(leaves == leaf) for leaf in np.unique(leaves)
        )
        parts = (
            compute_split_stats(np.arange(250))
            .merge(compute_split_stats(np.arange(250, 600)))
            .parts(3)
        )
        splits = Splits.joined(
            [part.splits(compute_purity, min_leaf_rows=5) for part in parts]
        ).best(1)
        trees = trees.split(splits.leaves, splits)
        leaves = trees.descend(binned, np.arange(600), leaves)
        assert gini_cost(leaves, classes) == pytest.approx(expected_cost)


@pytest.mark.parametrize(
    "learner",
    [
        RandomForest(n_trees=30),
        GradientBoosting(
            max_rounds=12, learning_rate=0.2, max_leaves=20, min_leaf_rows=3
        ),
    ],
    ids=["forest", "boosting"],
)
def test_trees_learn_feature_interaction_with_single_class_partitions(
    spark, matrix, classes, learner
):
    probabilities = predict_scores(
        spark, fit(spark, learner, matrix[:450], classes[:450], 7), matrix[450:]
    )
    assert probabilities.sum(axis=1) == pytest.approx(1)
    assert (probabilities.argmax(axis=1) == classes[450:]).mean() > 0.9


def test_forest_is_independent_of_partitioning_and_growth_strategy(
    spark, matrix, classes, monkeypatch
):
    noisy_labels = np.where(np.arange(600) % 7, classes, 1)
    learner = RandomForest(n_trees=3)
    task_local_forest = fit(spark, learner, matrix, noisy_labels, n_partitions=1)
    monkeypatch.setattr(passes_module, "_PART_NUMBERS", 50)
    distributed_forest = fit(
        spark, replace(learner, task_rows=60), matrix, noisy_labels, n_partitions=5
    )
    assert (
        distributed_forest.tops.trees.n_nodes > 5 * task_local_forest.tops.trees.n_nodes
    )
    assert (
        predict_scores(spark, task_local_forest, matrix)
        == predict_scores(spark, distributed_forest, matrix)
    ).all()


def test_every_forest_tree_classifies_200_venues_correctly(spark):
    forest = fit(spark, RandomForest(n_trees=3), *venues(200, 20))
    assert (
        predict_scores(spark, forest, np.eye(200)) == np.eye(4)[np.arange(200) % 4]
    ).all()


def test_boosted_venue_trees_reach_max_leaves_and_take_newton_steps(spark):
    model = fit(
        spark, GradientBoosting(max_rounds=1, held_out_share=0), *venues(200, 20)
    )
    (first_round,) = model.rounds
    is_leaf = first_round.trees.columns < 0
    assert np.bincount(first_round.classes[is_leaf]).tolist() == [31] * 4
    # With four equally likely classes, a pure leaf has a residual of 3/4 and a Hessian of 3/16 per paper.
    assert np.isclose(first_round.steps[is_leaf], 0.05 * 4).sum() == 4 * 30


def test_boosting_stops_early_when_holdout_loss_stops_improving(spark, matrix):
    labels = np.random.default_rng(5).integers(0, 3, 600)
    assert (
        len(
            fit(
                spark,
                GradientBoosting(learning_rate=0.5, patience=2, min_leaf_rows=2),
                matrix,
                labels,
            ).rounds
        )
        < 3
    )


@pytest.mark.parametrize(
    "learner", [RandomForest(n_trees=8), GradientBoosting(max_rounds=2)]
)
def test_trees_fit_two_rows_with_all_zero_features(spark, learner):
    scores = predict_scores(
        spark, fit(spark, learner, np.zeros((2, 3)), np.arange(2)), np.eye(3)
    )
    assert scores.sum(axis=1) == pytest.approx([1] * 3) and (scores == scores[0]).all()
