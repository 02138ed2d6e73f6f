"""Test that column-wise boosting passes produce the same split statistics as a row-wise reference."""

import numpy as np
import pytest

from impactband.models import boosting
from impactband.models.levels import LevelRows, Levels
from impactband.models.row_groups import RowGroups
from impactband.models.trees import SplitStatistics, group_sums, factorize_keys
from tests.matrices import to_sparse_rows


@pytest.mark.parametrize("largest", [5, 10**6, 2**62])
def test_factorize_keys_matches_numpy_for_any_key_range(largest):
    keys = np.random.default_rng(0).integers(0, largest, 100).repeat(2)[::-1]
    for actual, expected in zip(
        factorize_keys(keys), np.unique(keys, return_inverse=True), strict=True
    ):
        assert actual.tolist() == expected.tolist()


@pytest.mark.parametrize("candidates", [None, np.array([4, 1, 2])])
def test_open_leaf_statistics_are_computed_without_row_lookups(
    matrix, classes, monkeypatch, candidates
):
    binned = Levels(
        np.arange(6), np.arange(13) * 3, np.tile([1.5, 2.5, 3.5], 12)
    ).apply(to_sparse_rows(matrix))
    is_train = np.arange(600) % 5 > 0
    weights = np.eye(3)[:, classes]
    sums = np.vstack([is_train, weights * is_train, weights * ~is_train])
    rows = boosting._Rows.starting_at(
        np.zeros((3, 1)), RowGroups(binned, classes, sums.T)
    )
    row_ids = np.tile(np.arange(600), 3)
    row_stats = (
        np.array([np.ones(1800), weights.ravel() - 1 / 3, np.full(1800, 2 / 9)])
        * is_train[row_ids]
    )

    def sum_rows(indices, group_ids, n_groups):
        return group_sums(group_ids, row_stats[:, indices], n_groups)

    def compute_reference_stats(boosting_round: boosting.Round) -> SplitStatistics:
        leaves = boosting_round.trees.descend(binned, row_ids, np.arange(3).repeat(600))
        positions, columns, _ = entries = binned.entries(row_ids, 0, 12)
        is_candidate = boosting_round.searches_all[
            leaves[positions]
        ] | boosting_round.is_open[leaves[positions]] & np.isin(
            columns, boosting_round.candidates
        )
        candidate_entries = [
            array[is_candidate & is_train[row_ids[positions]]] for array in entries
        ]
        return SplitStatistics.of(
            12, leaves, boosting_round.trees.n_nodes, candidate_entries, sum_rows
        )

    root_stats = boosting._compute_root_statistics(rows, None)
    current_round = boosting.Round.roots(3, candidates)
    assert (
        root_stats.keys.tolist()
        == compute_reference_stats(boosting.Round.roots(3)).keys.tolist()
    )
    assert root_stats.sums == pytest.approx(
        compute_reference_stats(boosting.Round.roots(3)).sums
    )
    for _ in range(5):
        expected = compute_reference_stats(current_round)
        with monkeypatch.context() as patch:
            patch.delattr(LevelRows, "_search")
            actual = boosting._compute_leaf_statistics(rows, ([], [current_round]))
        assert actual.keys.tolist() == expected.keys.tolist()
        assert actual.sums == pytest.approx(expected.sums)
        assert actual.totals[:, :-1] == pytest.approx(expected.totals)
        current_round = boosting.GradientBoosting()._grown(
            current_round, expected.splits(boosting._gain, 5)
        )
