"""Tests that subtree training tasks hold a bounded number of values, regardless of feature count."""

import numpy as np

from impactband.models import forest
from tests.matrices import make_training_data


def test_bundle_row_count_is_capped_for_wide_rows(spark, monkeypatch):
    monkeypatch.setattr(forest, "_BUNDLE_VALUES", 5000, raising=False)
    rng = np.random.default_rng(0)
    n_features = 100
    task_rows = 40
    matrix = rng.random((600, n_features))
    data = make_training_data(
        spark, matrix, (matrix[:, :50].sum(axis=1) > 25).astype(int), 3
    )
    (model,) = forest.RandomForest(
        n_trees=2, min_leaf_rows=15, task_rows=task_rows
    ).fit(data, [(range(n_features),)])
    leaf_sizes_by_bundle = [
        model.top_growth.n_rows[model.tops.roots(bundle)]
        for bundle in range(len(model.tops.firsts) - 1)
    ]
    assert sum(map(sum, leaf_sizes_by_bundle)) == model.top_growth.n_rows[:2].sum()
    # A leaf is never split across bundles, so a bundle may exceed the limit by one leaf.
    assert (
        max(leaf_sizes.sum() - leaf_sizes.max() for leaf_sizes in leaf_sizes_by_bundle)
        * n_features
        <= 5000
    )
