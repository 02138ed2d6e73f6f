"""Tests for the numerical steps of model training and for partition-independent results."""

from itertools import count, pairwise

import numpy as np
import pytest

from impactband.models import network
from impactband.models.base import Batch
from impactband.models.boosting import GradientBoosting
from impactband.models.descent import DescentOptimizer
from impactband.models.forest import RandomForest
from impactband.models.linear import LogisticRegression
from impactband.models.matrix import SparseRows
from impactband.models.passes import Passes
from impactband.models.registry import get_learner
from impactband.runtime import ship_package
from tests.matrices import predict_scores, to_sparse_rows, make_training_data


def test_sparse_products_match_dense_products(matrix):
    rows = SparseRows.stacked([to_sparse_rows(matrix[:7]), to_sparse_rows(matrix[7:])])
    rng = np.random.default_rng(0)
    column_weights = rng.random((2, 6))
    row_weights = rng.random((2, 600))
    assert rows.row_sums(column_weights) == pytest.approx(column_weights @ matrix.T)
    assert rows.column_sums(row_weights) == pytest.approx(row_weights @ matrix)
    assert (rows.select(np.array([1, 4])).dense() == matrix[:, [1, 4]]).all()
    assert all(
        (chunk == matrix[row_slice][:, columns]).all()
        for row_slice, columns, chunk in rows.dense_pieces()
    )
    assert not to_sparse_rows(np.zeros((3, 6))).row_sums(column_weights).any()


def test_optimizer_minimizes_ill_conditioned_quadratic():
    scales = np.geomspace(1, 1000, 8)
    optimizer = DescentOptimizer(
        np.zeros(8), np.asarray, tolerance=1e-14, first_step=50
    )
    while not optimizer.converged:
        offset = optimizer.proposal - 3
        optimizer.observe(1 + scales @ offset**2 / 2, scales * offset)
    assert optimizer.point == pytest.approx(3, abs=1e-5)
    assert optimizer.evaluations < 100


def test_network_gradient_matches_finite_difference(matrix, classes):
    sizes = (6, 5, 4, 3)
    rng = np.random.default_rng(1)
    params, direction = rng.normal(
        0, 0.4, (2, sum((n_in + 1) * n_out for n_in, n_out in pairwise(sizes)))
    )
    matrix[:300, 2] = 0
    batch, *halves = (
        Batch(to_sparse_rows(matrix[rows]), classes[rows], None)
        for rows in np.s_[:, :300, 300:]
    )

    def gradient_at(step: float):
        first, second = (
            network._compute_gradient(
                half, params + step * direction, (range(6),), sizes
            )
            for half in halves
        )
        return first.merge(second)

    loss = gradient_at(0).loss
    gradient = np.zeros_like(params)
    gradient_at(0).add_to(gradient)
    assert (gradient_at(1e-3).loss - gradient_at(-1e-3).loss) / 2e-3 == pytest.approx(
        gradient @ direction, rel=0.01
    )
    assert network._compute_gradient(
        halves[0], params, (range(6),), sizes
    ).inputs.tolist() == [0, 1, 3, 4, 5]
    classifier = network.NetworkClassifier(
        (0, 1, 2), np.arange(6), 6, tuple(network._unflatten_layers(params, sizes))
    )
    assert -np.log(
        classifier.scores(batch.features)[classes, np.arange(600)]
    ).sum() == pytest.approx(loss, rel=1e-5)


def test_fit_reports_non_convergence_at_max_iterations(spark, matrix, classes):
    (fitted,) = LogisticRegression(max_iterations=3).fit(
        make_training_data(spark, matrix, classes, 40), [(range(6),)]
    )
    assert (fitted.report.iterations, fitted.report.converged) == (3, False)


@pytest.mark.parametrize(
    "learner",
    [
        LogisticRegression(),
        RandomForest(n_trees=4, task_rows=20),
        GradientBoosting(max_rounds=11, max_leaves=4),
    ],
    ids=["logreg", "forest", "boosting"],
)
def test_fit_is_unaffected_by_cache_eviction(
    spark, matrix, classes, monkeypatch, learner
):
    data = make_training_data(spark, matrix, classes, 3)
    original_one_pass = Passes._one_pass
    pass_counter = count(1)
    (baseline,) = learner.fit(data, [(range(6),)])

    def run_pass_with_eviction(passes, model):
        if next(pass_counter) % 4 == 0:
            jsc = spark.sparkContext._jsc
            for rdd_id in jsc.getPersistentRDDs():
                jsc.sc().env().blockManager().master().removeRdd(rdd_id, True)
        return original_one_pass(passes, model)

    monkeypatch.setattr(Passes, "_one_pass", run_pass_with_eviction)
    (refitted,) = learner.fit(data, [(range(6),)])
    assert next(pass_counter) > 8
    assert predict_scores(spark, refitted, matrix) == pytest.approx(
        predict_scores(spark, baseline, matrix)
    )


def test_passes_recompute_unpersisted_batches(spark):
    ship_package(spark)
    with Passes(spark.sparkContext.parallelize([1, 2, 3], 2)) as passes:
        for _ in range(13):
            passes.advance(lambda batch: batch * 2)
            passes.total(np.multiply, np.add, 1)
        passes.batches.unpersist(blocking=True)
        assert passes.total(np.multiply, np.add, 10) == 60 * 2**13
        assert b"ReliableCheckpointRDD" in passes.batches.toDebugString()


@pytest.mark.parametrize(
    ("n_numbers", "n_tasks", "n_parts"), [(1, 14, 1), (10**9, 5, 5), (3 * 10**6, 36, 3)]
)
def test_aggregates_are_independent_of_size_and_partition_count(
    spark, n_numbers, n_tasks, n_parts
):
    ship_package(spark)
    with Passes(spark.sparkContext.parallelize(range(10), n_tasks)) as passes:
        assert passes.total(np.multiply, np.add, 2, n_numbers) == 90
        parts = passes.decide_in_parts(
            np.multiply, np.array_split, np.add, np.negative, np.arange(20), n_numbers
        )
    assert (
        len(parts) == n_parts and (np.concatenate(parts) == -45 * np.arange(20)).all()
    )


def test_overrides_change_only_specified_hyperparameters():
    forest = get_learner("random_forest", n_trees=7)
    assert (forest.n_trees, forest.min_leaf_rows, forest.balanced) == (7, 2, True)
    assert get_learner("random_forest").n_trees == 300
