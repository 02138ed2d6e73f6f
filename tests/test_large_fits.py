"""Scalability tests for model training: little data is collected to the driver and task memory is bounded."""

import pickle
import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD
from pyspark.sql.functions import col

from impactband.features.sets import get_ablation_blocks
from impactband.models import comparison, search, serving
from impactband.models.base import TrainingData
from impactband.models.bayes import MultinomialBayes
from impactband.models.experiment import Trial
from impactband.models.levels import Levels
from impactband.models.linear import LinearClassifier, LinearSvm, LogisticRegression
from impactband.models.network import NeuralNetwork
from impactband.models.passes import Passes
from impactband.models.products import stack_as_columns, choose_layout
from impactband.plans import experiments
from impactband.runtime import ship_package
from tests.matrices import to_sparse_rows, make_training_data

N_FEATURES = 100_000


@pytest.fixture
def fetched(monkeypatch) -> list[int]:
    """Record the serialized size in bytes of each result that RDD.collect returns to the driver."""
    sizes, original_collect = [], RDD.collect

    def collect_and_record_size(rdd):
        result = original_collect(rdd)
        sizes.append(len(pickle.dumps(result)))
        return result

    monkeypatch.setattr(RDD, "collect", collect_and_record_size)
    return sizes


@pytest.fixture
def wide(spark, matrix, classes) -> TrainingData:
    """Return high-dimensional training data in which only the first few features are populated."""
    data = make_training_data(spark, matrix, classes, 3)
    return TrainingData(data.rows, N_FEATURES, data.band_sizes)


def test_wide_model_optimizer_history_is_not_stored_on_driver(wide):
    tracemalloc.start()
    (model,) = LogisticRegression(max_iterations=12, tolerance=0).fit(
        wide, [(range(N_FEATURES),)]
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert model.report.iterations > 8
    assert peak_bytes < 8 * model.coefficients.nbytes


@pytest.mark.parametrize("learner", [LogisticRegression, LinearSvm])
def test_wide_model_gradients_are_not_collected_to_driver(wide, fetched, learner):
    (model,) = learner(max_iterations=4).fit(wide, [(range(N_FEATURES),)])
    assert model.report.iterations == 4
    *iteration_bytes, solution_bytes = fetched[-5:]
    assert (
        sum(iteration_bytes) < 10_000
        and solution_bytes < model.coefficients.nbytes + 1000
    )


@pytest.mark.parametrize("driver_numbers", [0, 200])
def test_optimizer_results_match_on_driver_and_executors(
    spark, matrix, classes, monkeypatch, driver_numbers
):
    data = make_training_data(spark, matrix, classes, 3)
    views = [(range(2), range(2, 6)), (range(2, 6),)]
    driver_models = LogisticRegression(tolerance=1e-5).fit(data, views)
    monkeypatch.setattr(search, "_DRIVER_NUMBERS", driver_numbers)
    monkeypatch.setattr(search, "_LEAST_DRIVER_PASSES", 1)
    for expected, actual in zip(
        driver_models, LogisticRegression(tolerance=1e-5).fit(data, views), strict=True
    ):
        assert actual.report == expected.report
        assert (actual.coefficients == expected.coefficients).all()


def make_term_counts(n_rows: int, n_terms: int) -> np.ndarray:
    """Generate counts of frequent and rare terms (mostly 0 or 1), randomly scaled per row. Some rows are all zeros."""
    rng = np.random.default_rng(4)
    counts = rng.poisson(np.geomspace(0.3, 0.001, n_terms), (n_rows, n_terms))
    counts[::9] = 0
    return counts * rng.random((n_rows, 1))


@pytest.mark.parametrize(
    "values",
    [
        make_term_counts(700, 900),
        -make_term_counts(50, 300),
        np.zeros((3, 5)),
        np.random.default_rng(0).normal(size=(900, 90)),
    ],
    ids=["terms", "negative", "empty", "dense"],
)
def test_matrix_layout_operations_match_numpy(values):
    rows = choose_layout(to_sparse_rows(values))
    rng = np.random.default_rng(0)
    row_weights, column_weights = (rng.random((5, size)) for size in values.shape)
    totals = stack_as_columns([column_weights])
    rows.add_column_sums(stack_as_columns([row_weights]), totals)
    assert totals[:-1].T == pytest.approx(
        column_weights + row_weights @ values, abs=1e-11
    )
    assert rows.row_sums(stack_as_columns([column_weights])) == pytest.approx(
        values @ column_weights.T, abs=1e-11
    )
    assert rows.power_sums() == pytest.approx(
        np.array([values != 0, values, values**2]).sum(axis=1)
    )
    assert (rows.dense(np.array([0, 3])) == values[:, [0, 3]]).all()


def test_term_matrix_layout_more_than_halves_serialized_size():
    rows = to_sparse_rows(make_term_counts(3000, 900))
    assert len(pickle.dumps(choose_layout(rows))) < len(pickle.dumps(rows)) / 2


def test_feature_units_do_not_affect_coefficients(spark):
    units = np.linspace(1, 9, 60)
    data = make_training_data(
        spark, make_term_counts(300, 60) * units, np.arange(300) % 3, 3
    )
    estimator = LogisticRegression(max_iterations=6)
    views = [(range(20), range(20, 60))]
    (unscaled_model,), (scaled_model,) = estimator.fit(data, views), estimator.fit(
        replace(data, units=units), views
    )
    assert scaled_model.coefficients == pytest.approx(
        unscaled_model.coefficients, abs=1e-10
    )


def test_encoder_evaluation_limits_arrow_batch_size(
    spark, odd_dir, out_dir, monkeypatch
):
    session = spark.newSession()
    original_compare = experiments.compare_on_holdout
    max_batch_bytes = []

    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    def measure_and_compare(*args):
        vectors_df = session.range(0, 5000, 1, 1).selectExpr(
            "array_repeat(double(id), 768)"
        )
        max_batch_bytes.extend(
            max(vectors_df.mapInArrow(get_batch_sizes, "size long").collect())
        )
        return original_compare(*args)

    monkeypatch.setattr(experiments, "compare_on_holdout", measure_and_compare)
    assert (
        experiments.evaluate_title_encoders(
            session, odd_dir, out_dir, dims=(8,)
        ).count()
        == 1
    )
    assert max_batch_bytes[0] < 5 * 2**20
    assert session.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


def test_wide_network_gradients_are_not_collected_to_driver(wide, fetched):
    (model,) = NeuralNetwork(hidden_layers=(16, 256), max_passes=3).fit(
        wide, [(range(N_FEATURES),)]
    )
    assert sum(fetched) - sum(layer.nbytes for layer in model.layers) in range(10_000)


def test_top_features_returns_largest_contributions_including_ties(
    spark, matrix, classes
):
    ship_package(spark)
    coefficients = np.random.default_rng(2).integers(-2, 3, (3, 6)).astype(float)
    classifier = LinearClassifier(
        (0, 1, 3), np.arange(6), 6, coefficients, np.zeros(3), True
    )
    top_features_col = serving._get_top_features(classifier, col("features"), 2)
    rows = (
        make_training_data(spark, matrix, classes, 3)
        .rows.select("id", top_features_col)
        .collect()
    )
    for features, (_, actual) in zip(matrix, sorted(rows), strict=True):
        predicted_class = (coefficients @ features).argmax()
        contributions = {
            index: features[index] * coefficients[predicted_class, index]
            for index in np.flatnonzero(features)
        }
        top_contributions = sorted(contributions.values())[-2:]
        assert (actual["band"], actual["n_known"]) == (
            classifier.bands[predicted_class],
            len(contributions),
        )
        assert actual["feature_index"] == [
            index
            for index, value in contributions.items()
            if value in top_contributions
        ]


def test_repeated_passes_stop_collecting_statistics_to_driver(spark, fetched):
    ship_package(spark)
    with Passes(spark.sparkContext.parallelize(range(8), 8)) as passes:
        for _ in range(3):
            aggregation_fns = (
                lambda batch, size: np.full(size, batch),
                np.array_split,
                np.add,
            )
            assert passes.decide_in_parts(
                *aggregation_fns, np.max, 10**6, 10**6
            ) == [28]
    assert fetched[-1] < 1000


def test_only_bin_edges_are_collected_to_driver(spark, fetched):
    data = make_training_data(
        spark, np.random.default_rng(0).normal(size=(600, 40)), np.arange(600) % 3, 3
    )
    with Passes(data.batches(10**6)) as passes:
        narrow_bins, wide_bins = (
            Levels.fit(passes, np.arange(width) * 2501 % width, 32)
            for width in (50, N_FEATURES)
        )
    assert (narrow_bins.edges == wide_bins.edges).all()
    assert (
        np.diff(narrow_bins.starts)[:80:2]
        == np.diff(wide_bins.starts)[2 * wide_bins.places[:40]]
    ).all()
    assert fetched[-1] < 2 * wide_bins.edges.nbytes


def test_fold_assignments_are_materialized_once_and_read_without_shuffle(
    spark, monkeypatch, capsys
):
    original_fit_folds = comparison.fit_folds
    monkeypatch.setattr(
        comparison,
        "fit_folds",
        lambda df, *args: df.explain() or original_fit_folds(df, *args),
    )
    dev_df = spark.range(40).selectExpr(
        "string(id) AS id", "int(id % 2) AS band", "2020 AS year", "id % 2 AS topic"
    )
    cv_result = comparison.cross_validate(
        dev_df, {"topic": Trial(get_ablation_blocks("topic"), MultinomialBayes())}, 2
    )
    assert "Exchange" not in capsys.readouterr().out
    assert cv_result.results.select("n_test", "fold_macro_f1").collect() == [
        (40, [1.0, 1.0])
    ]


def test_title_embeddings_are_cached_losslessly_as_float32():
    vectors = (
        np.random.default_rng(0)
        .normal(size=(200, 384))
        .astype(np.float32)
        .astype(float)
    )
    rows = choose_layout(to_sparse_rows(vectors))
    assert len(pickle.dumps(rows)) < 4.1 * vectors.size
    assert (rows.dense(np.arange(384)) == vectors).all()
