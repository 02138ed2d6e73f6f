"""Test that optimization stays on the executors even when the shared folder is only accessible through Spark."""

import pickle
from dataclasses import replace

import pytest
from pyspark import RDD

from impactband.models import search
from impactband.models.linear import LinearSvm, LogisticRegression
from impactband.sources import storage
from tests.matrices import make_training_data


def hide_shared_folder(monkeypatch) -> None:
    monkeypatch.setattr(
        storage, "full_uri", lambda spark, path: "sparkonly://store/shared"
    )


@pytest.mark.parametrize("learner", [LogisticRegression, LinearSvm])
def test_gradients_are_not_collected_when_tasks_cannot_access_shared_folder(
    spark, matrix, classes, monkeypatch, learner
):
    data = replace(make_training_data(spark, matrix, classes, 3), width=100_000)
    collected_sizes = []
    original_collect = RDD.collect

    def collect_and_record_size(rdd):
        result = original_collect(rdd)
        collected_sizes.append(len(pickle.dumps(result)))
        return result

    hide_shared_folder(monkeypatch)
    monkeypatch.setattr(RDD, "collect", collect_and_record_size)
    (model,) = learner(max_iterations=3).fit(data, [(range(data.width),)])
    assert model.report.iterations == 3
    *iteration_bytes, solution_bytes = collected_sizes[-4:]
    assert (
        sum(iteration_bytes) < 10_000
        and solution_bytes < model.coefficients.nbytes + 1000
    )


@pytest.mark.parametrize("driver_numbers", [0, 200])
def test_cached_search_matches_driver_search(
    spark, matrix, classes, monkeypatch, driver_numbers
):
    data = make_training_data(spark, matrix, classes, 3)
    views = [(range(2), range(2, 6)), (range(2, 6),)]
    driver_models = LogisticRegression(tolerance=1e-3).fit(data, views)
    hide_shared_folder(monkeypatch)
    monkeypatch.setattr(search, "_DRIVER_NUMBERS", driver_numbers)
    monkeypatch.setattr(search, "_LEAST_DRIVER_PASSES", 1)
    monkeypatch.setattr("impactband.models.passes._STEPS_PER_CHECKPOINT", 2)
    for expected, actual in zip(
        driver_models, LogisticRegression(tolerance=1e-3).fit(data, views), strict=True
    ):
        assert actual.report == expected.report
        assert (actual.coefficients == expected.coefficients).all()
