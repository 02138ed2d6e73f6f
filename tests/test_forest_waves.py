"""Tests that shuffle files for a forest's replicated rows are cleaned up after each wave of tasks."""

from pathlib import Path

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from impactband.models import forest, node_table
from tests.matrices import predict_scores, make_training_data


def list_shuffle_ids_on_disk(spark) -> set[str]:
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file.name.split("_")[1]
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_multi_wave_fit_and_predict_preserve_scores_and_clean_up_shuffle_files(
    spark, matrix, classes, monkeypatch
):
    data = make_training_data(
        spark, matrix, np.where(np.arange(600) % 7, classes, 1), 3
    )
    estimator = forest.RandomForest(n_trees=5, task_rows=100)
    expected = predict_scores(spark, estimator.fit(data, [(range(6),)])[0], matrix)
    shuffle_snapshots = []
    original_cleanup = RDD.cleanShuffleDependencies

    def clean_and_record_shuffle_ids(rdd, blocking=False):
        original_cleanup(rdd, blocking)
        if blocking:
            shuffle_snapshots.append(list_shuffle_ids_on_disk(spark))

    def assert_no_leaked_shuffle_files():
        assert (
            len(shuffle_snapshots) > 2 and shuffle_snapshots[-1] <= shuffle_snapshots[0]
        )
        shuffle_snapshots.clear()

    monkeypatch.setattr(RDD, "cleanShuffleDependencies", clean_and_record_shuffle_ids)
    monkeypatch.setattr(forest, "_BUNDLE_ROWS", 150)
    (model,) = estimator.fit(data, [(range(6),)])
    assert_no_leaked_shuffle_files()

    monkeypatch.setattr(node_table, "_TASK_NODES", 1)
    assert (predict_scores(spark, model, matrix) == expected).all()
    assert_no_leaked_shuffle_files()
    nodes_df = model.nodes(spark).withColumn("amounts", F.slice("shares", 1, 3))
    node_table_model = node_table.AveragedLeavesClassifier(
        model.bands, model.columns, model.width, nodes_df
    )
    assert predict_scores(spark, node_table_model, matrix) == pytest.approx(
        expected, abs=1e-6
    )
    assert_no_leaked_shuffle_files()
