"""Validate published trees by traversing them node by node on features computed without Spark."""

from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from impactband.models.boosting import GradientBoosting
from impactband.models.forest import RandomForest
from impactband.models.node_table import PART_BITS, AveragedLeavesClassifier
from tests import brute_force
from tests.helpers import collect_rows
from tests.matrices import predict_scores, to_sparse_rows, make_training_data


@pytest.fixture(scope="module")
def study(odd_dir):
    train, test = (
        brute_force.read_labelled_papers(odd_dir, split) for split in ("train", "test")
    )
    features = brute_force.Features("A1_all", train)
    return train, test, dict(zip(features.names, features.matrix(train + test).T))


def group_nodes_by_tree(nodes: list[dict], *keys: str) -> dict[tuple, dict[int, dict]]:
    trees = defaultdict(dict)
    for node in nodes:
        trees[tuple(node[key] for key in keys)][node["node"]] = node
    assert sum(map(len, trees.values())) == len(nodes)
    return trees


def route_rows_to_nodes(
    tree: dict[int, dict], columns: dict[str, np.ndarray]
) -> list[tuple[dict, np.ndarray]]:
    """Return each node paired with the indices of the rows that reach it."""
    node_rows = [(tree[0], np.arange(len(next(iter(columns.values())))))]
    for node, rows in node_rows:
        if node["feature_name"] is not None:
            goes_left = columns[node["feature_name"]][rows] <= node["threshold"]
            node_rows += [
                (tree[node["left_node"]], rows[goes_left]),
                (tree[node["right_node"]], rows[~goes_left]),
            ]
        else:
            assert node["threshold"] is node["left_node"] is node["right_node"] is None
    assert len(node_rows) == len(tree)
    return node_rows


def assert_logged(
    log_entries: list[dict], test_papers: list[dict], scores: np.ndarray
) -> None:
    (entry,) = log_entries
    confusion = (
        brute_force.one_hot_bands(test_papers).T @ np.eye(4)[scores.argmax(axis=1)]
    )
    assert entry["macro_f1"] == pytest.approx(brute_force.macro_f1(confusion), abs=1e-4)
    assert (entry["eval_split"], entry["n_test"]) == ("test", len(test_papers))
    assert entry["macro_f1"] > entry["baseline_macro_f1"] + 0.3


def test_multipart_node_table_matches_forest_scores(spark, matrix, classes):
    noisy_data = make_training_data(
        spark, matrix, np.where(np.arange(600) % 7, classes, 1), 3
    )
    (forest,) = RandomForest(n_trees=4, task_rows=150).fit(noisy_data, [(range(6),)])
    nodes_df = forest.nodes(spark).withColumn("amounts", F.slice("shares", 1, 3))
    assert len({node["node"] >> PART_BITS for node in collect_rows(nodes_df)}) > 3
    table_model = AveragedLeavesClassifier(
        forest.bands, forest.columns, forest.width, nodes_df
    )
    unseen = np.vstack([matrix, matrix * 0.77, matrix * 9])
    assert predict_scores(spark, table_model, unseen) == pytest.approx(
        predict_scores(spark, forest, unseen), abs=1e-6
    )


def test_boosting_stops_early_when_validation_loss_stops_improving(
    spark, matrix, classes
):
    noisy_labels = np.where(
        np.arange(600) % 3, classes, np.random.default_rng(5).integers(0, 3, 600)
    )
    unknown_band_df = make_training_data(
        spark, matrix[:4], np.arange(4), 1
    ).rows.filter("band = 3")
    validation_df = make_training_data(
        spark, matrix[400:], noisy_labels[400:], 2
    ).rows.union(unknown_band_df)
    data = replace(
        make_training_data(spark, matrix[:400], noisy_labels[:400], 2),
        validation=validation_df,
    )
    learner = GradientBoosting(
        learning_rate=0.3, max_leaves=12, min_leaf_rows=2, patience=2, rewinds=False
    )
    (model,) = learner.fit(data, [(range(6),)])

    def compute_validation_loss(n_rounds: int) -> float:
        probabilities = replace(model, rounds=model.rounds[:n_rounds]).scores(
            to_sparse_rows(matrix[400:])
        )
        return -np.log(probabilities[noisy_labels[400:], np.arange(200)]).mean()

    losses = [
        compute_validation_loss(n_rounds) for n_rounds in range(len(model.rounds) + 1)
    ]
    assert 0 < np.argmin(losses) == len(model.rounds) - 2
