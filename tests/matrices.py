"""Convert dense matrices to the sparse row formats used by learners and classifiers."""

import numpy as np
from pyspark.sql.functions import col

from impactband.models.base import TrainingData
from impactband.models.matrix import SparseRows
from impactband.runtime import create_local_df


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    rows, columns = np.nonzero(matrix)
    lengths = np.count_nonzero(matrix, axis=1)
    return SparseRows(
        lengths, columns.astype(np.int32), matrix[rows, columns], matrix.shape[1]
    )


def _make_features_df(spark, matrix, labels):
    rows = [
        (
            f"W{i:06d}",
            int(band),
            {"indices": np.flatnonzero(row).tolist(), "values": row[row != 0].tolist()},
        )
        for i, (row, band) in enumerate(zip(matrix, labels))
    ]
    return create_local_df(
        spark,
        rows,
        "id string, band int, features struct<indices: array<int>, values: array<double>>",
    )


def make_training_data(spark, matrix, labels, n_partitions: int) -> TrainingData:
    """Build training data partitioned by class, so that no single task sees all rows."""
    class_counts = dict(enumerate(np.bincount(labels).tolist()))
    return TrainingData(
        _make_features_df(spark, matrix, labels).repartition(n_partitions, col("band")),
        matrix.shape[1],
        class_counts,
    )


def predict_scores(spark, classifier, matrix) -> np.ndarray:
    """Return one score vector per input row, in input order."""
    scored_df = classifier.add_scores(
        _make_features_df(spark, matrix, np.zeros(len(matrix))), "scores"
    )
    return np.array(
        [scores for _, scores in sorted(scored_df.select("id", "scores").collect())]
    )
