"""Use any multiclass Spark ML classifier in the experiment harness."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Estimator, Transformer
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from impactband.features.space import as_ml_vector
from impactband.models.base import (
    Classifier,
    Learner,
    TrainingData,
    FeatureView,
    view_columns,
)
from impactband.runtime import cached, map_concurrently


def _with_feature_vector(
    df: DataFrame, feature_indices: np.ndarray, n_features: int
) -> DataFrame:
    """Add ``_inputs``, a Spark ML vector of the selected features."""
    vector = as_ml_vector(col("features"), n_features)
    if len(feature_indices) == n_features:
        return df.withColumn("_inputs", vector)
    slicer = VectorSlicer(
        inputCol="_vector", outputCol="_inputs", indices=feature_indices.tolist()
    )
    return slicer.transform(df.withColumn("_vector", vector)).drop("_vector")


@dataclass(frozen=True, eq=False)
class SparkMlClassifier(Classifier):
    """Scores rows with the fitted ``model``'s probabilities, falling back to its raw predictions."""

    model: Transformer

    def add_scores(self, df: DataFrame, output_col: str) -> DataFrame:
        scored_df = self.model.transform(
            _with_feature_vector(df, self.columns, self.width)
        )
        score_col = (
            "probability" if "probability" in scored_df.columns else "rawPrediction"
        )
        return scored_df.select(
            *df.columns, vector_to_array(col(score_col)).alias(output_col)
        )


@dataclass(frozen=True)
class SparkMlLearner(Learner):
    """Fits a copy of ``estimator`` per feature view. ``balanced`` requires an estimator that supports ``weightCol``."""

    estimator: Estimator
    balanced: bool = False

    def fit(
        self, data: TrainingData, views: Sequence[FeatureView]
    ) -> list[SparkMlClassifier]:
        def fit_view(view: FeatureView) -> SparkMlClassifier:
            feature_indices = view_columns(view)
            label = data.class_number()
            weight = lit(data.class_weights(self.balanced).tolist())[label]
            train_df = _with_feature_vector(
                data.rows, feature_indices, data.width
            ).select("_inputs", label.alias("y"), weight.alias("w"))
            params = {"featuresCol": "_inputs", "labelCol": "y"} | (
                {"weightCol": "w"} if self.balanced else {}
            )
            with cached(train_df):
                model = self.estimator.copy().setParams(**params).fit(train_df)
            return SparkMlClassifier(data.bands, feature_indices, data.width, model)

        return map_concurrently(data.rows.sparkSession, fit_view, views)
