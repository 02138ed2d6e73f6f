"""Closed-form naive Bayes, fitted with a single aggregation that sums each feature per band."""

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, inline

from impactband.models.base import Learner, TrainingData, FeatureView, view_columns
from impactband.models.linear import LinearClassifier


@dataclass(frozen=True)
class _NaiveBayes(Learner):
    smoothing: float = 0.5

    needs_non_negative: ClassVar[bool] = True
    gives_probabilities: ClassVar[bool]

    @abstractmethod
    def weights(
        self, feature_sums: np.ndarray, class_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute coefficients and intercepts from per-class feature sums and row counts."""

    def log_shares(self, feature_sums: np.ndarray) -> np.ndarray:
        """Return the smoothed log probability of each feature, normalized per row."""
        smoothed = feature_sums + self.smoothing
        return np.log(smoothed / smoothed.sum(axis=1, keepdims=True))

    def fit(
        self, data: TrainingData, views: Sequence[FeatureView]
    ) -> list[LinearClassifier]:
        aggregated = (
            data.rows.select(data.class_number().alias("class"), "features.*")
            .select("class", inline(arrays_zip("indices", "values")))
            .groupBy("class", "indices")
            .agg(F.sum("values").alias("sum"))
            .toArrow()
        )
        sums = np.zeros((len(data.bands), data.width))
        sums[aggregated["class"].to_numpy(), aggregated["indices"].to_numpy()] = (
            aggregated["sum"].to_numpy()
        )
        class_counts = np.array([data.band_sizes[band] for band in data.bands])
        return [
            LinearClassifier(
                data.bands,
                columns,
                data.width,
                *self.weights(sums[:, columns], class_counts),
                self.gives_probabilities
            )
            for columns in map(view_columns, views)
        ]


@dataclass(frozen=True)
class MultinomialBayes(_NaiveBayes):
    """Multinomial naive Bayes with one term distribution per band. Unlike in Spark ML, priors are not smoothed."""

    gives_probabilities: ClassVar[bool] = True

    def weights(
        self, feature_sums: np.ndarray, class_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self.log_shares(feature_sums), np.log(class_counts / class_counts.sum())


@dataclass(frozen=True)
class ComplementBayes(_NaiveBayes):
    """Complement naive Bayes: scores a band by how poorly all *other* bands fit a title (Rennie et al., 2003).

    Each band's weights are estimated from a similar amount of text, which helps with class imbalance.
    """

    gives_probabilities: ClassVar[bool] = False

    def weights(
        self, feature_sums: np.ndarray, class_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return -self.log_shares(feature_sums.sum(axis=0) - feature_sums), np.zeros(
            len(class_counts)
        )
