"""Shared code for random forests and boosting: a single training data read for all views, and the split search."""

from abc import abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from typing import Any

import numpy as np

from impactband.models.base import (
    Batch,
    Classifier,
    Learner,
    TrainingData,
    FeatureView,
    view_columns,
)
from impactband.models.passes import Passes
from impactband.models.trees import Splits, SplitStatistics
from impactband.runtime import map_concurrently

# Large batches leave fewer statistics to merge.
BATCH_VALUES = 4_000_000


def narrowed(columns: np.ndarray, batch: Batch) -> Batch:
    """Return the batch with only the given feature ``columns``."""
    return batch._replace(features=batch.features.select(columns))


def find_splits(
    passes: Passes,
    compute_stats: Callable[[Any, Any], SplitStatistics],
    select_splits: Callable[[SplitStatistics], Splits],
    model: Any,
    stats_size: int,
) -> tuple[np.ndarray, Splits]:
    """Return the leaf totals over all batches and the splits selected from each shard of the statistics."""

    def evaluate_shard(stats: SplitStatistics) -> tuple[np.ndarray, Splits]:
        return stats.totals, select_splits(stats)

    shard = SplitStatistics.parts
    merge = SplitStatistics.merge
    results = passes.decide_in_parts(
        compute_stats, shard, merge, evaluate_shard, model, stats_size, at_once=True
    )
    return results[0][0], Splits.joined([splits for _, splits in results])


class TreeLearner(Learner):
    """Fits one ensemble per feature view, concurrently."""

    seed: int

    @abstractmethod
    def fit_view(
        self, batches: Passes, data: TrainingData, view: FeatureView
    ) -> Classifier:
        """Fit an ensemble on ``batches``, which hold only the features of ``view``."""

    def fit(self, data: TrainingData, views: Sequence[FeatureView]) -> list[Classifier]:
        data = replace(data, siblings=data.siblings * len(views))

        def select_and_fit(view: FeatureView) -> Classifier:
            with Passes(
                source.batches.map(partial(narrowed, view_columns(view)))
            ) as batches:
                return self.fit_view(batches, data, view)

        with Passes(data.batches(BATCH_VALUES, self.seed)) as source:
            return map_concurrently(data.rows.sparkSession, select_and_fit, views)
