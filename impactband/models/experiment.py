"""Fit features and classifiers as one unit, on a single training set or in every fold.

Trials that are fitted together share their work: each feature block is fitted and applied once, and
trials with the same learner share its passes over the data.
"""

from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from impactband.errors import InvalidData, InvalidRequest
from impactband.features.base import FULL_TRAINING_SET, Block, TrainingSets
from impactband.features.space import FeatureSpace
from impactband.functions.labels import band_to_label, per_band_column
from impactband.models.base import Classifier, Learner, TrainingData
from impactband.models.baselines import as_predictions
from impactband.operators.balance import band_sizes
from impactband.runtime import cached, map_concurrently, small_arrow_batches
from impactband.settings import BAND_LABELS

# One fold scans its rows while another updates its model. More would add driver load without improving throughput.
_MAX_CONCURRENT_FOLDS = 2


@dataclass(frozen=True)
class Trial:
    """A learner and its input feature blocks."""

    blocks: tuple[Block, ...]
    learner: Learner

    def __post_init__(self) -> None:
        signed = sorted({block.group for block in self.blocks if block.can_be_negative})
        if signed and self.learner.needs_non_negative:
            message = f"{type(self.learner).__name__} cannot use features that may be negative: {', '.join(signed)}"
            raise InvalidRequest("negative_features", message)


@dataclass(frozen=True)
class Model:
    """A fitted feature space and the classifier trained on it."""

    space: FeatureSpace
    classifier: Classifier

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``features``, the ``scores`` of the fitted bands and the predicted band label, ``y_pred``."""
        scored_df = self.classifier.add_scores(self.space.transform(df), "scores")
        return scored_df.withColumn(
            "y_pred", band_to_label(self.classifier.best_band(col("scores")))
        )

    def score_columns(self, prefix: str, absent: float | None = None) -> list[Column]:
        """Return one named score column per band; ``absent`` is the default for bands unseen in training."""
        return [
            self.classifier.score_of(col("scores"), band, absent).alias(
                per_band_column(prefix, label)
            )
            for band, label in enumerate(BAND_LABELS)
        ]


@dataclass(frozen=True)
class FittedTrials:
    """The classifiers of several trials over one shared feature space, and the training band sizes."""

    trials: Mapping[str, Trial]
    space: FeatureSpace
    classifiers: Mapping[str, Classifier]
    band_sizes: Mapping[int, int]

    def model(self, name: str) -> Model:
        """Return a standalone model for one trial, with only the feature blocks it uses."""
        space = self.space.restricted(self.trials[name].blocks)
        return Model(
            space,
            replace(
                self.classifiers[name],
                columns=np.arange(space.width),
                width=space.width,
            ),
        )

    def predictions(self, papers: DataFrame) -> DataFrame:
        """Return one row per paper and ``trial`` with ``y_true`` and ``y_pred``."""
        df = self.space.transform(papers)
        predicted_bands = {}
        for index, (name, classifier) in enumerate(self.classifiers.items()):
            df = classifier.add_scores(df, f"_scores_{index}")
            predicted_bands[name] = classifier.best_band(col(f"_scores_{index}"))
        return as_predictions(df, predicted_bands)


def _get_distinct_blocks(trials: Mapping[str, Trial]) -> list[Block]:
    sorted_trials = sorted(trials.values(), key=lambda trial: -len(trial.blocks))
    return list(
        dict.fromkeys(block for trial in sorted_trials for block in trial.blocks)
    )


def select_required_columns(
    papers: DataFrame, trials: Mapping[str, Trial], *extra: str
) -> DataFrame:
    """Select only the columns needed to fit and score the trials, to avoid caching unused ones."""
    return papers.select(
        *dict.fromkeys(
            [
                "id",
                "band",
                *extra,
                *(block.column for block in _get_distinct_blocks(trials)),
            ]
        )
    )


def _fit_classifiers(
    train_df: DataFrame,
    trials: Mapping[str, Trial],
    space: FeatureSpace,
    band_counts: Mapping[int, int],
    siblings: int,
) -> FittedTrials:
    learners = list(dict.fromkeys(trial.learner for trial in trials.values()))
    columns = [*select_required_columns(train_df, trials).columns, "features"]
    pieces = space.pieces()
    features_df = space.transform(train_df).select(*columns)
    data = TrainingData(
        features_df,
        space.width,
        band_counts,
        siblings * len(learners),
        units=space.units(),
        pieces=pieces,
        unpieced_rows=(
            space.transform(train_df, without=list(pieces)).select(*columns)
            if pieces
            else None
        ),
        common_words=partial(space.common_words, train_df),
    )

    def fit_learner(learner: Learner) -> dict[str, Classifier]:
        names = [name for name, trial in trials.items() if trial.learner == learner]
        views = [
            tuple(
                span
                for block, span in space.spans.items()
                if block in trials[name].blocks
            )
            for name in names
        ]
        return dict(zip(names, learner.fit(data, views)))

    with cached(features_df) if len(learners) > 1 else nullcontext():
        classifiers = reduce(
            dict.__or__, map_concurrently(train_df.sparkSession, fit_learner, learners)
        )
    return FittedTrials(
        trials, space, {name: classifiers[name] for name in trials}, band_counts
    )


def fit_trials(train_df: DataFrame, trials: Mapping[str, Trial]) -> FittedTrials:
    """Fit every trial on ``train_df``, which must have ``id`` and ``band`` columns."""
    with small_arrow_batches(train_df.sparkSession), cached(
        select_required_columns(train_df, trials)
    ) as papers:
        band_counts = band_sizes(papers)
        if not band_counts:
            raise InvalidData("there are no training papers")
        training_sets = TrainingSets.whole(papers, sum(band_counts.values()))
        space = FeatureSpace.fit_sets(training_sets, _get_distinct_blocks(trials))[
            FULL_TRAINING_SET
        ]
        return _fit_classifiers(papers, trials, space, band_counts, siblings=1)


def fit_model(train_df: DataFrame, blocks: Sequence[Block], learner: Learner) -> Model:
    """Fit a single learner on the given feature blocks."""
    return fit_trials(train_df, {"model": Trial(tuple(blocks), learner)}).model("model")


def fit_folds(
    papers: DataFrame, trials: Mapping[str, Trial], at_once: int | None = None
) -> dict[int, FittedTrials]:
    """Hold out each ``fold`` of ``papers`` and fit features and trials on the remaining folds.

    Up to ``at_once`` folds (two by default) are fitted concurrently.
    The papers are read several times, so they should be cached or checkpointed.
    """
    count_rows = papers.groupBy("fold", "band").count().collect()
    train_counts: dict[int, dict[int, int]] = {
        fold: {} for fold, _, _ in sorted(count_rows)
    }
    if len(train_counts) < 2:
        raise InvalidData("cross-validation needs papers in at least two folds")
    for fold, band, count in count_rows:
        for other_fold in train_counts.keys() - {fold}:
            train_counts[other_fold][band] = (
                train_counts[other_fold].get(band, 0) + count
            )

    training_sets = TrainingSets(
        papers, {fold: sum(counts.values()) for fold, counts in train_counts.items()}
    )
    spaces = FeatureSpace.fit_sets(training_sets, _get_distinct_blocks(trials))
    at_once = min(at_once or _MAX_CONCURRENT_FOLDS, len(train_counts))

    def fit_fold(fold: int) -> FittedTrials:
        siblings = min(
            at_once,
            len(train_counts) - list(train_counts).index(fold) // at_once * at_once,
        )
        return _fit_classifiers(
            papers.filter(col("fold") != fold),
            trials,
            spaces[fold],
            train_counts[fold],
            siblings,
        )

    return dict(
        zip(
            train_counts,
            map_concurrently(papers.sparkSession, fit_fold, train_counts, at_once),
        )
    )
