"""Evaluate trials on a holdout set or by cross-validation, and report the results."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    stddev_pop,
    struct,
    when,
)

from impactband.functions.labels import per_band_column
from impactband.models.baselines import baseline_predictions
from impactband.models.experiment import (
    Trial,
    fit_folds,
    fit_trials,
    select_required_columns,
)
from impactband.operators import metrics
from impactband.operators.balance import majority_band
from impactband.operators.sampling import stratified_folds
from impactband.runtime import (
    checkpoint_to_table,
    scratch_folder,
    materialize_report,
    small_arrow_batches,
    spread,
)
from impactband.settings import BAND_LABELS, N_FOLDS, SEED
from impactband.sources.run_log import RunLog
from impactband.sources.storage import publish_csv

_REPORTED_SCORES = ("accuracy", "macro_f1", "baseline_accuracy", "baseline_macro_f1")


def lookup_by_trial(values: Mapping[str, object]) -> Column:
    """Look up each row's ``trial`` in ``values``, returning null if it is missing."""
    return coalesce(
        *[when(col("trial") == name, value) for name, value in values.items()]
    )


@dataclass(frozen=True)
class Comparison:
    """Confusion matrix ``cells`` for a set of trials, and their ``results`` with one row per ``trial``.

    Both are materialized. Their size depends on the number of trials and bands, not on the input size.
    """

    cells: DataFrame
    results: DataFrame

    @classmethod
    def of(cls, predictions: DataFrame, band_sizes: Mapping[int, int]) -> "Comparison":
        """Evaluate ``predictions`` with the majority training band as baseline. ``n_fit`` is the training row count."""
        cells = materialize_report(metrics.confusion_cells(predictions, ["trial"]))
        with_baseline = cells.withColumn(
            "baseline_label", lit(BAND_LABELS[majority_band(band_sizes)])
        )
        results = _compute_trial_metrics(with_baseline).withColumn(
            "n_fit", lit(sum(band_sizes.values())).cast("long")
        )
        return cls(cells, materialize_report(results))

    def union(self, other: "Comparison") -> "Comparison":
        """Combine the trials of both comparisons."""
        return Comparison(
            self.cells.unionByName(other.cells), self.results.unionByName(other.results)
        )

    def table(self, trial_alias: str, *columns: str) -> DataFrame:
        """Select the trial name, the SQL expressions in ``columns``, the confusion matrix, accuracy and macro F1."""
        return self.results.selectExpr(
            f"trial AS {trial_alias}", *columns, "confusion", "accuracy", "macro_f1"
        )

    def write_report(self, path: str, trial_alias: str) -> None:
        """Publish the metrics as CSV, including baseline metrics and per-band F1."""
        per_band = [per_band_column("f1", label) for label in BAND_LABELS]
        publish_csv(
            self.results.select(
                col("trial").alias(trial_alias), "n_test", *_REPORTED_SCORES, *per_band
            ),
            path,
        )

    def write_confusions(self, path: str, trials: Sequence[str]) -> None:
        """Publish the confusion matrices for ``trials`` as CSV, including counts normalized by true band."""
        publish_csv(
            metrics.confusion_matrix(
                self.cells.filter(col("trial").isin(*trials)), ["trial"]
            ),
            path,
        )

    def append_to(
        self,
        log: RunLog,
        model_names: Mapping[str, str],
        eval_split: str,
        notes: Column | str,
    ) -> None:
        """Log each trial in ``model_names`` under its model name, using the trial name as the feature set."""
        run_metadata = {
            "ref_id": lookup_by_trial(
                {name: ref_id for ref_id, name in enumerate(model_names, start=1)}
            ),
            "model": lookup_by_trial(model_names),
            "feature_set": col("trial"),
            "eval_split": lit(eval_split),
            "notes": lit(notes),
        }
        log.append(
            self.results.filter(col("trial").isin(*model_names)).withColumns(
                run_metadata
            )
        )


def _compute_trial_metrics(cells: DataFrame) -> DataFrame:
    confusion_matrices = broadcast(metrics.flat_confusion_matrix(cells, ["trial"]))
    return metrics.scores(cells, ["trial"], BAND_LABELS).join(
        confusion_matrices, "trial"
    )


def compare_on_holdout(
    train: DataFrame,
    held_out: DataFrame,
    trials: Mapping[str, Trial],
    baselines: Sequence[str] = (),
    seed: int = SEED,
) -> Comparison:
    """Fit on ``train`` and evaluate once on ``held_out``, along with any named baselines. Adds ``n_features``."""
    fitted = fit_trials(spread(train, "id"), trials)
    predictions = fitted.predictions(spread(held_out, "id"))
    if baselines:
        baseline_preds = baseline_predictions(held_out, fitted.band_sizes, seed)
        predictions = predictions.unionByName(
            baseline_preds.filter(col("trial").isin(*baselines))
        )
    comparison = Comparison.of(predictions, fitted.band_sizes)
    feature_counts = {
        name: len(classifier.columns) for name, classifier in fitted.classifiers.items()
    }
    n_features = lookup_by_trial(feature_counts | dict.fromkeys(baselines, 0)).cast(
        "long"
    )
    return Comparison(
        comparison.cells, comparison.results.withColumn("n_features", n_features)
    )


def with_folds(
    dev: DataFrame,
    trials: Mapping[str, Trial],
    n_folds: int = N_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Select the columns of ``dev`` that the trials need and add a ``fold`` column stratified by band and year.

    Fold-independent block columns, such as title terms, are added here so they are computed only once.
    """
    papers = spread(
        stratified_folds(
            select_required_columns(dev, trials, "year"), n_folds=n_folds, seed=seed
        ),
        "id",
    )
    blocks = dict.fromkeys(block for trial in trials.values() for block in trial.blocks)
    return papers.withColumns(
        {
            name: column
            for block in blocks
            for name, column in block.shared_columns().items()
        }
    )


def cross_validate(
    dev: DataFrame,
    trials: Mapping[str, Trial],
    n_folds: int = N_FOLDS,
    seed: int = SEED,
    at_once: int | None = None,
) -> Comparison:
    """Evaluate the pooled out-of-fold predictions of each trial. Features are refitted in every fold.

    Adds ``fold_macro_f1`` (in fold order), ``fold_f1_mean`` and ``fold_f1_std``.
    """
    spark, fold_cells = dev.sparkSession, []
    with scratch_folder(spark) as scratch_dir, small_arrow_batches(spark):
        # Caching would keep the fold assignment lineage in every downstream plan and all title terms on the heap.
        papers = checkpoint_to_table(
            with_folds(dev, trials, n_folds, seed), scratch_dir
        )
        for fold, fitted in fit_folds(papers, trials, at_once).items():
            predictions = fitted.predictions(
                papers.filter(col("fold") == fold)
            ).withColumn("fold", lit(fold))
            fold_cells.append(
                materialize_report(
                    metrics.confusion_cells(predictions, ["trial", "fold"])
                )
            )
    cells = reduce(DataFrame.union, fold_cells).coalesce(1)
    fold_metrics = (
        metrics.fold_scores(cells, ["trial"])
        .groupBy("trial")
        .agg(
            sort_array(collect_list(struct("fold", "macro_f1")))["macro_f1"].alias(
                "fold_macro_f1"
            ),
            avg("macro_f1").alias("fold_f1_mean"),
            stddev_pop("macro_f1").alias("fold_f1_std"),
        )
    )
    return Comparison(
        cells,
        materialize_report(
            _compute_trial_metrics(cells).join(broadcast(fold_metrics), "trial")
        ),
    )
