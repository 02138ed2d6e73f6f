"""Jobs that compare models and feature sets on the frozen split.

Macro F1 is the primary metric: the bands are imbalanced, so accuracy alone rewards predicting the majority class.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, desc, format_string, get, lit

from impactband.errors import InvalidRequest, validate_choice
from impactband.features import embeddings
from impactband.features.numbers import NumberBlock
from impactband.features.sets import TEXT_MODES, get_ablation_blocks, get_feature_blocks
from impactband.models.base import Learner
from impactband.models.baselines import (
    baseline_predictions,
    compute_baseline_probabilities,
)
from impactband.models.comparison import (
    Comparison,
    compare_on_holdout,
    cross_validate,
    lookup_by_trial,
)
from impactband.models.experiment import Trial
from impactband.models.registry import get_learner
from impactband.operators import quality
from impactband.operators.balance import band_sizes
from impactband.operators.bands import with_fixed_band
from impactband.operators.metrics import with_verdict
from impactband.operators.runs import COMPARED_SETS, LEADERBOARD_COLUMNS
from impactband.operators.sampling import stratified_split
from impactband.plans.refusal import return_empty_if_invalid
from impactband.runtime import (
    checkpoint_to_table,
    run_concurrently,
    create_local_df,
    map_concurrently,
    small_arrow_batches,
    spread,
)
from impactband.settings import BANDS, N_FOLDS, SEED
from impactband.sources.dataset import Dataset, read_dataset
from impactband.sources.run_log import APPEND_ORDER, RunLog
from impactband.sources.storage import resolve_output_dir, publish, publish_csv
from impactband.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

PLAIN_LOGREG = get_learner("logreg", balanced=False)
BALANCED_LOGREG = get_learner("logreg")

VENUE_ABLATION = ("title+meta+refs", "title+meta+refs+venue", "venue")
TITLE_ABLATION = ("title", "title+meta+refs", "meta+refs", "topic", "refs")
BLOCK_COMBINATIONS = (
    "title",
    "refs",
    "venue",
    "meta+refs",
    "title+meta+refs",
    "title+meta+refs+venue",
)
NARROW_SETS = ("A3_venue_only", "B3_meta_only")

_TRAIN_AND_VAL = ("n_fit AS n_train", "n_test AS n_val")


@dataclass(frozen=True)
class Experiment:
    """Experiment configuration: a feature set name and a model name, with optional overrides for each."""

    feature_set: str
    model: str
    feature_options: Mapping[str, Any] = field(default_factory=dict)
    model_options: Mapping[str, Any] = field(default_factory=dict)

    def trial(self, spark: SparkSession, data_dir: str) -> Trial:
        """Build the trial. Raises :class:`InvalidRequest` for an unknown name or an incompatible combination."""
        needs_vectors = self.feature_options.get("text_mode") in ("embeddings", "both")
        vectors = (
            read_table(spark, data_dir, "title_vectors") if needs_vectors else None
        )
        blocks = get_feature_blocks(self.feature_set, vectors, **self.feature_options)
        return Trial(blocks, get_learner(self.model, **self.model_options))


# One experiment per model family, followed by one for each kind of invalid request.
STANDARD_EXPERIMENTS = (
    Experiment("A1_all", "logreg"),
    Experiment("A2_no_venue", "random_forest"),
    Experiment("A3_venue_only", "hist_gbm"),
    Experiment("B1_title_only", "complement_nb"),
    Experiment("A1_all", "complement_nb"),
    Experiment("Z9", "logreg"),
    Experiment("A1_all", "oracle"),
)


def _block_trials(combinations: Sequence[str]) -> dict[str, Trial]:
    return {
        name: Trial(get_ablation_blocks(name), PLAIN_LOGREG) for name in combinations
    }


def _feature_set_trials(
    feature_sets: Sequence[str], learner: Learner
) -> dict[str, Trial]:
    return {name: Trial(get_feature_blocks(name), learner) for name in feature_sets}


@return_empty_if_invalid(
    "model string, n_papers bigint, n_test bigint, confusion array<bigint>, accuracy double, macro_f1 double"
)
def smoke_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Smoke-test the evaluation pipeline on a paper table: validate, assign bands, split, fit, score and log.

    The model uses only the reference count. It is deliberately weak, as the goal is to verify the pipeline.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    papers = read_table(spark, data_dir, "papers", check=True)
    quality.require_checks_passed(quality.table_report(papers))

    labelled_papers = with_fixed_band(papers).select("id", "band", "n_references")
    dataset = Dataset(
        checkpoint_to_table(
            stratified_split(
                labelled_papers, ["band"], {"train": 0.8, "test": 0.2}, seed
            )
        )
    )
    trials = {"logreg": Trial((NumberBlock("n_references"),), BALANCED_LOGREG)}
    comparison = compare_on_holdout(
        dataset.train, dataset.test, trials, ("majority", "stratified", "uniform"), seed
    )

    run_log = RunLog(spark, out_dir, "smoke")
    comparison.append_to(
        run_log, {"logreg": "LogReg on n_references only"}, "holdout", "smoke run"
    )
    leaderboard = (
        run_log.read()
        .orderBy(desc("macro_f1"), *APPEND_ORDER)
        .select(*LEADERBOARD_COLUMNS)
    )
    publish_csv(leaderboard, f"{out_dir}/reports/smoke_runs")
    return comparison.table("model", "n_fit + n_test AS n_papers", "n_test")


def baseline_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Report validation scores and expected accuracy for the majority, stratified and uniform baselines."""
    dataset = read_dataset(spark, data_dir)
    band_counts = band_sizes(dataset.train)
    comparison = Comparison.of(
        baseline_predictions(dataset.val, band_counts, seed), band_counts
    )
    comparison.write_report(
        f"{resolve_output_dir(spark, out_dir)}/reports/baselines", "model"
    )

    support = [
        sum(col("confusion")[actual * len(BANDS) + predicted] for predicted in BANDS)
        for actual in BANDS
    ]
    expected_correct = {
        name: sum(
            probability * support[band] for band, probability in probabilities.items()
        )
        for name, probabilities in compute_baseline_probabilities(band_counts).items()
    }
    results = comparison.results.withColumn(
        "expected_accuracy", lookup_by_trial(expected_correct) / col("n_test")
    )
    return Comparison(comparison.cells, results).table(
        "model", *_TRAIN_AND_VAL, "expected_accuracy"
    )


def _validate_and_report(
    spark: SparkSession,
    data_dir: str,
    trials: Mapping[str, Trial],
    report: str,
    name_as: str,
) -> DataFrame:
    dataset = read_dataset(spark, data_dir)
    comparison = compare_on_holdout(dataset.train, dataset.val, trials)
    comparison.write_report(report, name_as)
    return comparison.table(name_as, *_TRAIN_AND_VAL, "n_features")


def compare_title_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare logistic regression, naive Bayes and a linear support vector machine on title words."""
    learners = {
        "logreg": PLAIN_LOGREG,
        "multinomial_nb": get_learner("multinomial_nb"),
        "linear_svc": get_learner("linear_svc", c=0.3, balanced=False),
    }
    trials = {
        name: Trial(get_ablation_blocks("title"), learner)
        for name, learner in learners.items()
    }
    report_path = f"{resolve_output_dir(spark, out_dir)}/reports/title_models"
    return _validate_and_report(spark, data_dir, trials, report_path, "model")


def compare_text_modes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    text_modes: Sequence[str] = TEXT_MODES,
) -> DataFrame:
    """Compare TF-IDF, cached sentence embeddings and their combination as title representations."""
    vectors = read_table(spark, data_dir, "title_vectors")
    trials = {
        mode: Trial(
            get_feature_blocks("B1_title_only", vectors, text_mode=mode),
            BALANCED_LOGREG,
        )
        for mode in text_modes
    }
    report_path = f"{resolve_output_dir(spark, out_dir)}/reports/text_modes"
    return _validate_and_report(spark, data_dir, trials, report_path, "text_mode")


def evaluate_title_encoders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    dims: Sequence[int] = (128, 768),
    encoders: Sequence[embeddings.TextEncoder | str | None] | None = None,
    batch_size: int = 256,
) -> DataFrame:
    """Evaluate each title encoder: cache all title embeddings, fit on them alone, and score on the validation split.

    Each of the ``encoders`` maps a list of texts to a matrix or names a sentence-transformers model; ``None`` falls back
    to hashed token counts. ``dims`` are their output dimensions, and vectors of any other dimension are rejected. Writes
    the caches to ``encoders/INDEX/title_vectors.parquet``, plus a report of scores against the majority-class baseline.
    """
    encoders = [None] * len(dims) if encoders is None else encoders
    if len(encoders) != len(dims) or min(dims, default=0) < 1:
        raise InvalidRequest(
            "bad_widths", "give at least one encoder, and a positive width for each"
        )
    out_dir, dataset = resolve_output_dir(spark, out_dir), read_dataset(spark, data_dir)
    papers = spread(read_table(spark, data_dir, "papers"), "id")

    def evaluate_encoder(index: int) -> Comparison:
        encoder, dim = encoders[index], dims[index]
        if isinstance(encoder, str):
            encoder = embeddings.PretrainedEncoder(encoder)
        path = table_path(f"{out_dir}/encoders/{index}", "title_vectors")
        publish(
            embeddings.embed(papers, encoder, batch_size, dim, keep_zeros=True), path
        )
        cache = embeddings.load_vector_cache(spark, path)
        trials = {
            f"{index} ({dim} wide)": Trial(
                (embeddings.VectorBlock(cache, dim),), BALANCED_LOGREG
            )
        }
        encoder_comparison = compare_on_holdout(dataset.train, dataset.val, trials)
        metadata_columns = {
            "dim": lit(dim),
            "n_vectors": lit(cache.count()).cast("long"),
        }
        return Comparison(
            encoder_comparison.cells,
            encoder_comparison.results.withColumns(metadata_columns),
        )

    with small_arrow_batches(spark):
        comparison = reduce(
            Comparison.union,
            map_concurrently(spark, evaluate_encoder, range(len(dims))),
        )
    comparison.write_report(f"{out_dir}/reports/title_encoders", "encoder")
    return comparison.table("encoder", "dim", "n_vectors", *_TRAIN_AND_VAL).drop(
        "encoder"
    )


def ablate_venue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate title and metadata features with and without the venue, and the venue alone."""
    reports_dir = f"{resolve_output_dir(spark, out_dir)}/reports"
    (venue_block,) = get_ablation_blocks("venue")
    n_venues = read_dataset(spark, data_dir).train.agg(
        count_distinct(venue_block.value()).alias("n_training_venues")
    )
    results, _ = run_concurrently(
        spark,
        lambda: _validate_and_report(
            spark,
            data_dir,
            _block_trials(VENUE_ABLATION),
            f"{reports_dir}/venue_ablation",
            "features",
        ),
        lambda: publish_csv(n_venues, f"{reports_dir}/training_venues"),
    )
    return results


def ablate_title(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare title features against the metadata, the topic alone and the reference count alone."""
    report_path = f"{resolve_output_dir(spark, out_dir)}/reports/title_ablation"
    return _validate_and_report(
        spark, data_dir, _block_trials(TITLE_ABLATION), report_path, "features"
    )


def cross_validate_blocks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_folds: int = N_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Cross-validate six feature block combinations to distinguish real differences in macro F1 from noise."""
    comparison = cross_validate(
        read_dataset(spark, data_dir).dev,
        _block_trials(BLOCK_COMBINATIONS),
        n_folds,
        seed,
    )
    results = comparison.results.selectExpr(
        "trial AS features",
        "n_test AS n_dev",
        "fold_macro_f1",
        "fold_f1_mean AS macro_f1_mean",
        "fold_f1_std AS macro_f1_std",
    )
    fold_columns = {
        f"fold_{fold}_macro_f1": get("fold_macro_f1", fold) for fold in range(n_folds)
    }
    report = results.withColumns(fold_columns).drop("fold_macro_f1")
    publish_csv(
        report, f"{resolve_output_dir(spark, out_dir)}/reports/block_cross_validation"
    )
    return results


def final_test_blocks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit six feature block combinations on the full development set and score each once on the test split."""
    reports_dir = f"{resolve_output_dir(spark, out_dir)}/reports"
    dataset = read_dataset(spark, data_dir)
    comparison = compare_on_holdout(
        dataset.dev, dataset.test, _block_trials(BLOCK_COMBINATIONS), ["majority"]
    )
    run_concurrently(
        spark,
        lambda: comparison.write_report(f"{reports_dir}/block_test", "features"),
        lambda: comparison.write_confusions(
            f"{reports_dir}/block_confusions", ["title", "title+meta+refs+venue"]
        ),
    )
    return comparison.table("features", "n_fit AS n_dev", "n_test", "n_features")


def cross_validate_feature_sets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feature_sets: Sequence[str] = tuple(COMPARED_SETS),
    n_folds: int = N_FOLDS,
    seed: int = SEED,
    folds_at_once: int | None = None,
) -> DataFrame:
    """Cross-validate named feature sets on the same folds and log the scores of the pooled out-of-fold predictions.

    Each fold caches its own feature matrix during fitting; ``folds_at_once`` limits the number of concurrent folds.
    """
    trials = _feature_set_trials(feature_sets, PLAIN_LOGREG)
    comparison = cross_validate(
        read_dataset(spark, data_dir).dev, trials, n_folds, seed, folds_at_once
    )
    notes = format_string(
        f"out-of-fold predictions, seed {seed}; macro F1 per fold %.4f +/- %.4f",
        "fold_f1_mean",
        "fold_f1_std",
    )
    run_names = {name: f"LogReg / {name} ({n_folds}-fold CV)" for name in trials}
    comparison.append_to(
        RunLog(spark, resolve_output_dir(spark, out_dir)), run_names, "cv", notes
    )
    return comparison.results.selectExpr(
        "trial AS feature_set",
        "n_test AS n_dev",
        "baseline_accuracy",
        "confusion",
        "accuracy",
        "macro_f1",
        "fold_f1_mean",
        "fold_f1_std",
    )


def final_test_feature_sets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feature_sets: Sequence[str] = tuple(COMPARED_SETS),
) -> DataFrame:
    """Build the main results table: fit each named feature set on the full development set and test it once."""
    out_dir, dataset = resolve_output_dir(spark, out_dir), read_dataset(spark, data_dir)
    comparison = compare_on_holdout(
        dataset.dev, dataset.test, _feature_set_trials(feature_sets, PLAIN_LOGREG)
    )
    run_names = {name: f"LogReg / {name} (final test)" for name in feature_sets}
    run_concurrently(
        spark,
        lambda: comparison.append_to(
            RunLog(spark, out_dir), run_names, "test", "fitted on train and val"
        ),
        lambda: comparison.write_confusions(
            f"{out_dir}/reports/feature_set_confusions", ["B1_title_only", "A1_all"]
        ),
    )
    return comparison.table(
        "feature_set",
        "n_fit AS n_dev",
        "n_test",
        "n_features",
        "baseline_accuracy",
        "baseline_macro_f1",
    )


def _sweep_trees(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    feature_sets: Sequence[str],
    learner: Learner,
    family: str,
) -> DataFrame:
    dataset = read_dataset(spark, data_dir)
    comparison = compare_on_holdout(
        dataset.train, dataset.val, _feature_set_trials(feature_sets, learner)
    )
    run_names = {
        name: f"{family} / {COMPARED_SETS.get(name, name)}" for name in feature_sets
    }
    comparison.append_to(
        RunLog(spark, resolve_output_dir(spark, out_dir), "trees"),
        run_names,
        "val",
        repr(learner),
    )
    return comparison.table("feature_set", *_TRAIN_AND_VAL, "baseline_accuracy")


def sweep_random_forest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feature_sets: Sequence[str] = tuple(COMPARED_SETS),
    model_options: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Fit a random forest on each feature set and append its validation scores to the ``trees`` log."""
    learner = get_learner("random_forest", **model_options or {})
    return _sweep_trees(spark, data_dir, out_dir, feature_sets, learner, "RandomForest")


def sweep_gradient_boosting(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feature_sets: Sequence[str] = NARROW_SETS,
    model_options: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Fit boosted trees on the low-dimensional feature sets and append their validation scores to the ``trees`` log."""
    learner = get_learner("hist_gbm", **model_options or {})
    return _sweep_trees(spark, data_dir, out_dir, feature_sets, learner, "HistGBM")


def run_experiment(
    spark: SparkSession,
    data_dir: str,
    feature_set: str = "A1_all",
    model: str = "logreg",
    feature_options: Mapping[str, Any] | None = None,
    model_options: Mapping[str, Any] | None = None,
    eval_split: str = "val",
) -> DataFrame:
    """Fit ``model`` on ``feature_set`` and return its metrics, the baseline metrics and a verdict."""
    validate_choice("evaluation split", eval_split, ("val", "test"))
    trial = Experiment(
        feature_set, model, feature_options or {}, model_options or {}
    ).trial(spark, data_dir)
    dataset = read_dataset(spark, data_dir)
    results = compare_on_holdout(
        dataset.train, dataset.part(eval_split), {model: trial}
    ).results
    report = results.withColumnRenamed("trial", "model").select(
        lit(feature_set).alias("feature_set"), "*"
    )
    return with_verdict(report)


def run_named_experiments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    experiments: Sequence[Experiment] = STANDARD_EXPERIMENTS,
) -> DataFrame:
    """Fit and test a list of experiments. Invalid ones are rejected before fitting starts; the rest still run."""
    status_rows, trials = [], {}
    for index, experiment in enumerate(experiments, start=1):
        name = f"{index}: {experiment.model} / {experiment.feature_set}"
        status = "ok"
        try:
            trials[name] = experiment.trial(spark, data_dir)
        except InvalidRequest as error:
            log.warning("experiment %s is refused: %s", name, error)
            status = error.status
        status_rows.append((name, experiment.feature_set, experiment.model, status))

    schema = "trial string, n_train bigint, n_test bigint, confusion array<bigint>, accuracy double, macro_f1 double"
    results = create_local_df(spark, [], schema)
    if trials:
        dataset = read_dataset(spark, data_dir)
        comparison = compare_on_holdout(dataset.train, dataset.test, trials)
        comparison.write_report(
            f"{resolve_output_dir(spark, out_dir)}/reports/experiments", "experiment"
        )
        results = comparison.table("trial", "n_fit AS n_train", "n_test")
    statuses = create_local_df(
        spark,
        status_rows,
        "trial string, feature_set string, model string, status string",
    )
    return statuses.join(results, "trial", "left").drop("trial")
