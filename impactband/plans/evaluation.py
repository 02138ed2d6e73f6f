"""Jobs that evaluate stored predictions and report on the run logs."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from impactband import schemas
from impactband.operators import metrics, runs
from impactband.settings import BAND_LABELS
from impactband.sources.csv_logs import read_csv_logs
from impactband.sources.run_log import APPEND_ORDER, RunLog, logs_in, read_csv_log
from impactband.sources.storage import exists, resolve_output_dir, publish, publish_csv
from impactband.sources.tables import (
    read_parquet,
    read_table,
    read_column_names,
    table_path,
)


def confusion_matrices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each run's confusion matrix in band order, as counts and normalised by true band.

    If ``out_dir`` is set, the matrices are also written as a CSV report with a column per predicted band.
    """
    cells = runs.prediction_cells(read_table(spark, data_dir, "predictions"))
    if out_dir:
        publish_csv(
            metrics.confusion_table(cells, ["run_id"]),
            f"{out_dir}/reports/confusion_matrices",
        )
    return metrics.confusion_matrix(cells, ["run_id"])


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision, recall, F1 and support for each run and band."""
    return metrics.per_class_scores(
        runs.prediction_cells(read_table(spark, data_dir, "predictions")), ["run_id"]
    )


def evaluate_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    labels: Sequence[str] = BAND_LABELS,
) -> DataFrame:
    """Evaluate each run against the majority-class baseline of its training data.

    The stored table also includes per-band F1, the number of classes and random-guess accuracy.
    """
    inputs = (
        read_table(spark, data_dir, name)
        for name in ("predictions", "model_runs", "frozen_split")
    )
    results = publish(
        runs.run_results(*inputs, labels),
        f"{resolve_output_dir(spark, out_dir)}/run_results",
    )
    return results.select(
        "run_id",
        "model",
        "n_test",
        "accuracy",
        "macro_f1",
        "weighted_f1",
        "balanced_accuracy",
        "baseline_label",
        "baseline_accuracy",
        "baseline_macro_f1",
        "accuracy_lift",
        "macro_f1_lift",
    )


def fold_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cross-validated run's macro F1: mean and standard deviation across folds, and pooled."""
    cv_predictions = read_table(spark, data_dir, "predictions").filter(
        col("fold").isNotNull()
    )
    return metrics.fold_summary(
        runs.prediction_cells(cv_predictions, "fold"), ["run_id"]
    )


def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the paper ids and true labels of each run's predictions with the frozen split."""
    inputs = (
        read_table(spark, data_dir, name)
        for name in ("predictions", "model_runs", "frozen_split")
    )
    return runs.alignment(*inputs)


def append_run_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Initialise a working log from the shared log on first use, then append any runs not yet logged.

    Baselines come from the frozen split if ``data_dir`` has one. Returns the log as it would be read
    after a restart.
    """
    run_log = RunLog(spark, resolve_output_dir(spark, out_dir))
    shared_log = read_table(spark, data_dir, "run_log")
    run_log.start_from(shared_log)

    logged_runs = (
        run_log.read()
        .filter(col("origin") == "new")
        .select(col("ref_id").alias("run_id"), "model")
    )
    new_runs = read_table(spark, data_dir, "model_runs").join(
        logged_runs, logged_runs.columns, "left_anti"
    )
    has_split = exists(spark, table_path(data_dir, "frozen_split"))
    split = read_table(spark, data_dir, "frozen_split") if has_split else None
    results = runs.run_results(
        read_table(spark, data_dir, "predictions"), new_runs, split
    )
    run_log.append(results.withColumnRenamed("run_id", "ref_id"))

    run_log.start_from(shared_log)
    return run_log.read().select(
        "origin",
        "ref_id",
        "model",
        "feature_set",
        "eval_split",
        "accuracy",
        "macro_f1",
        "n_test",
        "notes",
        "logged_at",
    )


def import_csv_run_logs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    required_logs: Sequence[str] = (),
) -> DataFrame:
    """Import the CSV logs in ``data_dir`` into one typed run log, preserving entry order.

    The result is written to the ``run_log`` table in ``out_dir``, which report jobs can then use as their ``data_dir``.
    The job fails if any of the ``required_logs`` is missing.
    """
    entries = read_csv_logs(spark, data_dir, required_logs)
    return publish(
        entries, table_path(resolve_output_dir(spark, out_dir), "run_log")
    ).drop("entry_id")


def _read_log_entries(
    spark: SparkSession, data_dir: str, logs_dir: str | None
) -> tuple[DataFrame, Sequence[str]]:
    """Return log entries and their append-order sort keys, from ``logs_dir`` or else the shared ``run_log`` table."""
    if logs_dir is None:
        path = table_path(data_dir, "run_log")
        stored_columns = read_column_names(spark, path)
        schema = StructType(
            [field for field in schemas.RUN_LOG if field.name in stored_columns]
        )
        return read_parquet(spark, path, schema), ("entry_id",)
    if logs_dir.endswith(".csv"):
        return read_csv_log(spark, logs_dir), ("entry_id",)
    run_logs = logs_in(spark, logs_dir)
    if not run_logs:
        raise FileNotFoundError(f"no run has been logged in {logs_dir}")
    return (
        reduce(DataFrame.unionByName, (run_log.read() for run_log in run_logs)),
        APPEND_ORDER,
    )


def run_leaderboard(
    spark: SparkSession,
    data_dir: str,
    metric: str = "macro_f1",
    logs_dir: str | None = None,
) -> DataFrame:
    """Rank the entries of each run log by ``metric``, best first.

    Set ``logs_dir`` to read the logs in a job output directory instead of the shared table. It may
    also be the path of a ``.csv`` log file.
    """
    entries, sort_keys = _read_log_entries(spark, data_dir, logs_dir)
    return runs.leaderboard(entries, metric, sort_keys)


def run_verdicts(
    spark: SparkSession, data_dir: str, logs_dir: str | None = None
) -> DataFrame:
    """Compare each logged run with its majority-class baseline and assign one of five verdicts."""
    entries, sort_keys = _read_log_entries(spark, data_dir, logs_dir)
    return metrics.with_verdict(entries).select(
        *sort_keys, "model", "accuracy_up", "macro_up", "verdict"
    )


def model_comparison_report(
    spark: SparkSession, data_dir: str, logs_dir: str | None = None
) -> DataFrame:
    """Report the macro F1 of the linear and tree models for each compared feature set.

    Only the first logged result is used, so scores cannot be cherry-picked by rerunning a model.
    """
    return runs.model_comparison(*_read_log_entries(spark, data_dir, logs_dir))
