"""Tests for evaluation metrics (against hand-computed values) and run logs."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from impactband.operators import metrics
from impactband.plans import evaluation, experiments
from impactband.runtime import create_local_df
from tests.helpers import collect_by_key, collect_rows, read_table_rows


def score(
    spark, y_true: str, y_pred: str, baseline: str | None = None, labels=("a", "b")
) -> dict:
    predictions_df = create_local_df(
        spark, zip(y_true, y_pred, strict=True), "y_true string, y_pred string"
    )
    cells_df = metrics.confusion_cells(predictions_df, []).withColumn(
        "baseline_label", lit(baseline).cast("string")
    )
    return metrics.scores(cells_df, [], labels).first().asDict()


def test_computes_per_label_and_macro_f1(spark):
    result = score(spark, "aabb", "abbb", labels=("a", "b", "c"))
    assert (result["f1_a"], result["f1_b"], result["f1_c"]) == pytest.approx(
        (2 / 3, 0.8, 0)
    )
    assert (result["macro_f1"], result["random_accuracy"]) == pytest.approx(
        (11 / 15, 1 / 3)
    )


def test_baseline_uses_training_majority_class_when_available(spark):
    assert (
        score(spark, "bbbbbbbbba", "b" * 10, baseline="a")["baseline_accuracy"] == 0.1
    )
    assert score(spark, "bb", "bb", baseline="a")["baseline_macro_f1"] == 0
    assert score(spark, "aaab", "aaab")["baseline_accuracy"] == 0.75


def test_confusion_table_has_one_column_per_predicted_label(spark):
    cells_df = metrics.confusion_cells(
        create_local_df(spark, zip("abca", "abba"), "y_true string, y_pred string"), []
    )
    confusion_df = metrics.confusion_table(cells_df, [], "abc")
    assert confusion_df.columns == ["true_band", "y_true", "pred_a", "pred_b", "pred_c"]
    assert sorted(confusion_df.collect()) == [
        (0, "a", 2, 0, 0),
        (1, "b", 0, 1, 0),
        (2, "c", 0, 1, 0),
    ]


def test_labels_are_required(spark):
    with pytest.raises(ValueError, match="labels"):
        score(spark, "a", "a", labels=())


def test_append_run_log_copies_main_log_and_appends_runs_idempotently(
    spark, odd_dir, out_dir
):
    actual = collect_by_key(
        evaluation.append_run_log(spark, odd_dir, out_dir), "origin", "ref_id"
    )
    main_entries = [
        row for row in read_table_rows(odd_dir, "run_log") if row["log_name"] == "main"
    ]
    results = collect_rows(evaluation.evaluate_runs(spark, odd_dir))
    notes = {
        row["run_id"]: row["notes"] for row in read_table_rows(odd_dir, "model_runs")
    }
    assert len(actual) == len(main_entries) + len(results)
    for entry in main_entries:
        copied = actual["copied", entry["entry_id"]]
        assert all(str(copied[name]) == str(entry[name]) for name in list(copied)[2:])
    for result in results:
        appended = actual["new", result["run_id"]]
        assert (appended["accuracy"], appended["macro_f1"]) == (
            round(result["accuracy"], 4),
            round(result["macro_f1"], 4),
        )
        assert (appended["n_test"], appended["notes"]) == (
            result["n_test"],
            notes[result["run_id"]],
        )
        assert appended["logged_at"].microsecond == 0
    assert (
        collect_by_key(
            evaluation.append_run_log(spark, odd_dir, out_dir), "origin", "ref_id"
        ).keys()
        == actual.keys()
    )
    assert evaluation.run_leaderboard(spark, odd_dir, logs_dir=out_dir).count() == len(
        actual
    )


def test_leaderboard_ranks_by_custom_metric_with_partial_log_schema(
    spark, sample_dir, tmp_path
):
    log_table = pq.read_table(
        f"{sample_dir}/run_log.parquet",
        columns=["entry_id", "log_name", "model", "accuracy"],
    )
    pq.write_table(log_table, tmp_path / "run_log.parquet")
    leaderboard_df = evaluation.run_leaderboard(spark, str(tmp_path), metric="accuracy")
    assert leaderboard_df.columns == [
        "entry_id",
        "log_name",
        "place",
        "model",
        "accuracy",
    ]
    scores = [
        row["accuracy"]
        for (name, _), row in sorted(
            collect_by_key(leaderboard_df, "log_name", "place").items()
        )
        if name == "main"
    ]
    assert scores == sorted(scores, reverse=True)
    with pytest.raises(ValueError, match="no metric is called 'macro_f1'"):
        evaluation.run_leaderboard(spark, str(tmp_path))


def test_missing_log_raises_descriptive_error(spark, out_dir):
    with pytest.raises(FileNotFoundError, match="run_log.parquet"):
        evaluation.run_leaderboard(spark, out_dir)
    with pytest.raises(FileNotFoundError, match="no run has been logged"):
        evaluation.run_leaderboard(spark, out_dir, logs_dir=out_dir)


def test_leaderboard_includes_all_job_logs(spark, small_dir, out_dir):
    experiments.smoke_run.strict(spark, small_dir, out_dir)
    assert {
        row["log_name"]
        for row in collect_rows(evaluation.run_leaderboard(spark, "", logs_dir=out_dir))
    } == {"smoke"}


def test_leaderboard_from_csv_breaks_ties_by_row_order(spark, tmp_path):
    log_path = tmp_path / "results.csv"
    log_path.write_text(
        'model,macro_f1,notes,unknown\nfirst,0.3,"two\nlines",x\nbest,0.5,,y\nlast,0.3,,z\n'
    )
    leaderboard_df = evaluation.run_leaderboard(
        spark, "", logs_dir=str(log_path)
    ).select("place", "model", "macro_f1")
    assert sorted(leaderboard_df.collect()) == [
        (1, "best", 0.5),
        (2, "first", 0.3),
        (3, "last", 0.3),
    ]
