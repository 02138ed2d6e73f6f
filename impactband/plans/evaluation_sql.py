"""DuckDB SQL reference queries for the evaluation jobs."""

from impactband.plans.common_sql import (
    BAND_NAMES,
    DISTINCT_PREDICTIONS,
    LABELS,
    label_counts,
)

CONFUSION_MATRICES = f"""
    SELECT *, coalesce(n / nullif(sum(n) OVER (PARTITION BY run_id, true_band), 0), 0) AS row_share
    FROM (SELECT run_id, truth.label AS y_true, guess.label AS y_pred, truth.band AS true_band, guess.band AS pred_band,
                 count(*) FILTER (p.y_true = truth.label AND p.y_pred = guess.label) AS n
          FROM {DISTINCT_PREDICTIONS} p, {BAND_NAMES} truth, {BAND_NAMES} guess
          GROUP BY 1, 2, 3, 4, 5)
"""

PER_CLASS_REPORT = f"""
    SELECT run_id, label, count(*) FILTER (y_true = label) AS support, count(*) FILTER (y_pred = label) AS n_predicted,
           count(*) FILTER (y_true = label AND y_pred = label) AS n_correct,
           n_correct / greatest(n_predicted, 1) AS "precision", n_correct / greatest(support, 1) AS recall,
           2 * n_correct / greatest(support + n_predicted, 1) AS f1
    FROM (SELECT *, unnest({LABELS}) AS label FROM {DISTINCT_PREDICTIONS})
    GROUP BY run_id, label
"""

_BASELINE_PREDICTIONS = f"(SELECT run_id, y_true, baseline_label AS y_pred FROM {DISTINCT_PREDICTIONS} NATURAL JOIN runs)"

EVALUATE_RUNS = f"""
    WITH runs AS (
        SELECT run_id, model, coalesce(
            (SELECT {LABELS}[band + 1] FROM frozen_split
             WHERE band BETWEEN 0 AND 3 AND (split = 'train' AND eval_split IN ('val', 'test', 'cv')
                                             OR split = 'val' AND eval_split IN ('test', 'cv'))
             GROUP BY band ORDER BY count(*) DESC, band LIMIT 1),
            (SELECT y_true FROM {DISTINCT_PREDICTIONS} p WHERE p.run_id = model_runs.run_id
             GROUP BY y_true ORDER BY count(*) DESC, list_position({LABELS}, y_true) NULLS LAST, y_true LIMIT 1)
        ) AS baseline_label
        FROM model_runs
    ), scores AS (
        SELECT run_id, sum(support)::BIGINT AS n_test, sum(correct) / n_test AS accuracy, avg(f1) AS macro_f1,
               sum(f1 * support) / n_test AS weighted_f1, avg(correct / nullif(support, 0)) AS balanced_accuracy
        FROM {label_counts(DISTINCT_PREDICTIONS, "run_id")} GROUP BY run_id
    ), baselines AS (
        SELECT run_id, sum(correct) / sum(support) AS baseline_accuracy, avg(f1) AS baseline_macro_f1
        FROM {label_counts(_BASELINE_PREDICTIONS, "run_id")} GROUP BY run_id
    )
    SELECT run_id, model, n_test, accuracy, macro_f1, weighted_f1, balanced_accuracy,
           baseline_label, baseline_accuracy, baseline_macro_f1,
           accuracy - baseline_accuracy AS accuracy_lift, macro_f1 - baseline_macro_f1 AS macro_f1_lift
    FROM runs JOIN scores USING (run_id) JOIN baselines USING (run_id)
"""

_CV_PREDICTIONS = f"(FROM {DISTINCT_PREDICTIONS} WHERE fold IS NOT NULL)"

FOLD_SCORE_SUMMARY = f"""
    WITH folds AS (
        SELECT run_id, sum(support) AS n, avg(f1) AS macro_f1
        FROM {label_counts(_CV_PREDICTIONS, "run_id, fold")} GROUP BY run_id, fold
    ), pools AS (
        SELECT run_id, avg(f1) AS pooled FROM {label_counts(_CV_PREDICTIONS, "run_id")} GROUP BY run_id
    )
    SELECT run_id, sum(n)::BIGINT AS n_predictions, count(*)::INT AS n_folds, avg(macro_f1) AS fold_f1_mean,
           stddev_pop(macro_f1) AS fold_f1_std, min(pooled) AS pooled_macro_f1
    FROM folds JOIN pools USING (run_id) GROUP BY run_id
"""

ALIGN_PREDICTIONS = f"""
    WITH runs AS (SELECT * FROM model_runs WHERE eval_split IN ('val', 'test', 'cv')),
    expected AS (
        SELECT run_id, id, split, label
        FROM runs JOIN frozen_split ON if(eval_split = 'cv', split IN ('train', 'val'), split = eval_split)
        LEFT JOIN {BAND_NAMES} USING (band)
    )
    SELECT run_id, count(split) AS n_expected, count(y_true) AS n_scored,
           count(split) FILTER (y_true IS NULL) AS n_missing, count(y_true) FILTER (split IS NULL) AS n_unexpected,
           count(y_true) FILTER (split IS NOT NULL AND y_true IS DISTINCT FROM label) AS n_wrong_truth,
           n_missing + n_unexpected + n_wrong_truth = 0 AS comparable
    FROM runs LEFT JOIN (FROM expected FULL JOIN {DISTINCT_PREDICTIONS} USING (run_id, id)) USING (run_id)
    GROUP BY run_id
"""


def _is_nan(value: str) -> str:
    """Build a NaN check. DuckDB's ``isnan`` can be constant-folded to false as Parquet statistics exclude NaN."""
    return f"contains({value}::VARCHAR, 'nan')"


RUN_LEADERBOARD = f"""
    SELECT entry_id, log_name,
           row_number() OVER (PARTITION BY log_name ORDER BY {_is_nan("macro_f1")}, macro_f1 DESC, entry_id) AS place,
           model, feature_set, eval_split, accuracy, baseline_accuracy, accuracy_lift,
           macro_f1, baseline_macro_f1, macro_f1_lift, f1_uncited, f1_low, f1_medium, f1_high, notes
    FROM run_log
"""

RUN_VERDICTS = f"""
    SELECT entry_id, model, NOT {_is_nan("a")} AND a > 0 AS accuracy_up, NOT {_is_nan("m")} AND m > 0.02 AS macro_up,
           CASE WHEN NOT accuracy_up THEN if(macro_up, 'macro_only', 'no_better')
                WHEN NOT macro_up THEN 'accuracy_only'
                ELSE if(a < 0.02 AND m < 0.05, 'marginal', 'beats_baseline') END AS verdict
    FROM (SELECT *, round(accuracy - baseline_accuracy, 4) AS a, round(macro_f1 - baseline_macro_f1, 4) AS m
          FROM run_log)
"""

_FIRST_SCORE = "first(macro_f1 ORDER BY entry_id)"

MODEL_COMPARISON_REPORT = f"""
    SELECT feature_set, label,
           {_FIRST_SCORE} FILTER (log_name = 'main' AND eval_split = 'cv') AS logreg_cv,
           {_FIRST_SCORE} FILTER (log_name = 'main' AND eval_split = 'test') AS logreg_test,
           {_FIRST_SCORE} FILTER (log_name = 'trees' AND starts_with(model, 'RandomForest')) AS forest_val,
           {_FIRST_SCORE} FILTER (log_name = 'trees' AND starts_with(model, 'HistGBM')) AS boosting_val
    FROM (VALUES ('B1_title_only', 'title only'), ('A3_venue_only', 'venue only'),
                 ('B3_meta_only', 'metadata only (no venue)'), ('A2_no_venue', 'title + metadata'),
                 ('A1_all', 'everything (with venue)')) AS compared(feature_set, label)
    LEFT JOIN run_log USING (feature_set)
    GROUP BY feature_set, label
"""
