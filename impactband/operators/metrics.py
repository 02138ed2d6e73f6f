"""Classification metrics, reported alongside a majority-class baseline.

All metrics derive from confusion matrix *cells*: one row per group, ``y_true`` and ``y_pred`` with its count ``n``.
Predictions are reduced to cells in a single aggregation, so later steps do not depend on the size of a run.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    min_by,
    nanvl,
    posexplode,
    stack,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from impactband.functions.labels import label_to_band, band_to_label, per_band_column
from impactband.functions.reporting import safe_divide, sum_where
from impactband.settings import BAND_LABELS, LOGGED_DECIMALS

# Lift thresholds: macro F1 must exceed the first to count as improved; a gain below both others is marginal.
MIN_MACRO_LIFT = 0.02
MARGINAL_ACCURACY_LIFT = 0.02
MARGINAL_MACRO_LIFT = 0.05


def _require_labels(labels: Sequence[str]) -> None:
    if not labels:
        raise ValueError(
            "labels must list the classes in order; without them reports cannot be compared"
        )


def confusion_cells(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count predictions per group, true label and predicted label."""
    return predictions.groupBy(*by, "y_true", "y_pred").agg(count("*").alias("n"))


def label_counts(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute support, predicted count, true positive count and ``f1`` per group and observed label."""
    n, zero = col("n"), lit(0).cast("long")
    correct = when(col("y_true") == col("y_pred"), n).otherwise(zero)
    stacked = stack(
        lit(2), col("y_true"), n, zero, correct, col("y_pred"), zero, n, zero
    )
    count_cols = ("support", "n_predicted", "n_correct")
    return (
        cells.select(*by, stacked.alias("label", *count_cols))
        .groupBy(*by, "label")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .withColumn("f1", 2 * col("n_correct") / (col("support") + col("n_predicted")))
    )


def scores(cells: DataFrame, by: Sequence[str], labels: Sequence[str]) -> DataFrame:
    """Return one row per group with overall metrics, majority-class baselines, lifts and per-label F1.

    An optional ``baseline_label`` column in ``cells`` gives each group's most frequent *training* label. If it
    is missing or null, the group's most frequent true label is used, which slightly inflates the baseline.
    Macro F1 averages over all observed true and predicted labels, including those not in ``labels``.
    """
    _require_labels(labels)
    if "baseline_label" not in cells.columns:
        cells = cells.withColumn("baseline_label", lit(None).cast("string"))
    label = col("label")
    support = col("support")
    f1 = col("f1")
    majority_sort_key = struct(
        -support, coalesce(label_to_band(label, labels), lit(len(labels))), label
    )
    totals = (
        label_counts(cells, [*by, "baseline_label"])
        .groupBy(*by, "baseline_label")
        .agg(
            F.sum(support).alias("n_test"),
            (F.sum("n_correct") / F.sum(support)).alias("accuracy"),
            avg(f1).alias("macro_f1"),
            (F.sum(f1 * support) / F.sum(support)).alias("weighted_f1"),
            avg(try_divide("n_correct", support)).alias("balanced_accuracy"),
            *[
                F.max(when(label == name, f1).otherwise(0.0)).alias(
                    per_band_column("f1", name)
                )
                for name in labels
            ],
            count_if(support > 0).alias("_true_labels"),
            min_by(label, majority_sort_key).alias("_commonest"),
            F.max(
                when(label == coalesce("baseline_label", label), support).otherwise(0)
            ).alias("_hits"),
        )
    )

    # Always predicting one label gives every other label an F1 of 0.
    baseline_correct = col("_hits")
    n_test = col("n_test")
    baseline_accuracy = baseline_correct / n_test
    baseline_macro_f1 = (
        2 * baseline_correct / (baseline_correct + n_test) / col("_true_labels")
    )
    return totals.withColumns(
        {
            "baseline_label": coalesce("baseline_label", "_commonest"),
            "baseline_accuracy": baseline_accuracy,
            "baseline_macro_f1": baseline_macro_f1,
            "accuracy_lift": col("accuracy") - baseline_accuracy,
            "macro_f1_lift": col("macro_f1") - baseline_macro_f1,
            "n_classes": lit(len(labels)),
            "random_accuracy": lit(1 / len(labels)),
        }
    ).drop("_true_labels", "_commonest", "_hits")


def flat_confusion_matrix(
    cells: DataFrame, by: Sequence[str], labels: Sequence[str] = BAND_LABELS
) -> DataFrame:
    """Return each group's ``confusion`` matrix as a row-major array (true labels as rows), ignoring unknown labels."""
    _require_labels(labels)
    cell_index = label_to_band(col("y_true"), labels) * len(labels) + label_to_band(
        col("y_pred"), labels
    )
    sums_sql = ", ".join(f"sum(if(cell = {i}, n, 0))" for i in range(len(labels) ** 2))
    return (
        cells.withColumn("cell", cell_index)
        .groupBy(*by)
        .agg(expr(f"array({sums_sql})").alias("confusion"))
    )


def confusion_matrix(
    cells: DataFrame, by: Sequence[str], labels: Sequence[str] = BAND_LABELS
) -> DataFrame:
    """Return the count and its share of the true label per group and label pair, including zero counts."""
    n_labels = len(labels)
    true_band = (col("cell") / n_labels).cast("int")
    pred_band = col("cell") % n_labels
    true_row = F.slice("confusion", true_band * n_labels + 1, n_labels)
    row_total = aggregate(true_row, lit(0).cast("long"), lambda acc, n: acc + n)
    return (
        flat_confusion_matrix(cells, by, labels)
        .select("*", posexplode("confusion").alias("cell", "n"))
        .select(
            *by,
            band_to_label(true_band, labels).alias("y_true"),
            band_to_label(pred_band, labels).alias("y_pred"),
            true_band.alias("true_band"),
            pred_band.alias("pred_band"),
            "n",
            safe_divide(col("n"), row_total).alias("row_share"),
        )
    )


def confusion_table(
    cells: DataFrame, by: Sequence[str], labels: Sequence[str] = BAND_LABELS
) -> DataFrame:
    """Pivot the confusion matrix for display: one row per true label, one ``pred_`` column per predicted label."""
    pivoted = (
        confusion_matrix(cells, by, labels)
        .groupBy(*by, "true_band", "y_true")
        .pivot("y_pred", list(labels))
    )
    return pivoted.sum("n").withColumnsRenamed(
        {label: per_band_column("pred", label) for label in labels}
    )


def per_class_scores(
    cells: DataFrame, by: Sequence[str], labels: Sequence[str] = BAND_LABELS
) -> DataFrame:
    """Compute support, precision, recall and F1 per group for each of ``labels``. Undefined metrics are 0."""
    _require_labels(labels)
    is_true = col("y_true") == col("label")
    is_predicted = col("y_pred") == col("label")
    support = col("support")
    predicted = col("n_predicted")
    correct = col("n_correct")
    return (
        cells.withColumn("label", explode(lit(list(labels))))
        .groupBy(*by, "label")
        .agg(
            sum_where(is_true).alias("support"),
            sum_where(is_predicted).alias("n_predicted"),
            sum_where(is_true & is_predicted).alias("n_correct"),
        )
        .withColumns(
            {
                "precision": safe_divide(correct, predicted),
                "recall": safe_divide(correct, support),
                "f1": safe_divide(2 * correct, support + predicted),
            }
        )
    )


def fold_scores(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the prediction count and macro F1 per group and fold. ``cells`` must have a ``fold`` column."""
    return (
        label_counts(cells, [*by, "fold"])
        .groupBy(*by, "fold")
        .agg(F.sum("support").alias("n_predictions"), avg("f1").alias("macro_f1"))
    )


def fold_summary(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the mean and population standard deviation of per-fold macro F1, and the pooled macro F1."""
    # Duplicate each cell under a null fold, which represents all folds pooled.
    expanded_cells = cells.withColumn("fold", explode(array("fold", lit(None))))
    is_pooled = col("fold").isNull()
    macro_f1 = col("macro_f1")
    return (
        fold_scores(expanded_cells, by)
        .groupBy(*by)
        .agg(
            F.max("n_predictions").alias("n_predictions"),
            count("fold").cast("int").alias("n_folds"),
            avg(when(~is_pooled, macro_f1)).alias("fold_f1_mean"),
            stddev_pop(when(~is_pooled, macro_f1)).alias("fold_f1_std"),
            F.max(when(is_pooled, macro_f1)).alias("pooled_macro_f1"),
        )
    )


def with_verdict(results: DataFrame) -> DataFrame:
    """Add flags for whether accuracy and macro F1 improve on the baseline, and a summary ``verdict``.

    ``macro_only`` is expected for a class-weighted model, which trades accuracy for minority-band performance.
    ``accuracy_only`` usually means that the model mostly predicts the majority band.
    """

    def compute_lift(metric: str) -> Column:
        difference = F.round(col(metric) - col(f"baseline_{metric}"), LOGGED_DECIMALS)
        # Spark orders NaN above every number, so convert it to null, which satisfies no comparison.
        return nanvl(difference, lit(None))

    accuracy_lift = compute_lift("accuracy")
    macro_lift = compute_lift("macro_f1")
    accuracy_up, macro_up = (
        coalesce(up, lit(False))
        for up in (accuracy_lift > 0, macro_lift > MIN_MACRO_LIFT)
    )
    is_marginal = (accuracy_lift < MARGINAL_ACCURACY_LIFT) & (
        macro_lift < MARGINAL_MACRO_LIFT
    )
    verdict = (
        when(
            accuracy_up & macro_up,
            when(is_marginal, "marginal").otherwise("beats_baseline"),
        )
        .when(accuracy_up, "accuracy_only")
        .when(macro_up, "macro_only")
        .otherwise("no_better")
    )
    return results.withColumns(
        {"accuracy_up": accuracy_up, "macro_up": macro_up, "verdict": verdict}
    )
