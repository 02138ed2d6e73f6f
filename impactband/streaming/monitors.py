"""Streaming metrics that are republished after every micro-batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from impactband.operators import metrics, quality, statistics
from impactband.settings import BAND_LABELS, TARGET
from impactband.sources.storage import get_current_version, publish
from impactband.sources.tables import read_parquet
from impactband.streaming.landing import run_stream, deduplicate_stream
from impactband.streaming.merged_table import MergedTable

Transform = Callable[[DataFrame], DataFrame]


def _run_monitor(
    counts_df: DataFrame,
    aggregate: Transform,
    summarise: Transform,
    out_dir: str,
    poll_seconds: int | None,
) -> DataFrame:
    """Merge each batch's counts into the running totals and publish a summary. Return the latest summary."""
    spark = counts_df.sparkSession
    summary_path = f"{out_dir}/figures"
    counts_table = MergedTable(spark, f"{out_dir}/tallies", counts_df.schema, aggregate)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_table.merge(batch_df, batch_id)
        publish(summarise(counts_table.read()), summary_path)

    run_stream(
        counts_df.writeStream.foreachBatch(process_batch),
        f"{out_dir}/checkpoint",
        poll_seconds,
    )
    df = summarise(counts_table.read())
    return (
        read_parquet(spark, summary_path, df.schema)
        if get_current_version(spark, summary_path)
        else df
    )


def monitor_years(
    stream_df: DataFrame, out_dir: str, poll_seconds: int | None = None
) -> DataFrame:
    """Publish the target's median, mean and share of zeros per pull and year as stratum rows arrive.

    Only the target's value counts are stored, which is enough to compute an exact median.
    """
    group_cols = ["pull_name", "year"]
    counts_df = stream_df.select(
        *group_cols,
        col(TARGET).alias("value"),
        lit(1).cast("long").alias("n"),
        quality.has_inconsistent_citations().cast("long").alias("n_impossible"),
    )
    n_inconsistent = F.sum("n_impossible").alias("n_impossible")
    return _run_monitor(
        counts_df,
        lambda df: df.groupBy(*group_cols, "value").agg(
            F.sum("n").alias("n"), n_inconsistent
        ),
        lambda df: statistics.summarise_value_counts(
            df, group_cols, "n_rows", n_inconsistent
        ),
        out_dir,
        poll_seconds,
    )


def monitor_runs(
    stream_df: DataFrame, out_dir: str, poll_seconds: int | None = None
) -> DataFrame:
    """Publish each run's accuracy, macro F1 and majority-class baseline as predictions arrive.

    A prediction may be redelivered at any time, so there is no watermark and the state store retains
    every ``(run_id, id)`` key. Scores are computed from the small table of confusion matrix counts.
    """
    keys = ["run_id", "y_true", "y_pred"]
    counts_df = deduplicate_stream(stream_df, ["run_id", "id"]).select(
        *keys, lit(1).cast("long").alias("n"), "scored_at"
    )

    def aggregate_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.sum("n").alias("n"), F.max("scored_at").alias("scored_at")
        )

    def summarise(confusion_df: DataFrame) -> DataFrame:
        last_scored_df = confusion_df.groupBy("run_id").agg(
            F.max("scored_at").alias("last_scored_at")
        )
        return (
            metrics.scores(confusion_df, ["run_id"], BAND_LABELS)
            .join(last_scored_df, "run_id")
            .selectExpr(
                "run_id",
                "n_test",
                "last_scored_at",
                "accuracy",
                "macro_f1",
                "baseline_accuracy AS majority_share",
            )
        )

    return _run_monitor(counts_df, aggregate_counts, summarise, out_dir, poll_seconds)
