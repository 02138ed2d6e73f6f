"""Jobs that read a table as a stream and return the final state.

When rerun with the same ``out_dir``, a job resumes where it stopped and reads only new files. With
``poll_seconds`` it keeps polling the table's directory instead of returning. ``files_per_batch``
limits the number of files per micro-batch.
"""

from pyspark.sql import DataFrame, SparkSession

from impactband.plans.scoring import BOTH_MODELS, ensure_models
from impactband.runtime import map_concurrently
from impactband.sources.storage import resolve_output_dir
from impactband.sources.tables import read_table
from impactband.streaming import monitors, papers, requests
from impactband.streaming.landing import replay_table


def stream_ingest_replies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    poll_seconds: int | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream API response pages into one deduplicated paper table, keeping the first record of each work."""
    out_dir = resolve_output_dir(spark, out_dir)
    stream = replay_table(spark, data_dir, "api_replies", out_dir, files_per_batch)
    subfields = read_table(spark, data_dir, "subfields")
    return papers.ingest_replies(
        stream, subfields, f"{out_dir}/streams/replies", poll_seconds
    )


def stream_upsert_works(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    poll_seconds: int | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each work's target and band as new and refetched records arrive."""
    out_dir = resolve_output_dir(spark, out_dir)
    stream = replay_table(spark, data_dir, "raw_works", out_dir, files_per_batch)
    return papers.upsert_works(stream, f"{out_dir}/streams/works", poll_seconds)


def stream_year_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    poll_seconds: int | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Monitor target statistics per pull and year during ingestion to catch data quality issues early."""
    out_dir = resolve_output_dir(spark, out_dir)
    stream = replay_table(spark, data_dir, "stratum_rows", out_dir, files_per_batch)
    return monitors.monitor_years(stream, f"{out_dir}/streams/years", poll_seconds)


def stream_run_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    poll_seconds: int | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each run's accuracy and macro F1 as its predictions arrive."""
    out_dir = resolve_output_dir(spark, out_dir)
    stream = replay_table(spark, data_dir, "predictions", out_dir, files_per_batch)
    return monitors.monitor_runs(stream, f"{out_dir}/streams/runs", poll_seconds)


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models_dir: str | None = None,
    poll_seconds: int | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score each title request exactly once with both saved models, which are loaded before the stream starts."""
    out_dir = resolve_output_dir(spark, out_dir)
    models_dir = ensure_models(spark, data_dir, BOTH_MODELS, out_dir, models_dir)
    bundles = map_concurrently(
        spark, lambda model: (model.name, model.load(spark, models_dir)), BOTH_MODELS
    )
    stream = replay_table(spark, data_dir, "title_requests", out_dir, files_per_batch)
    return requests.score_request_stream(
        stream, dict(bundles), f"{out_dir}/streams/requests", poll_seconds
    )
