"""Score title prediction requests as they arrive."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from impactband.models import serving
from impactband.models.bundle import Bundle
from impactband.streaming.landing import run_stream, deduplicate_stream


def score_request_stream(
    stream_df: DataFrame,
    bundles: Mapping[str, Bundle],
    out_dir: str,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Score requests with each model bundle, append the labels and confidences to a table, and return it.

    Each request is processed exactly once: the state store retains its id to drop duplicates however
    late they arrive, and the file sink commits each batch once, even across restarts.
    """
    scored_df = serving.score_side_by_side(
        serving.validate_requests(deduplicate_stream(stream_df, ["request_id"])),
        bundles,
    )
    prediction_cols = [
        f"{name}_{suffix}" for name in bundles for suffix in ("label", "confidence")
    ]
    results_df = scored_df.select(
        "request_id", "requested_at", serving.status().alias("status"), *prediction_cols
    )
    sink_path = f"{out_dir}/answers"
    run_stream(
        results_df.writeStream.format("parquet").option("path", sink_path),
        f"{out_dir}/checkpoint",
        poll_seconds,
    )
    return stream_df.sparkSession.read.schema(results_df.schema).parquet(sink_path)
