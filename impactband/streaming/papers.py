"""Incrementally update paper tables as API responses and work records arrive.

Deduplication depends only on row values, never on arrival order. These streams therefore need no
watermark and never drop late data.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from impactband.functions.citations import window_complete
from impactband.operators import replies, works
from impactband.operators.bands import FIXED_BANDS
from impactband.operators.keyed import first_per_key, last_per_key
from impactband.runtime import cached, run_concurrently
from impactband.schemas import PAPER_COLUMNS
from impactband.settings import TARGET
from impactband.streaming.landing import run_stream
from impactband.streaming.merged_table import MergedTable


def ingest_replies(
    stream_df: DataFrame,
    subfields_df: DataFrame,
    out_dir: str,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Merge works from incoming API responses into a paper table in ``out_dir`` and quarantine invalid responses.

    Works are deduplicated by id, keeping the first record in pull order. Returns the paper table.
    """
    spark = stream_df.sparkSession
    parsed_df = replies.parse_responses(stream_df)
    papers_table = MergedTable(
        spark,
        f"{out_dir}/papers",
        replies.reply_papers(parsed_df, subfields_df).schema,
        partial(first_per_key, keys=["id"], order=replies.PULL_ORDER),
    )
    quarantine_table = MergedTable(
        spark,
        f"{out_dir}/quarantine",
        replies.get_invalid_responses(parsed_df).schema,
        lambda df: df.distinct(),
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            run_concurrently(
                spark,
                lambda: papers_table.merge(
                    replies.reply_papers(batch_df, subfields_df), batch_id
                ),
                lambda: quarantine_table.merge(
                    replies.get_invalid_responses(batch_df), batch_id
                ),
            )

    run_stream(
        parsed_df.writeStream.foreachBatch(merge_batch),
        f"{out_dir}/checkpoint",
        poll_seconds,
    )
    return papers_table.read().select("id", "reply_id", *PAPER_COLUMNS[1:])


def upsert_works(
    stream_df: DataFrame, out_dir: str, poll_seconds: int | None = None
) -> DataFrame:
    """Upsert each work's latest target and band into a table in ``out_dir`` and return the table.

    The band is null until the work's citation window is complete.
    """
    target = col(TARGET)
    band = when(window_complete(col("year")) & (target >= 0), FIXED_BANDS.band(target))
    flat_df = stream_df.select(
        "id", "fetched_at", *works.flat_fields("year", "venue", "cites_total", TARGET)
    )
    banded_df = flat_df.withColumn("band", band)
    keep_latest = partial(last_per_key, keys=["id"], order=["fetched_at"])
    works_table = MergedTable(
        stream_df.sparkSession, f"{out_dir}/works", banded_df.schema, keep_latest
    )
    run_stream(
        banded_df.writeStream.foreachBatch(works_table.merge),
        f"{out_dir}/checkpoint",
        poll_seconds,
    )
    return works_table.read()
