"""Read landing directories as streams and run resumable, checkpointed streaming queries."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from impactband import schemas
from impactband.runtime import checkpoint_to_table
from impactband.sources import storage
from impactband.sources.tables import resolve_input_path, read_table, table_path

FILES_PER_BATCH = 1000
REPLAY_BATCHES = 3


def read_landing_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files arriving in ``path``, using the declared schema of ``table``."""
    return (
        spark.readStream.schema(schemas.TABLES[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    out_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Replay a stored table as a stream with at most ``files_per_batch`` files per micro-batch.

    A directory is streamed in place, ``FILES_PER_BATCH`` files at a time by default, so files added later are also
    picked up. A single-file table cannot be streamed directly. Instead, on each start its new rows are copied to a
    few files in ``out_dir``, which are read one at a time by default.
    """
    source_path = resolve_input_path(spark, table_path(data_dir, table))
    if not storage.is_file(spark, source_path):
        return read_landing_stream(
            spark, source_path, table, files_per_batch or FILES_PER_BATCH
        )

    landing_dir = f"{out_dir}/landed/{table}"
    new_df = read_table(spark, data_dir, table)
    if is_resumed := storage.exists(spark, landing_dir):
        new_df = checkpoint_to_table(
            new_df.exceptAll(spark.read.schema(new_df.schema).parquet(landing_dir))
        )
    if (n_new := new_df.count()) or not is_resumed:
        new_df.write.mode("append").option(
            "maxRecordsPerFile", math.ceil(n_new / REPLAY_BATCHES)
        ).parquet(landing_dir)
    return read_landing_stream(spark, landing_dir, table, files_per_batch or 1)


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``keys``, however late duplicates arrive. The state store retains all keys.

    Streaming ``dropDuplicates`` shuffles every duplicate. Deduplicating each Arrow batch before the
    shuffle prevents a frequently redelivered row from causing partition skew.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "row", pa.array(np.arange(batch.num_rows))
            )
            yield batch.take(
                indexed_keys.group_by(keys)
                .aggregate([("row", "min")])["row_min"]
                .to_numpy()
            )

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        keys
    )


def run_stream(
    writer: DataStreamWriter, checkpoint_dir: str, poll_seconds: int | None = None
) -> None:
    """Process all new data since the checkpoint and stop, or keep polling if ``poll_seconds`` is set."""
    trigger = (
        {"processingTime": f"{poll_seconds} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    writer.option("checkpointLocation", checkpoint_dir).trigger(
        **trigger
    ).start().awaitTermination()
