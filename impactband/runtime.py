"""Spark execution helpers: caching, checkpoints, concurrent actions and small local DataFrames."""

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import accumulate
from pathlib import Path
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from impactband.sources import storage

Item = TypeVar("Item")
Result = TypeVar("Result")

_SPLIT_BYTES = 128 * 2**20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BATCH_CONF = {
    _ARROW_BATCH_BYTES_KEY: 4 * 2**20,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 2500,
}

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed from lineage."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def checkpoint_to_table(
    rows: DataFrame, scratch: storage.ScratchDir | None = None
) -> DataFrame:
    """Materialize ``rows`` as a Parquet table in shared storage and read it back.

    Unlike ``DataFrame.checkpoint``, this preserves column pruning and size estimates for downstream plans. The
    table is kept until ``scratch`` is released, or until the application ends if ``scratch`` is not given.
    """
    spark = rows.sparkSession
    path = f"{(scratch or storage.ScratchDir(spark)).path}/{uuid.uuid4().hex}"
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[storage.ScratchDir]:
    """Yield a scratch directory for intermediate tables and delete it on exit."""
    scratch = storage.ScratchDir(spark)
    try:
        yield scratch
    finally:
        scratch.release()


@contextmanager
def small_arrow_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to a few megabytes, unless the session already sets a byte limit.

    Wide vectors fill Spark's much larger default batches, and every step of a Python task keeps copies of its batch.
    The row count is also limited, since a title's weights are about thirty times the size of its text.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is not None:
        yield
        return
    unset_keys = [key for key in _SMALL_BATCH_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _SMALL_BATCH_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def spread(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by a unique ``key`` if the input is too small to use all cores.

    Use before expensive per-row work. Input that already has enough files or splits is not shuffled.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    running_bytes = accumulate(storage.input_file_sizes(rows))
    has_enough_splits = storage.count_input_files(rows) >= cores or any(
        n >= cores * _SPLIT_BYTES for n in running_bytes
    )
    return rows if has_enough_splits else rows.repartition(cores, key)


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int | None = None,
) -> list[Result]:
    """Apply ``action`` to a few items in threads so their Spark jobs overlap. Defaults to one worker per item."""
    items = list(items)
    if len(items) <= 1:
        return [action(item) for item in items]
    with ThreadPoolExecutor(max_workers or len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from in-memory rows. Using Arrow makes it a local relation in the query plan."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def materialize_report(report: DataFrame) -> DataFrame:
    """Collect a report into a local DataFrame to avoid recomputing it. Its row count must not depend on the data.

    The result has a single partition, so it needs no downstream shuffle and is written as one file.
    """
    return create_local_df(
        report.sparkSession, report.collect(), report.schema
    ).coalesce(1)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors, once per application, so that tasks can import it."""
    package_dir = Path(__file__).parent
    with _ship_lock:
        app_id = spark.sparkContext.applicationId
        if app_id in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{storage.resolve_output_dir(spark)}/{package_dir.name}.zip"
        storage.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_app_ids.add(app_id)
