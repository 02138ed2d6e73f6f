"""SparkSession builder with defaults tuned for these jobs. The jobs also run in any other session."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

_STATE_STORE = "spark.sql.streaming.stateStore"

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression costs more than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Folds and feature sets repeat the same query plans, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # NumPy tasks allocate and free large arrays. Let glibc reuse the memory instead of mapping new pages each time.
    "spark.executorEnv.MALLOC_MMAP_THRESHOLD_": str(32 * 2**20),
    "spark.executorEnv.MALLOC_TRIM_THRESHOLD_": str(128 * 2**20),
    # Streaming state holds every id seen so far, so it must be stored off-heap.
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}

SINGLE_MACHINE_DEFAULTS = {
    "spark.sql.shuffle.partitions": str(os.cpu_count()),
    "spark.driver.memory": "4g",
    # Iterative training runs many short Python tasks, whose communication with the JVM stalls on TCP ACKs.
    "spark.python.unix.domain.socket.enabled": "true",
}


def build_session(
    name: str = "impactband",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the launcher (e.g. ``spark-submit``) sets it."""
    local_defaults = (
        SINGLE_MACHINE_DEFAULTS if master and master.startswith("local") else {}
    )
    builder = SparkSession.builder.appName(name).config(
        map={**DEFAULTS, **local_defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
