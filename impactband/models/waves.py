"""Run a shuffle that heavily replicates rows in waves, so only one wave's shuffle files are on disk at a time."""

import math
from collections.abc import Callable

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from impactband.sources import storage

PACKED_SCHEMA = "part int, content binary"

# Every wave rescans the input, so cap the number of waves and increase their size instead.
_MAX_WAVES = 100


def run_in_waves(
    spark: SparkSession, n_tasks: int, build_wave: Callable[[range], RDD]
) -> DataFrame:
    """Run ``build_wave`` on consecutive ranges of task indices and return the results as a Parquet-backed DataFrame.

    ``build_wave`` must return an RDD of rows matching :data:`PACKED_SCHEMA`.
    """
    n_cores = spark.sparkContext.defaultParallelism
    output_dir = storage.ScratchDir(spark).path
    wave_size = n_cores * math.ceil(n_tasks / (n_cores * _MAX_WAVES))
    for start in range(0, n_tasks, wave_size):
        wave_rdd = build_wave(range(start, min(start + wave_size, n_tasks)))
        spark.createDataFrame(wave_rdd, PACKED_SCHEMA).write.parquet(
            output_dir, "append", compression="zstd"
        )
        wave_rdd.cleanShuffleDependencies(blocking=True)
    return spark.read.schema(PACKED_SCHEMA).parquet(output_dir)
