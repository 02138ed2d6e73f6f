"""Compute globally ordered prefix sums without a window that would move all rows to a single partition."""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id
from pyspark.sql.types import LongType, StructField, StructType

from impactband.llm.columns import unique_column_name
from impactband.runtime import checkpoint_to_table, create_local_df, ship_package
from impactband.sources.storage import ScratchDir


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    order: Sequence[Column | str],
    weight: Column,
    scratch: ScratchDir | None = None,
) -> DataFrame:
    """Add ``output_col``, the sum of ``weight`` over all preceding rows when sorted by ``order``.

    Rows are range-partitioned and sorted once, summed within each partition and checkpointed, so ties keep their
    order even if an executor is lost. Only one total per partition is collected and broadcast.
    """
    spark = df.sparkSession
    ship_package(spark)
    weight_col, partition_col, local_sum_col = (
        unique_column_name(df, stem) for stem in ("amount", "part", "before")
    )

    def add_partition_prefix_sum(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_total = 0
        for batch in batches:
            weights = batch[weight_col].to_numpy()
            yield batch.append_column(
                local_sum_col, pa.array(running_total + np.cumsum(weights) - weights)
            )
            running_total += int(weights.sum())

    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    weighted_df = sorted_df.withColumns(
        {weight_col: weight.cast("long"), partition_col: spark_partition_id()}
    )
    schema = StructType(
        [*weighted_df.schema.fields, StructField(local_sum_col, LongType())]
    )
    local_sums_df = checkpoint_to_table(
        weighted_df.mapInArrow(add_partition_prefix_sum, schema), scratch
    )

    totals = dict(
        sorted(local_sums_df.groupBy(partition_col).agg(F.sum(weight_col)).collect())
    )
    offset_col = unique_column_name(df, "start")
    offsets_df = create_local_df(
        spark,
        zip(totals, accumulate(totals.values(), initial=0)),
        f"{partition_col} int, {offset_col} long",
    )
    result_df = local_sums_df.join(broadcast(offsets_df), partition_col).withColumn(
        output_col, col(offset_col) + col(local_sum_col)
    )
    return result_df.drop(weight_col, partition_col, local_sum_col, offset_col)
