"""Exact ranks within groups, without sorting a whole group in one task.

A standard window sends each group to a single task. Here each group is split into ordered buckets. Rows are
ranked within their bucket, and a window over the bucket sizes gives each bucket's starting offset.
Group columns must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from impactband.runtime import checkpoint_to_table


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    bucket: Column,
    order: Sequence[Column | str],
    weight: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Add ``before``, the cumulative weight of the group's preceding rows, and ``total``, the group's total weight.

    ``bucket`` must be non-decreasing in ``order``. Without ``weight``, each row has weight 1, so ``before``
    is a zero-based rank. If ``limit`` is set, only rows with ``before < limit`` are returned, and later
    buckets are pruned before sorting.
    """
    row_weight = col(weight) if weight else lit(1)
    bucket_keys = [*by, "_bucket"]
    bucketed = df.withColumn("_bucket", bucket)

    group_window = Window.partitionBy(*by).orderBy("_bucket")
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        bucketed.groupBy(*bucket_keys)
        .agg(F.sum(row_weight).alias("_size"))
        .select(
            *bucket_keys,
            (F.sum("_size").over(group_window) - col("_size")).alias("_start"),
            F.sum("_size").over(full_group_window).alias("total"),
        )
    )
    if limit is not None:
        offsets = offsets.filter(col("_start") < limit)

    bucket_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = (
        bucketed.join(offsets, bucket_keys)
        .withColumn(
            "before", col("_start") + F.sum(row_weight).over(bucket_window) - row_weight
        )
        .drop("_bucket", "_start")
    )
    return ranked if limit is None else ranked.filter(col("before") < limit)


def with_row_number(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a zero-based row number within each group. ``order`` must not produce ties.

    Spark's range partitions serve as buckets because they stay balanced on skewed data. Their
    boundaries are sampled, so the partition assignment is checkpointed before use.
    """
    partitioned = df.repartitionByRange(*by, *order).withColumn(
        "_range", spark_partition_id()
    )
    totals = with_running_totals(
        checkpoint_to_table(partitioned), by, col("_range"), order
    )
    return totals.withColumnRenamed("before", output_col).drop("_range", "total")
