"""Skew-aware lookup joins for data in which one key may account for a large share of the rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    struct,
    when,
    xxhash64,
)

from impactband.llm.columns import unique_column_name
from impactband.runtime import checkpoint_to_table

BROADCAST_BYTES = 32 * 2**20
HOT_KEYS = 10_000

_ENTRY_BYTES = 96


def join_lookup(
    rows: DataFrame,
    output_col: str,
    key: Column,
    table: DataFrame,
    salt: Column,
    value_bytes: Column | None = None,
) -> DataFrame:
    """Left-join the lookup ``table`` on ``key`` and add its ``value`` as ``output_col``, or null if unmatched.

    ``table`` must be materialized and have unique keys. If its estimated size is at most ``BROADCAST_BYTES``, it is
    broadcast and ``rows`` is not shuffled; ``value_bytes`` gives the size of variable-length values. Larger tables
    use a shuffle join. To avoid skew, as many hot-key entries as fit are broadcast, and rows with a hot or null key
    are spread across partitions by ``salt``.
    """
    entry_bytes = lit(_ENTRY_BYTES) + (
        lit(0) if value_bytes is None else value_bytes.cast("long")
    )
    total_bytes, max_entry_bytes = table.agg(
        F.sum(entry_bytes), F.max(entry_bytes)
    ).first()
    key_col, salt_col, hot_col, value_col = (
        unique_column_name(rows, stem) for stem in ("key", "salt", "hot", "found")
    )
    keyed_df = rows.withColumn(key_col, key)
    lookup_df = table.select(col("key").alias(key_col), col("value").alias(value_col))
    if (total_bytes or 0) <= BROADCAST_BYTES:
        return (
            keyed_df.join(broadcast(lookup_df), key_col, "left")
            .withColumn(output_col, col(value_col))
            .drop(key_col, value_col)
        )

    repeated_keys_df = keyed_df.groupBy(key_col).count().filter("count > 1")
    hot_keys_df = repeated_keys_df.orderBy(desc("count")).limit(
        max(1, min(HOT_KEYS, BROADCAST_BYTES // max_entry_bytes))
    )
    hot_keys_df = checkpoint_to_table(hot_keys_df.select(key_col))
    hot_lookup_df = hot_keys_df.join(
        lookup_df.join(broadcast(hot_keys_df), key_col), key_col, "left"
    )
    hot_lookup_df = checkpoint_to_table(
        hot_lookup_df.select(key_col, struct(value_col).alias(hot_col))
    )
    needs_shuffle_lookup = col(hot_col).isNull() & col(key_col).isNotNull()
    joined_df = (
        keyed_df.join(broadcast(hot_lookup_df), key_col, "left")
        .withColumn(
            salt_col,
            when(needs_shuffle_lookup, xxhash64(key_col)).otherwise(xxhash64(salt)),
        )
        .join(
            lookup_df.withColumn(salt_col, xxhash64(key_col)),
            [salt_col, key_col],
            "left",
        )
    )
    return joined_df.withColumn(
        output_col, coalesce(col(hot_col)[value_col], value_col)
    ).drop(key_col, salt_col, hot_col, value_col)
