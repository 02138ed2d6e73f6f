"""Deduplication and lookup joins that tolerate skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

BROADCAST_ROWS = 200_000
LOOKUP_SALTS = 32


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_fn: Callable[[Column, Column], Column],
    count_as: str | None,
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    selected_row = agg_fn(struct(*value_cols), struct(*order)).alias("_row")
    # This aggregate sorts by its grouping keys. IDs share a long URL prefix, so a leading hash speeds up the sort.
    grouped_df = rows.groupBy(xxhash64(*keys).alias("_hash"), *keys).agg(
        selected_row, count("*").alias("_copies")
    )
    output_cols = [name if name in keys else f"_row.{name}" for name in rows.columns]
    return grouped_df.select(
        *output_cols, *([col("_copies").alias(count_as)] if count_as else [])
    )


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the first row by ``order`` for each key, optionally with the key's row count in ``count_as``.

    Rows are partially aggregated before the shuffle, so a hot key shuffles only one row per task.
    """
    return _deduplicate_by_key(rows, keys, order, min_by, count_as)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row by ``order`` for each key. See :func:`first_per_key`."""
    return _deduplicate_by_key(rows, keys, order, max_by, None)


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    table_row_count: int,
    salt_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``rows`` to a narrow lookup ``table`` that has ``table_row_count`` rows and unique join keys.

    A small table is broadcast. A large one is replicated once per salt value, and ``rows`` is salted
    by hashing the ``salt_by`` columns, which should distinguish rows that share a join key.
    """
    if table_row_count <= BROADCAST_ROWS:
        return rows.join(broadcast(table), list(keys), how)
    salted_df = rows.withColumn(
        "_salt", pmod(xxhash64(*salt_by), lit(LOOKUP_SALTS)).cast("int")
    )
    replicated_df = table.withColumn(
        "_salt", explode(sequence(lit(0), lit(LOOKUP_SALTS - 1)))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")
