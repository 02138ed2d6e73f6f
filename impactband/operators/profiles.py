"""Data profiling: column statistics, histograms and approximate term frequencies."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    floor,
    least,
    lit,
    posexplode,
)

from impactband.functions.reporting import sum_where
from impactband.runtime import checkpoint_to_table, create_local_df

# Floating-point tolerance so that a value exactly on a bin edge, such as ln 35 = ln 1225 / 2, goes in the upper bin.
_BOUNDARY_TOLERANCE = 1e-12


def column_profile(df: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts for every column in a single scan."""
    unpivoted = df.select(
        posexplode(array(*[col(name).cast("string") for name in df.columns]))
    )
    counts = (
        unpivoted.groupBy("pos", "col")
        .agg(count("*").alias("n"))
        .groupBy("pos")
        .agg(
            F.sum("n").alias("n_rows"),
            sum_where(col("col").isNull()).alias("n_null"),
            count("col").alias("n_distinct"),
        )
    )
    column_names = create_local_df(
        df.sparkSession, enumerate(df.columns), "pos int, column_name string"
    )
    return column_names.join(counts, "pos", "left").fillna(0).drop("pos")


def histogram(
    counts: DataFrame, x: Column, n_bins: int, low: float | None, high: float | None
) -> DataFrame:
    """Sum value counts into equal-width bins of ``x`` from ``low`` to ``high``; the last bin includes ``high``.

    Empty bins are included. If ``low`` is None, as for an empty table, no bins are returned.
    """
    schema = "bin_no int, lower_edge double, upper_edge double"
    if low is None:
        return create_local_df(counts.sparkSession, [], f"{schema}, n bigint")
    if low == high:
        low, high = low - 0.5, high + 0.5
    edges = np.linspace(low, high, n_bins + 1).tolist()
    bins = create_local_df(
        counts.sparkSession, zip(range(n_bins), edges, edges[1:]), schema
    )
    bin_no = least(
        floor((x - low) * n_bins / (high - low) + _BOUNDARY_TOLERANCE), lit(n_bins - 1)
    )
    bin_counts = counts.groupBy(bin_no.cast("int").alias("bin_no")).agg(
        F.sum("n").alias("n")
    )
    return bins.join(bin_counts, "bin_no", "left").fillna(0)


def frequent_terms(
    df: DataFrame, terms: Column, min_share: float, error: float
) -> DataFrame:
    """Return the terms that occur in at least ``min_share`` of the rows, with ``df_estimate`` and ``n_rows``.

    Uses lossy counting: each batch prunes terms that occur in at most a fraction ``error`` of its rows, so the
    long tail is never shuffled. Document frequencies are never overestimated and are underestimated by at most
    ``error * n_rows``; no term below ``min_share - error`` is reported.
    """

    def count_frequent_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            term, n = pc.value_counts(batch.column(0).flatten()).flatten()
            yield pa.record_batch({"term": term, "n": n}).filter(
                pc.greater(n, error * batch.num_rows)
            )
            yield pa.record_batch(
                {"term": pa.nulls(1, term.type), "n": [batch.num_rows]}
            )

    partial = df.select(array_distinct(terms).alias("terms")).mapInArrow(
        count_frequent_terms, "term string, n bigint"
    )
    counts = checkpoint_to_table(
        partial.groupBy("term").agg(F.sum("n").alias("df_estimate"))
    )
    # The null term is a sentinel that holds the total row count.
    n_rows = counts.filter(col("term").isNull()).select("df_estimate").scalar()
    candidates = counts.filter(col("term").isNotNull()).withColumn("n_rows", n_rows)
    return candidates.filter(col("df_estimate") >= (min_share - error) * col("n_rows"))
