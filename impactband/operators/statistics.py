"""Exact order statistics of integer columns, computed from value counts.

Counting values first reduces the input to one row per distinct value, with most of the aggregation
done before the shuffle. Quantiles and ranks are then derived from the cumulative counts.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, shiftright, sqrt, when

from impactband.functions.reporting import safe_divide, sum_where
from impactband.operators.ranking import with_running_totals

# A bucket holds at most 2**16 distinct values.
_BUCKET_BITS = 16


def value_counts(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group and distinct ``value`` of the column, with its count ``n``."""
    return df.groupBy(*by, col(column).alias("value")).agg(count("*").alias("n"))


def with_cumulative_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``before``, the number of rows with a smaller value, and the group's ``total`` to value counts."""
    return with_running_totals(
        counts, by, shiftright("value", _BUCKET_BITS), ["value"], weight="n"
    )


def quantile(q: Fraction) -> Column:
    """Aggregate cumulative counts into the linearly interpolated value at position ``q * (total - 1)``.

    The position uses exact fractions to avoid floating-point error for quantiles such as 1/3.
    """
    scaled_position = f"(total - 1) * {q.numerator}"
    index = expr(f"{scaled_position} div {q.denominator}")
    fraction = F.max(expr(f"{scaled_position} % {q.denominator}")) / q.denominator
    lower, upper = (
        F.max(when(col("before") <= i, col("value"))) for i in (index, index + 1)
    )
    return lower + fraction * (upper.cast("double") - lower)


def median() -> Column:
    """Aggregate cumulative counts into the median, averaging the two middle values for an even row count."""
    return quantile(Fraction(1, 2))


def mean() -> Column:
    """Aggregate value counts into the arithmetic mean."""
    return F.sum(col("value").cast("double") * col("n")) / F.sum("n")


def zero_share() -> Column:
    """Aggregate value counts into the share of zeros."""
    return sum_where(col("value") == 0) / F.sum("n")


def summarise_value_counts(
    counts: DataFrame, by: Sequence[str], count_col: str, *extra_aggs: Column
) -> DataFrame:
    """Compute each group's row count, median, mean, zero share and any ``extra_aggs`` from value counts."""
    return (
        with_cumulative_counts(counts, by)
        .groupBy(*by)
        .agg(
            F.sum("n").alias(count_col),
            median().alias("median"),
            mean().alias("mean"),
            zero_share().alias("zero_share"),
            *extra_aggs,
        )
    )


def rank_correlation(
    pair_counts: DataFrame, by: Sequence[str], x: str, y: str
) -> DataFrame:
    """Compute Spearman's ``rho`` and ``n_rows`` per group from the count ``n`` of each (x, y) pair.

    Ties get their average rank. If either column is constant, rho is 0.
    """

    def get_centred_ranks(column: str, rank_col: str) -> DataFrame:
        counts = pair_counts.groupBy(*by, col(column).alias("value")).agg(
            F.sum("n").alias("n")
        )
        rank = col("before") + (col("n") - col("total")) / 2
        return with_cumulative_counts(counts, by).select(
            *by, col("value").alias(column), rank.alias(rank_col)
        )

    ranked = pair_counts.join(get_centred_ranks(x, "rank_x"), [*by, x]).join(
        get_centred_ranks(y, "rank_y"), [*by, y]
    )
    n = col("n")
    rank_x = col("rank_x")
    rank_y = col("rank_y")
    denominator = sqrt(F.sum(n * rank_x * rank_x) * F.sum(n * rank_y * rank_y))
    rho = safe_divide(F.sum(n * rank_x * rank_y), denominator)
    return ranked.groupBy(*by).agg(F.sum(n).alias("n_rows"), rho.alias("rho"))
