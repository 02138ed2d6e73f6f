"""Validation helpers for dense vectors stored as float arrays."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    coalesce,
    lit,
    size,
    sqrt,
)


def l2_norm(vector: Column) -> Column:
    """Return the Euclidean norm, or null if any element is null."""
    return sqrt(
        aggregate(vector.cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x)
    )


def is_valid_vector(vector: Column, dim: int) -> Column:
    """Return whether the vector has exactly ``dim`` elements, all finite and non-null.

    Spark orders NaN above infinity, so the ``array_max`` check rejects both. ``array_contains`` returns null
    if there is no match and an element is null, so the negative infinity check also rejects nulls.
    """
    infinity = lit(float("inf")).cast("float")
    is_finite = (array_max(vector) < infinity) & ~array_contains(vector, -infinity)
    return coalesce((size(vector) == dim) & is_finite, lit(False))
