"""Column expressions shared by reports."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, try_divide, when


def matching_rule_names(rules: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the matching rules in order, or an empty string if none match."""
    return concat_ws(",", *[when(condition, name) for name, condition in rules.items()])


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either value is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sum_where(condition: Column, value_col: str = "n") -> Column:
    """Sum ``value_col`` over the rows matching ``condition``, returning 0 if none match."""
    return coalesce(F.sum(when(condition, col(value_col))), lit(0))
