"""Let-binding for intermediate values in column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row. Spark does not reuse subexpressions across lambdas."""
    return transform(array(value), lambda x: func(x))[0]
