"""Column expressions shared by the corpus operators."""

import string
from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    md5,
    struct,
    to_json,
    translate,
    unhex,
)

# Words are delimited by ASCII whitespace only.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"


def text_or_empty(name: str = "text") -> Column:
    """Return the named text column with nulls replaced by empty strings."""
    return coalesce(col(name), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def content_key(*extra_cols: str) -> Column:
    """Return a 128-bit hash of a row's text and ``extra_cols``, for use as a join or grouping key.

    Results are joined back to documents on this key rather than on ids, which may be null or duplicated.
    """
    values = [to_json(struct(*extra_cols))] if extra_cols else []
    return unhex(md5(concat(*values, text_or_empty())))


def nondeterministic_arrow_udf(
    result_type: str,
) -> Callable[[Callable], Callable[..., Column]]:
    """Declare an Arrow UDF that runs once per row. Spark would inline a deterministic UDF into downstream filters."""
    return lambda func: arrow_udf(func, result_type).asNondeterministic()


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}{suffix}") not in existing_names
    )
