"""Validate hand-edited CSV split files in bulk, each against its own header.

The input has one row per line: ``file_name``, ``line_no`` and ``line``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    sort_array,
    transform,
    try_element_at,
    when,
)

from impactband.functions.reporting import matching_rule_names, sum_where
from impactband.operators.keyed import join_lookup
from impactband.settings import BANDS, SPLITS

_REQUIRED_COLUMNS = ("band", "id", "split")

# Matches one field and its trailing comma. The field is either quoted, with inner quotes doubled, or unquoted.
_CSV_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def _extract_raw_fields(line: Column) -> Column:
    return regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN), 1)


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (length(field) > 1)
    inner = field.substr(lit(2), length(field) - 2)
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def parse_split_lines(lines: DataFrame) -> DataFrame:
    """Parse each line's band, id and split as strings, adding an ``is_data`` flag and the file's missing columns."""
    header_lines = lines.filter(col("line_no") == 1)
    header = transform(_extract_raw_fields(col("line")), _unquote)
    positions = header_lines.select(
        "file_name",
        *[
            nullif(array_position(header, name), lit(0)).cast("int").alias(name)
            for name in _REQUIRED_COLUMNS
        ],
    )
    joined = join_lookup(
        lines, positions, ["file_name"], header_lines.count(), salt_by=["line_no"]
    )
    return joined.withColumn("fields", _extract_raw_fields(col("line"))).select(
        "file_name",
        "line_no",
        ((col("line_no") != 1) & (col("line") != "")).alias("is_data"),
        matching_rule_names(
            {name: col(name).isNull() for name in _REQUIRED_COLUMNS}
        ).alias("missing_columns"),
        *[
            coalesce(_unquote(try_element_at("fields", name)), lit("")).alias(name)
            for name in _REQUIRED_COLUMNS
        ],
    )


def split_file_verdicts(parsed: DataFrame) -> DataFrame:
    """Return one row per file with its validation errors. A file is ``accepted`` only if it has none."""
    header_ok = col("missing_columns") == ""

    def get_invalid(name: str, allowed: tuple) -> Column:
        return when(
            col("is_data") & header_ok & ~col(name).isin(*map(str, allowed)), col(name)
        ).alias(name)

    # Pre-aggregate by invalid value so that the per-file aggregation only collects distinct values.
    grouped = parsed.groupBy(
        "file_name",
        "missing_columns",
        get_invalid("split", SPLITS),
        get_invalid("band", BANDS),
    )
    line_counts = grouped.agg(count_if("is_data").alias("n"))
    file_stats = line_counts.groupBy("file_name", "missing_columns").agg(
        F.sum("n").alias("n_rows"),
        sum_where(col("split").isNotNull()).alias("n_bad_splits"),
        sum_where(col("band").isNotNull()).alias("n_bad_bands"),
        sort_array(collect_set("split")).alias("bad_splits"),
        sort_array(collect_set("band")).alias("bad_bands"),
    )
    error_cols = ("n_bad_splits", "n_bad_bands", "bad_splits", "bad_bands")
    return file_stats.select(
        "file_name",
        "n_rows",
        "missing_columns",
        *[when(header_ok, col(name)).alias(name) for name in error_cols],
        (header_ok & (col("n_bad_splits") + col("n_bad_bands") == 0)).alias("accepted"),
    )


def accepted_split_rows(parsed: DataFrame, file_report: DataFrame) -> DataFrame:
    """Return the id, band and split of each data row in the accepted files, with band cast to int."""
    accepted = file_report.filter("accepted").select("file_name")
    rows = join_lookup(
        parsed.filter("is_data"),
        accepted,
        ["file_name"],
        accepted.count(),
        ["line_no"],
        "left_semi",
    )
    return rows.select(
        "file_name", "id", col("band").try_cast("int").alias("band"), "split"
    )
