"""Read and write run logs as CSV, where row order defines entry order.

In a log directory, the log ``NAME`` is either the file ``NAME.csv`` or a directory ``NAME`` or ``NAME.csv`` whose files
are read in natural sort order. Each file has its own header. Logs are written to ``log=NAME.csv`` partition
directories, with the name URL-encoded so that it can be any string.
"""

from collections.abc import Sequence
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    count,
    element_at,
    lit,
    min_by,
    monotonically_increasing_id,
    nanvl,
    nullif,
    nullifzero,
    regexp_replace,
    replace,
    split,
    url_decode,
    url_encode,
    when,
)
from pyspark.sql.types import DoubleType, StringType, StructField

from impactband.errors import InvalidData
from impactband.functions.labels import per_band_column
from impactband.runtime import checkpoint_to_table
from impactband.schemas import RUN_LOG
from impactband.settings import BAND_LABELS
from impactband.sources import storage
from impactband.sources.tables import resolve_input_path

MAX_COLUMNS = 48

_FIELDS = [field for field in RUN_LOG if field.name not in ("entry_id", "log_name")]

# Columns whose CSV header differs from their name in the schema.
_CSV_HEADERS = {
    "logged_at": "timestamp",
    **{per_band_column("f1", label): f"f1_{label}" for label in BAND_LABELS},
}

_ESCAPED_NAME_COLUMN = "log"
_SUFFIX = ".csv"


def write_csv_logs(entries: DataFrame, path: str) -> None:
    """Publish one CSV log per ``log_name`` to ``path``, sorted by ``entry_id``. Large logs span multiple files.

    Nulls, NaNs and empty strings become empty fields. Timestamps are written in UTC with second precision.
    """

    def to_csv_column(field: StructField) -> Column:
        value = col(field.name)
        if field.dataType == DoubleType():
            value = nanvl(value, lit(None))
        elif field.dataType == StringType():
            value = nullif(value, lit(""))
        return value.alias(_CSV_HEADERS.get(field.name, field.name))

    partition_col = concat(url_encode("log_name"), lit(_SUFFIX)).alias(
        _ESCAPED_NAME_COLUMN
    )
    lines = (
        entries.select(partition_col, "entry_id", *map(to_csv_column, _FIELDS))
        .orderBy(_ESCAPED_NAME_COLUMN, "entry_id")
        .drop("entry_id")
    )
    options = storage.CSV_OPTIONS | {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss",
        "timeZone": "UTC",
        "lineSep": "\n",
    }
    with storage.new_version(entries.sparkSession, path) as version:
        lines.write.options(**options).partitionBy(_ESCAPED_NAME_COLUMN).csv(
            version.folder
        )


def read_csv_logs(
    spark: SparkSession, path: str, required: Sequence[str] = ()
) -> DataFrame:
    """Read all logs in ``path`` as a ``run_log`` table, adding each entry's 1-based ``position`` within its log.

    Columns are matched by header name in each file. Unknown columns are dropped; missing columns, empty fields and
    failed casts become null. Raises ``FileNotFoundError`` if the directory or a ``required`` log is missing.
    """
    log_dir = resolve_input_path(spark, path)
    lines = checkpoint_to_table(_read_numbered_lines(spark, log_dir))
    files = checkpoint_to_table(
        _compute_file_offsets(
            lines, _decode_log_name(col("file"), storage.full_uri(spark, log_dir))
        )
    )

    found_logs = (
        files.filter(col("log_name").isin(*required))
        .select("log_name")
        .distinct()
        .collect()
    )
    if missing_logs := sorted(set(required) - {row["log_name"] for row in found_logs}):
        raise FileNotFoundError(
            f"{path} holds no CSV log called {', '.join(map(repr, missing_logs))}"
        )
    if invalid_file := files.filter(col("header")[MAX_COLUMNS].isNotNull()).first():
        raise InvalidData(
            f"{invalid_file['file']} is no run log: it has over {MAX_COLUMNS} columns"
        )

    def find_column_index(field: StructField) -> Column:
        aliases = (_CSV_HEADERS.get(field.name, field.name), field.name)
        return coalesce(
            *(nullifzero(array_position("header", name)) for name in aliases)
        ).cast("int")

    def parse_field(field: StructField) -> Column:
        text = element_at("fields", col(field.name))
        if field.name == "logged_at":
            return coalesce(
                *(
                    candidate.try_cast("timestamp")
                    for candidate in (concat(text, lit("Z")), text)
                )
            )
        return text.try_cast(field.dataType)

    column_indexes = files.withColumns(
        {field.name: find_column_index(field) for field in _FIELDS}
    ).drop("header")
    entries = lines.join(column_indexes, "file").filter(col("line") > col("first_line"))
    position = col("earlier_in_log") + col("line") - col("first_line")
    return entries.select(
        (col("in_earlier_logs") + position).alias("entry_id"),
        "log_name",
        position.alias("position"),
        *(parse_field(field).alias(field.name) for field in _FIELDS),
    )


def _read_numbered_lines(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read and number CSV records. Values may span lines, so one task reads each file and ``line`` is consecutive."""
    names = [f"field{i}" for i in range(MAX_COLUMNS + 1)]
    # If unset, charToEscapeQuoteEscaping defaults to NUL, which the parser then drops from quoted values.
    options = storage.CSV_OPTIONS | {
        "header": False,
        "multiLine": True,
        "charToEscapeQuoteEscaping": '"',
    }
    reader = spark.read.schema(", ".join(f"{name} string" for name in names)).options(
        **options
    )
    return reader.csv(
        log_dir, recursiveFileLookup=True, pathGlobFilter=f"*{_SUFFIX}"
    ).select(
        col("_metadata.file_path").alias("file"),
        monotonically_increasing_id().alias("line"),
        array(*names).alias("fields"),
    )


def _compute_file_offsets(lines: DataFrame, log_name: Column) -> DataFrame:
    """Return one row per file with its header and entry offsets. The windows run over files, not entries."""
    files = lines.groupBy("file").agg(
        F.min("line").alias("first_line"),
        min_by("fields", "line").alias("header"),
        (count("*") - 1).alias("size"),
    )
    natural_sort_key = regexp_replace(
        regexp_replace("file", r"\d+", "0" * 20 + "$0"), r"0*(\d{20,})", "$1"
    )
    log_window = Window.partitionBy("log_name")
    global_window = Window.orderBy("log_name")
    return files.withColumn("log_name", log_name).withColumns(
        {
            "earlier_in_log": F.sum("size").over(
                log_window.orderBy(natural_sort_key, "file")
            )
            - col("size"),
            "in_earlier_logs": F.sum("size").over(global_window)
            - F.sum("size").over(log_window),
        }
    )


def _decode_log_name(file_uri: Column, log_dir_uri: str) -> Column:
    """Extract the log name. Written names are encoded three times: by the writer, as a partition value and as a URI."""

    def percent_decode(text: Column) -> Column:
        return url_decode(replace(text, lit("+"), lit("%2B")))

    depth = urlparse(log_dir_uri).path.rstrip("/").count("/")
    path_segment = split(regexp_replace(file_uri, "^[^/]*(//[^/]*)?/", ""), "/")[depth]
    name = regexp_replace(percent_decode(path_segment), rf"\Q{_SUFFIX}\E\z", "")
    partition_value = url_decode(
        percent_decode(regexp_replace(name, f"^{_ESCAPED_NAME_COLUMN}=", ""))
    )
    return when(name.startswith(f"{_ESCAPED_NAME_COLUMN}="), partition_value).otherwise(
        name
    )
