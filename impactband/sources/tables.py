"""Read input tables with their declared schemas."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, lit, replace, split, url_decode
from pyspark.sql.types import StructType

from impactband import schemas
from impactband.errors import MissingColumns
from impactband.sources import storage


def resolve_input_path(spark: SparkSession, path: str) -> str:
    """Return the current version's directory if ``path`` has a published version, otherwise ``path`` itself."""
    if not storage.exists(spark, path):
        raise FileNotFoundError(
            f"input {path} does not exist; run the job that writes it first"
        )
    version = storage.get_current_version(spark, path)
    return version.folder if version else path


def require_columns(
    actual: Iterable[str], required: Iterable[str], source: str
) -> list[str]:
    """Raise ``MissingColumns`` if ``source`` lacks a required column; otherwise return its extra columns."""
    actual, required = set(actual), set(required)
    if missing := sorted(required - actual):
        raise MissingColumns(f"{source} lacks the columns {', '.join(missing)}")
    return sorted(actual - required)


def read_column_names(spark: SparkSession, path: str) -> list[str]:
    """Return the columns stored in a Parquet table. An explicit schema would fill missing ones with null."""
    return spark.read.parquet(resolve_input_path(spark, path)).columns


def read_parquet(
    spark: SparkSession, path: str, schema: StructType, check: bool = False
) -> DataFrame:
    """Read a Parquet table. If ``check`` is set, validate that it has every column in ``schema``."""
    if check:
        require_columns(read_column_names(spark, path), schema.names, path)
    return spark.read.schema(schema).parquet(resolve_input_path(spark, path))


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table, which may be a single file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, check: bool = False
) -> DataFrame:
    """Read one of :data:`impactband.schemas.TABLES` from ``data_dir``."""
    return read_parquet(
        spark, table_path(data_dir, table_name), schemas.TABLES[table_name], check
    )


def read_stratum_files(spark: SparkSession, pulls_dir: str) -> DataFrame:
    """Read paper files laid out as ``pulls_dir/PULL/FILE`` into a single ``stratum_rows`` table."""
    df = spark.read.schema(schemas.PAPERS).parquet(
        resolve_input_path(spark, pulls_dir), recursiveFileLookup=True
    )

    def get_path_segment(index: int) -> Column:
        encoded = element_at(split("_metadata.file_path", "/"), index)
        return url_decode(replace(encoded, lit("+"), lit("%2B")))

    lineage = {
        "pull_name": get_path_segment(-2),
        "file_name": get_path_segment(-1),
        "row_no": col("_metadata.row_index"),
    }
    return df.withColumns(lineage)


def read_works_json(spark: SparkSession, path: str) -> DataFrame:
    """Read raw catalogue records from JSON Lines, failing the job on any malformed record."""
    return spark.read.schema(schemas.RAW_WORKS).json(
        resolve_input_path(spark, path), mode="FAILFAST"
    )
