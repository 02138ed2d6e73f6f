"""Append-only logs of evaluated runs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    date_trunc,
    lit,
    monotonically_increasing_id,
)

from impactband.runtime import checkpoint_to_table
from impactband.schemas import RUN_RESULT, WORKING_LOG
from impactband.settings import LOGGED_DECIMALS
from impactband.sources import storage
from impactband.sources.tables import resolve_input_path

# Sort keys that put log entries in append order.
APPEND_ORDER = ("append_no", "ref_id")


@dataclass(frozen=True)
class RunLog:
    """A run log stored in ``out_dir``. Each append publishes new files; existing files are never rewritten.

    Appended rows are conformed to :data:`impactband.schemas.WORKING_LOG`: extra columns are dropped and
    missing columns are filled with null.
    """

    spark: SparkSession
    out_dir: str
    name: str = "main"

    @property
    def path(self) -> str:
        return f"{self.out_dir}/logs/{self.name}"

    def exists(self) -> bool:
        """Return whether the log has a published version."""
        return storage.get_current_version(self.spark, self.path) is not None

    def start_from(self, seed_df: DataFrame) -> None:
        """Initialise the log from its entries in the shared table ``seed_df``, unless the log already exists."""
        if not self.exists():
            self._add(
                seed_df.filter(col("log_name") == self.name).withColumnRenamed(
                    "entry_id", "ref_id"
                ),
                "copied",
            )

    def append(self, results_df: DataFrame) -> None:
        """Append results keyed by ``ref_id``, rounding scores and adding the current timestamp."""
        rounded_cols = {
            name: F.round(name, LOGGED_DECIMALS)
            for name, dtype in results_df.dtypes
            if dtype == "double"
        }
        now = date_trunc("second", current_timestamp())
        self._add(results_df.withColumns({**rounded_cols, "logged_at": now}), "new")

    def read(self) -> DataFrame:
        """Read all entries and add a ``log_name`` column."""
        version_dirs = [
            version.folder
            for version in storage.iter_published_versions(self.spark, self.path)
        ]
        if not version_dirs:
            raise FileNotFoundError(f"no run has been logged at {self.path}")
        return (
            self.spark.read.schema(WORKING_LOG)
            .parquet(*version_dirs)
            .withColumn("log_name", lit(self.name))
        )

    def _add(self, entries_df: DataFrame, origin: str) -> None:
        with storage.new_version(self.spark, self.path) as version:
            exprs: dict[str, Column] = {name: col(name) for name in entries_df.columns}
            exprs |= {"append_no": lit(version.number), "origin": lit(origin)}
            cols = [
                exprs.get(field.name, lit(None)).cast(field.dataType).alias(field.name)
                for field in WORKING_LOG
            ]
            storage.write_parquet(entries_df.select(*cols), version.folder)


def logs_in(spark: SparkSession, out_dir: str) -> list[RunLog]:
    """List the logs in ``out_dir`` that have a published version."""
    logs = (
        RunLog(spark, out_dir, name)
        for name in storage.list_subdirs(spark, f"{out_dir}/logs")
    )
    return [log for log in logs if log.exists()]


def read_csv_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a single CSV file with a header as the ``main`` log.

    Known columns are cast to their declared types and the rest are dropped. ``entry_id`` increases from 1 in row order.
    """
    raw_df = spark.read.options(**storage.CSV_OPTIONS, multiLine=True).csv(
        resolve_input_path(spark, path)
    )
    typed_cols = [
        col(field.name).try_cast(field.dataType)
        for field in RUN_RESULT
        if field.name in raw_df.columns
    ]
    entry_id = (monotonically_increasing_id() + 1).alias("entry_id")
    return checkpoint_to_table(
        raw_df.select(entry_id, lit("main").alias("log_name"), *typed_cols)
    )
