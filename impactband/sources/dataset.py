"""Papers joined with the frozen split, forming the dataset shared by all experiments.

To keep scores comparable, experiments never generate their own split and the frozen band is never
recomputed.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    format_string,
    lit,
    when,
)

from impactband import schemas
from impactband.errors import InvalidData
from impactband.functions.labels import band_to_label
from impactband.settings import BANDS, DEV_SPLITS, SPLITS
from impactband.sources import storage
from impactband.sources.tables import resolve_input_path, read_table, require_columns

log = logging.getLogger(__name__)

# Maximum number of invalid values listed in an error message. Beyond this, the message points to a full report.
_MAX_REPORTED_VALUES = 50


@dataclass(frozen=True)
class Dataset:
    """Papers with ``band``, ``label`` and ``split`` columns, with accessors for each split."""

    rows: DataFrame

    @classmethod
    def join(cls, papers_df: DataFrame, split_df: DataFrame) -> "Dataset":
        """Inner join papers with the split rows that have a valid band. Assumes ids are unique on both sides."""
        joined_df = papers_df.join(
            split_df.filter(col("band").between(BANDS[0], BANDS[-1])), "id"
        )
        return cls(
            joined_df.select(
                *papers_df.columns,
                "band",
                band_to_label(col("band")).alias("label"),
                "split",
            )
        )

    def part(self, *splits: str) -> DataFrame:
        """Return the papers in the given splits."""
        return self.rows.filter(col("split").isin(*splits)).drop("split")

    @property
    def train(self) -> DataFrame:
        return self.part("train")

    @property
    def val(self) -> DataFrame:
        return self.part("val")

    @property
    def test(self) -> DataFrame:
        return self.part("test")

    @property
    def dev(self) -> DataFrame:
        """Training and validation papers: all data that may be used before the final test evaluation."""
        return self.part(*DEV_SPLITS)


def read_dataset(spark: SparkSession, data_dir: str) -> Dataset:
    """Read and join the papers and frozen split without validation. Invalid split rows are ignored."""
    return Dataset.join(
        read_table(spark, data_dir, "papers"),
        read_table(spark, data_dir, "frozen_split"),
    )


def require_valid_split(split_df: DataFrame, source: str) -> None:
    """Raise ``InvalidData`` if any split name or band is unknown, reporting all invalid values."""

    def describe_violation(col_name: str, allowed: Sequence) -> Column:
        value = coalesce(col(col_name).cast("string"), lit(""))
        return when(
            ~value.isin(*map(str, allowed)), format_string(f"{col_name} '%s'", value)
        )

    violations = array(
        describe_violation("split", SPLITS), describe_violation("band", BANDS)
    )
    violations_df = (
        split_df.select(explode(violations).alias("fault")).dropna().distinct()
    )
    if reported := [
        row["fault"]
        for row in violations_df.orderBy("fault").take(_MAX_REPORTED_VALUES)
    ]:
        message = f"{source} holds values that are not allowed: {', '.join(reported)}"
        if n_omitted := violations_df.count() - len(reported):
            report_path = f"{storage.resolve_output_dir(split_df.sparkSession)}/reports/disallowed_split_values"
            storage.publish_csv(violations_df, report_path)
            message += f" and {n_omitted} more; all are listed in {report_path}"
        raise InvalidData(message)


def read_published_split(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV split published by a job, preserving ids exactly, including empty and multi-line ones."""
    reader = spark.read.schema(schemas.FROZEN_SPLIT).options(
        **storage.CSV_OPTIONS, multiLine=True
    )
    return reader.csv(storage.get_current_version_dir(spark, path, "split")).fillna(
        "", ["id"]
    )


def read_split_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read and validate a CSV split. Columns of a manually created file are read as strings and matched by name."""
    if storage.get_current_version(spark, path):
        split_df = read_published_split(spark, path)
    else:
        split_df = spark.read.options(**storage.CSV_OPTIONS, enforceSchema=False).csv(
            resolve_input_path(spark, path)
        )
    require_columns(split_df.columns, schemas.FROZEN_SPLIT.names, path)
    require_valid_split(split_df, path)
    return split_df.select(
        *[col(field.name).cast(field.dataType) for field in schemas.FROZEN_SPLIT]
    )


def read_checked_dataset(
    spark: SparkSession, data_dir: str, split_csv: str | None = None
) -> Dataset:
    """Validate and join the papers and split, logging a warning if any split ids have no matching paper."""
    papers_df = read_table(spark, data_dir, "papers", check=True)
    if split_csv:
        split_df = read_split_csv(spark, split_csv)
    else:
        split_df = read_table(spark, data_dir, "frozen_split", check=True)
        require_valid_split(split_df, "frozen_split")
    if n_unmatched := split_df.join(papers_df, "id", "left_anti").count():
        log.warning("%d ids of the split have no paper and are left out", n_unmatched)
    return Dataset.join(papers_df, split_df)
