"""Data quality jobs that validate pulls and split files before downstream use."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from impactband import schemas
from impactband.operators import quality, split_files, statistics
from impactband.runtime import run_concurrently, create_local_df
from impactband.settings import TARGET
from impactband.sources.storage import resolve_output_dir, publish, publish_csv
from impactband.sources.tables import (
    read_table,
    require_columns,
    read_column_names,
    table_path,
)

log = logging.getLogger(__name__)


def validate_pulls(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each pull against the paper table's invariants, reporting invalid rows without raising.

    Only a missing column fails the job. Also writes a report of each pull's median and mean target
    per year, flagging years outside the study range.
    """
    path = table_path(data_dir, "stratum_rows")
    if extra_columns := require_columns(
        read_column_names(spark, path), schemas.STRATUM_ROWS.names, path
    ):
        log.warning(
            "%s has columns that are not checked: %s", path, ", ".join(extra_columns)
        )
    rows = read_table(spark, data_dir, "stratum_rows")

    keys = ["pull_name", "year"]
    yearly_stats = statistics.summarise_value_counts(
        statistics.value_counts(rows, TARGET, keys), keys, "n_rows"
    )
    yearly_stats = yearly_stats.withColumn("bad_year", quality.has_invalid_year())
    report, _ = run_concurrently(
        spark,
        lambda: quality.invariant_report(rows, "pull_name"),
        lambda: publish_csv(
            yearly_stats, f"{resolve_output_dir(spark, out_dir)}/reports/pull_years"
        ),
    )
    return report


def validate_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the published paper table against the same invariants as a pull and return a one-row report."""
    return quality.table_report(read_table(spark, data_dir, "papers", check=True)).drop(
        "table"
    )


def quarantine_invalid_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid and invalid rows to separate tables, and return the invalid rows with their failure reasons."""
    out_dir = resolve_output_dir(spark, out_dir)
    rows = quality.with_validation_errors(
        read_table(spark, data_dir, "stratum_rows"),
        "pull_name",
        ["file_name", "row_no"],
    )
    is_valid = col("reasons") == ""
    quarantined, _ = run_concurrently(
        spark,
        lambda: publish(rows.filter(~is_valid), f"{out_dir}/quarantined_rows"),
        lambda: publish(rows.filter(is_valid).drop("reasons"), f"{out_dir}/valid_rows"),
    )
    return quarantined.select("pull_name", "file_name", "row_no", "id", "reasons")


def year_trend_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use rank correlation to check that lifetime citations increase with paper age while the target has no trend."""
    measures = create_local_df(spark, zip(quality.CITATION_COLUMNS), "measure string")
    stats = measures.join(
        quality.year_correlations(read_table(spark, data_dir, "papers")),
        "measure",
        "left",
    ).fillna(0)
    return stats.select(
        "measure",
        col("n_rows").alias("n_papers"),
        "rho",
        quality.trend_verdict().alias("verdict"),
    )


def check_split_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Accept or reject each input split file as a whole, and write the typed rows of the accepted files."""
    out_dir = resolve_output_dir(spark, out_dir)
    parsed_lines = split_files.parse_split_lines(
        read_table(spark, data_dir, "split_lines")
    )
    validation_results = publish(
        split_files.split_file_verdicts(parsed_lines), f"{out_dir}/split_file_verdicts"
    )
    publish(
        split_files.accepted_split_rows(parsed_lines, validation_results),
        f"{out_dir}/accepted_splits",
    )
    return validation_results
