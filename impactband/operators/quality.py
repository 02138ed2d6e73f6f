"""Table-level and row-level data quality checks for paper tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    least,
    lit,
    skewness,
    sqrt,
    struct,
    when,
)

from impactband.errors import InvalidData
from impactband.functions.reporting import matching_rule_names
from impactband.operators import statistics
from impactband.operators.keyed import first_per_key, join_lookup
from impactband.runtime import checkpoint_to_table
from impactband.settings import TARGET, YEARS

# Thresholds on rank correlation with year: the target should have no trend, lifetime citations should decrease.
TREND_RHO = 0.10
MILD_TREND_RHO = 0.05
FALLING_RHO = -0.02

# Real citation counts have a long right tail.
MIN_SKEW = 1.0

CITATION_COLUMNS = (TARGET, "cites_total")


def has_invalid_year() -> Column:
    """Check whether the year is outside the study period."""
    return ~col("year").between(YEARS[0], YEARS[-1])


def has_negative_count() -> Column:
    """Check whether either citation count is negative."""
    return least(*CITATION_COLUMNS) < 0


def has_inconsistent_citations() -> Column:
    """Check whether the two-year citation count exceeds the lifetime count."""
    return col(TARGET) > col("cites_total")


def unpivot_citations(papers: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot the citation columns into ``measure`` and ``citations``, giving two rows per paper."""
    structs = [
        struct(lit(name).alias("measure"), col(name).alias("citations"))
        for name in CITATION_COLUMNS
    ]
    return papers.select(*id_cols, inline(array(*structs)))


def year_correlations(papers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute Spearman's ``rho`` between year and each citation ``measure`` per group, along with ``n_rows``."""
    keys = [*by, "measure"]
    counts = (
        unpivot_citations(papers, *by, "year")
        .groupBy(*keys, "year", "citations")
        .agg(count("*").alias("n"))
    )
    return statistics.rank_correlation(
        checkpoint_to_table(counts), keys, "year", "citations"
    )


def trend_verdict() -> Column:
    """Classify the trend in a row of :func:`year_correlations`."""
    rho = col("rho")
    target_trend = (
        when(F.abs(rho) > TREND_RHO, "trend")
        .when(F.abs(rho) > MILD_TREND_RHO, "mild_trend")
        .otherwise("flat")
    )
    return (
        when(col("measure") == TARGET, target_trend)
        .when(rho < FALLING_RHO, "falling")
        .otherwise("not_falling")
    )


def _sample_skewness(column: str) -> Column:
    n = count("*").cast("double")
    corrected = skewness(column) * sqrt(n * (n - 1)) / (n - 2)
    return (
        when(n < 3, lit(None))
        .when(F.min(column) == F.max(column), 0.0)
        .otherwise(corrected)
    )


def invariant_report(papers: DataFrame, by: str) -> DataFrame:
    """Return one row per value of ``by`` with summary statistics, failed checks and warnings."""
    stats = papers.groupBy(by).agg(
        count("*").alias("n_rows"),
        count_if(has_inconsistent_citations()).alias("impossible_rows"),
        count_if(col("title").isNull()).alias("null_title"),
        count_if(col("venue").isNull()).alias("null_venue"),
        (count_if(col(TARGET) == 0) / count("*")).alias("zero_fraction"),
        _sample_skewness(TARGET).alias("skew"),
        bool_or(has_invalid_year()).alias("bad_years"),
        bool_or(has_negative_count()).alias("negative_counts"),
    )
    id_counts = papers.groupBy(by).agg(count_distinct("id").alias("n_ids"))
    trends = (
        year_correlations(papers, [by])
        .groupBy(by)
        .agg(
            F.max(when(col("measure") == TARGET, col("rho"))).alias("year_rho"),
            F.max(when(col("measure") != TARGET, col("rho"))).alias("total_rho"),
        )
    )

    n_duplicates = col("n_rows") - col("n_ids")
    abs_year_rho = F.abs("year_rho")
    errors = matching_rule_names(
        {
            "duplicate_ids": n_duplicates > 0,
            "bad_years": col("bad_years"),
            "negative_counts": col("negative_counts"),
            "impossible_rows": col("impossible_rows") > 0,
            "year_trend": abs_year_rho > TREND_RHO,
        }
    )
    warnings = matching_rule_names(
        {
            "low_skew": col("skew") < MIN_SKEW,
            "mild_year_trend": (abs_year_rho > MILD_TREND_RHO)
            & (abs_year_rho <= TREND_RHO),
            "total_not_falling": col("total_rho") >= FALLING_RHO,
        }
    )
    return (
        stats.join(id_counts, by)
        .join(trends, by)
        .select(
            by,
            "n_rows",
            n_duplicates.alias("duplicate_ids"),
            "impossible_rows",
            "null_title",
            "null_venue",
            "zero_fraction",
            "skew",
            "year_rho",
            "total_rho",
            errors.alias("problems"),
            warnings.alias("warnings"),
            (errors == "").alias("passed"),
        )
    )


def table_report(papers: DataFrame) -> DataFrame:
    """Run :func:`invariant_report` on the whole table, returning one row, or none if the table is empty."""
    return invariant_report(
        papers.withColumn("table", explode(lit(["papers"]))), "table"
    )


def format_report_errors(report: DataFrame) -> str:
    """Return the failed checks in a :func:`table_report`, or an empty string if none. Raise if the table is empty."""
    row = report.first()
    if row is None:
        raise InvalidData("the paper table is empty")
    return row["problems"]


def require_checks_passed(report: DataFrame) -> None:
    """Raise :class:`InvalidData` listing all failed checks if a :func:`table_report` has any."""
    if errors := format_report_errors(report):
        raise InvalidData(f"the paper table has these problems: {errors}")


def with_validation_errors(df: DataFrame, by: str, order: Sequence[str]) -> DataFrame:
    """Add ``reasons``, the rules each row violates. Within a group, an id's rows after the first are duplicates.

    Only duplicated ids are joined back, which avoids a full shuffle of a mostly clean table.
    """
    keys = [by, "id"]
    deduped = first_per_key(df.select(*keys, *order), keys, order, count_as="n_copies")
    dup_ids = checkpoint_to_table(
        deduped.filter(col("n_copies") > 1).select(
            *keys, struct(*order).alias("_first")
        )
    )
    reasons = matching_rule_names(
        {
            "duplicate_id": struct(*order) > col("_first"),
            "bad_year": has_invalid_year(),
            "negative_count": has_negative_count(),
            "impossible": has_inconsistent_citations(),
        }
    )
    joined = join_lookup(df, dup_ids, keys, dup_ids.count(), salt_by=order)
    return joined.select(*df.columns, reasons.alias("reasons"))
