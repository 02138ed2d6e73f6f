"""Jobs that choose, fit and apply citation bands."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col, explode, inline, lit, struct

from impactband.functions.labels import format_band_ranges
from impactband.operators import statistics
from impactband.operators.bands import (
    FIXED_BANDS,
    Banding,
    TargetDistribution,
    band_counts,
)
from impactband.plans.refusal import return_empty_if_invalid
from impactband.runtime import map_concurrently, materialize_report
from impactband.settings import BAND_LABELS, TARGET
from impactband.sources.storage import resolve_output_dir, publish_csv
from impactband.sources.tables import read_table

# Inclusive upper edges of the candidate banding schemes.
CANDIDATE_EDGES = ((0, 4), (0, 2, 7), (0, 3, 9))

_BAND_COLUMNS = ("band", "label", "upper_edge", "n_papers", "share", "collapsed")
_BAND_SCHEMA = "band int, label string, upper_edge double, n_papers bigint, share double, collapsed boolean"


def compare_band_schemes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the band shares of three candidate schemes, overall and per year.

    A good scheme has bands of similar size whose shares do not drift over the years.
    """
    papers = read_table(spark, data_dir, "papers").filter(col(TARGET) >= 0)
    scope = explode(array(lit("all"), col("year").cast("string")))
    schemes = [
        struct(
            lit("|".join(format_band_ranges(edges))).alias("scheme"),
            band_counts(edges).alias("bands"),
        )
        for edges in CANDIDATE_EDGES
    ]
    return (
        statistics.value_counts(papers, TARGET, ["year"])
        .withColumn("scope", scope)
        .groupBy("scope")
        .agg(array(*schemes).alias("schemes"))
        .select("scope", inline("schemes"))
        .select("scheme", "scope", inline("bands"))
    )


@return_empty_if_invalid(
    "id string, cites_2yr bigint, band int, label string, band_share double"
)
def assign_fixed_bands(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strategy: str = "fixed",
    n_bands: int = len(BAND_LABELS),
) -> DataFrame:
    """Label every paper with its band and that band's share of all papers.

    Also writes a report of the band distribution with majority-class and random baseline accuracies.
    """
    papers = read_table(spark, data_dir, "papers")
    distribution = TargetDistribution.of(papers)
    banding = distribution.fit(strategy, n_bands)
    bands = materialize_report(distribution.describe(banding))
    publish_csv(
        bands, f"{resolve_output_dir(spark, out_dir)}/reports/band_distribution"
    )
    banded = papers.withColumn("band", banding.band(col(TARGET))).join(
        broadcast(bands), "band", "left"
    )
    return banded.select(
        "id", TARGET, "band", "label", col("share").alias("band_share")
    )


@return_empty_if_invalid(_BAND_SCHEMA)
def fit_zero_plus_quantile_bands(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_bands: int = len(BAND_LABELS),
) -> DataFrame:
    """Fit and save a scheme with one band for uncited papers and quantile bands for cited papers."""
    distribution = TargetDistribution.of(read_table(spark, data_dir, "papers"))
    banding = distribution.fit("zero_plus_quantile", n_bands)
    banding.save(
        spark,
        f"{resolve_output_dir(spark, out_dir)}/bands/zero_plus_quantile_{n_bands}",
    )
    return distribution.describe(banding).select(*_BAND_COLUMNS)


@return_empty_if_invalid(f"n_bands int, {_BAND_SCHEMA}")
def fit_quantile_bands(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_bands: Sequence[int] = (4, 8),
) -> DataFrame:
    """Fit and save plain quantile bands for each of ``n_bands``, flagging bands that collapse due to ties at zero."""
    out_dir = resolve_output_dir(spark, out_dir)
    distribution = TargetDistribution.of(read_table(spark, data_dir, "papers"))

    def fit_and_save(n_requested: int) -> DataFrame:
        banding = distribution.fit("quantile", n_requested)
        banding.save(spark, f"{out_dir}/bands/quantile_{n_requested}")
        return distribution.describe(banding).select(
            lit(n_requested).alias("n_bands"), *_BAND_COLUMNS
        )

    return reduce(
        DataFrame.unionByName,
        map_concurrently(spark, fit_and_save, sorted(set(n_bands))),
    )


@return_empty_if_invalid(
    "pull_name string, file_name string, row_no bigint, cites_2yr bigint, "
    "fitted_label string, fixed_label string, differs boolean"
)
def apply_fitted_bands(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bands_path: str | None = None,
) -> DataFrame:
    """Label newly pulled rows with saved bands and flag rows whose fixed-band label differs.

    Without ``bands_path``, bands are first fitted on the cited papers of the published table and saved.
    """
    if bands_path is None:
        bands_path = f"{resolve_output_dir(spark, out_dir)}/bands/zero_plus_quantile_{len(BAND_LABELS)}"
        cited = read_table(spark, data_dir, "papers").filter(col(TARGET) > 0)
        TargetDistribution.of(cited).fit("zero_plus_quantile").save(spark, bands_path)
    fitted, fixed = (
        banding.label(col(TARGET))
        for banding in (Banding.load(spark, bands_path), FIXED_BANDS)
    )
    return read_table(spark, data_dir, "stratum_rows").select(
        "pull_name",
        "file_name",
        "row_no",
        TARGET,
        fitted.alias("fitted_label"),
        fixed.alias("fixed_label"),
        (fitted != fixed).alias("differs"),
    )
