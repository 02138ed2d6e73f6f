"""Jobs that profile the papers and the target variable before modelling."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    log1p,
    map_from_arrays,
    percentile_approx,
    sqrt,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    when,
    xxhash64,
)

from impactband.functions.text import word_terms
from impactband.operators import profiles, statistics, works
from impactband.operators.quality import CITATION_COLUMNS
from impactband.runtime import checkpoint_to_table, materialize_report
from impactband.settings import TARGET
from impactband.sources.storage import resolve_output_dir, publish_csv
from impactband.sources.tables import read_table

PERCENTS = (25, 50, 75, 90, 99)

HISTOGRAM_CEILING = 100
CLIPPED_BINS = 50
LOG_BINS = 40

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# A distinct-count sketch is exact up to 2**SKETCH_BITS values, with about 0.6% error above that.
SKETCH_BITS = 15


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls and distinct values in every column of the paper table."""
    return profiles.column_profile(read_table(spark, data_dir, "papers"))


def profile_target(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarise the target in one row, with exact quantiles and the fraction of zeros, and write it as CSV."""
    counts = checkpoint_to_table(
        statistics.value_counts(read_table(spark, data_dir, "papers"), TARGET)
    )
    deviation = col("value") - counts.agg(statistics.mean()).scalar()
    profile = (
        statistics.with_cumulative_counts(counts)
        .withColumn("deviation", deviation)
        .agg(
            coalesce(F.sum("n"), lit(0)).alias("n_papers"),
            statistics.mean().alias("mean"),
            sqrt(
                try_divide(F.sum(col("n") * col("deviation") ** 2), F.sum("n") - 1)
            ).alias("std"),
            F.min("value").alias("minimum"),
            *[
                statistics.quantile(Fraction(percent, 100)).alias(f"p{percent}")
                for percent in PERCENTS
            ],
            F.max("value").alias("maximum"),
            statistics.zero_share().alias("zero_share"),
        )
    )
    profile = materialize_report(profile)
    publish_csv(profile, f"{resolve_output_dir(spark, out_dir)}/reports/target_profile")
    return profile


def target_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target's median, mean and fraction of zeros per year. These should not drift with paper age."""
    counts = statistics.value_counts(
        read_table(spark, data_dir, "papers"), TARGET, ["year"]
    )
    return statistics.summarise_value_counts(counts, ["year"], "n_papers")


def target_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build two target histograms: clipped for the bulk of the distribution, and log-scaled for the tail."""
    papers = read_table(spark, data_dir, "papers").filter(col(TARGET) >= 0)
    counts = checkpoint_to_table(statistics.value_counts(papers, TARGET))
    scales = {
        "clipped": (
            least("value", lit(HISTOGRAM_CEILING)).cast("double"),
            CLIPPED_BINS,
        ),
        "log": (log1p("value"), LOG_BINS),
    }
    ranges = counts.agg(
        *[struct(F.min(x), F.max(x)).alias(name) for name, (x, _) in scales.items()]
    ).first()
    clipped_histogram, log_histogram = (
        profiles.histogram(counts, x, n_bins, *ranges[name]).select(
            lit(name).alias("histogram"), "*"
        )
        for name, (x, n_bins) in scales.items()
    )
    return clipped_histogram.unionByName(log_histogram).withColumnRenamed(
        "n", "n_papers"
    )


def _explode_scopes(year: str) -> Column:
    year_scope = coalesce(col(year).cast("string"), lit("none"))
    return explode(array(lit("all"), year_scope)).alias("scope")


def approx_citation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of both citation counts, overall and per year, in a single pass with bounded memory."""
    quantiles = [percent / 100 for percent in PERCENTS]
    sketches = [
        struct(
            lit(name).alias("measure"),
            percentile_approx(name, quantiles, QUANTILE_ACCURACY).alias("found"),
        )
        for name in CITATION_COLUMNS
    ]
    return (
        read_table(spark, data_dir, "papers")
        .select(_explode_scopes("year"), *CITATION_COLUMNS)
        .groupBy("scope")
        .agg(count("*").alias("n_papers"), array(*sketches).alias("measures"))
        .select("scope", "n_papers", inline("measures"))
        .select(
            "*",
            explode(map_from_arrays(lit(list(PERCENTS)), "found")).alias(
                "percent", "estimate"
            ),
        )
        .select("measure", "scope", "percent", "n_papers", "estimate")
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct works, venues and topics per year, and overall by merging the yearly sketches."""
    columns_by_alias = {"n_works": "id", "n_venues": "venue", "n_topics": "topic"}

    def build_sketch(name: str) -> Column:
        # Hash values first: sketches ignore empty strings, which count as a distinct value here.
        return theta_sketch_agg(
            when(col(name).isNotNull(), xxhash64(name)), SKETCH_BITS
        ).alias(name)

    def estimate_count(name: str) -> Column:
        return theta_sketch_estimate(theta_union_agg(name, SKETCH_BITS))

    return (
        read_table(spark, data_dir, "raw_works")
        .select(*works.flat_fields("year", *columns_by_alias.values()))
        .groupBy("year")
        .agg(count("*").alias("n"), *map(build_sketch, columns_by_alias.values()))
        .select(_explode_scopes("year"), "*")
        .groupBy("scope")
        .agg(
            F.sum("n").alias("n_rows"),
            *[
                estimate_count(name).alias(alias)
                for alias, name in columns_by_alias.items()
            ],
        )
    )


def approx_frequent_terms(
    spark: SparkSession, data_dir: str, min_share: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Find vocabulary candidates: title unigrams and bigrams that occur in at least ``min_share`` of all works."""
    titles = works.get_latest_records(read_table(spark, data_dir, "raw_works"), "title")
    frequent_terms = profiles.frequent_terms(
        titles, word_terms(col("title")), min_share, error
    )
    return frequent_terms.withColumnRenamed("n_rows", "n_works")
