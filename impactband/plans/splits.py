"""Jobs that sample works, freeze and load the shared split, and assign cross-validation folds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from impactband.functions.reporting import sum_where
from impactband.operators import balance, sampling, works
from impactband.operators.bands import with_fixed_band
from impactband.plans.refusal import return_empty_if_invalid
from impactband.runtime import checkpoint_to_table, create_local_df
from impactband.settings import N_FOLDS, SEED
from impactband.sources.dataset import (
    read_checked_dataset,
    read_dataset,
    read_published_split,
)
from impactband.sources.storage import (
    get_current_version,
    resolve_output_dir,
    publish_csv,
)
from impactband.sources.tables import read_table

SPLIT_SHARES = {"train": 0.70, "val": 0.15, "test": 0.15}


def sample_per_stratum(
    spark: SparkSession, data_dir: str, sample_size: int = 200, seed: int = SEED
) -> DataFrame:
    """Flag a reproducible, fixed-size sample of the ingested works in each year and subfield."""
    latest = works.get_latest_records(
        read_table(spark, data_dir, "raw_works"),
        *works.flat_fields(*works.STRATUM_KEYS),
    )
    return sampling.mark_sample(
        checkpoint_to_table(latest.dropna()), works.STRATUM_KEYS, sample_size, seed
    )


def holdout_split(
    spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Split the papers into train and test sets, stratified by band."""
    labeled_df = with_fixed_band(read_table(spark, data_dir, "papers")).select(
        "id", "band"
    )
    return sampling.stratified_split(
        labeled_df, ["band"], {"train": 1 - test_share, "test": test_share}, seed
    )


def freeze_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Split the papers 70/15/15, stratified by band and year, and save the frozen split as CSV.

    An existing split in ``out_dir`` is reused. If it was deleted, the same papers and seed reproduce
    it. Also publishes a report of split sizes and band distributions.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    path = f"{out_dir}/frozen_split.csv"
    papers = read_table(spark, data_dir, "papers")
    if get_current_version(spark, path) is None:
        labeled_df = with_fixed_band(papers).select("id", "year", "band")
        publish_csv(
            sampling.stratified_split(
                labeled_df, ["band", "year"], SPLIT_SHARES, seed
            ).drop("year"),
            path,
        )
    frozen_df = read_published_split(spark, path)
    publish_csv(balance.split_balance(frozen_df), f"{out_dir}/reports/split_balance")
    return papers.select("id", "year").join(frozen_df, "id")


@return_empty_if_invalid(
    "id string, title string, year int, subfield string, topic string, venue string, n_references bigint, "
    "cites_total bigint, cites_2yr bigint, band int, label string, split string"
)
def load_dataset(
    spark: SparkSession, data_dir: str, split_csv: str | None = None
) -> DataFrame:
    """Validate the frozen split and join it to the papers. Pass ``split_csv`` to read the split from CSV instead."""
    return read_checked_dataset(spark, data_dir, split_csv).rows


def split_band_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each split's band distribution with the overall one; they should match in a stratified split."""
    return balance.split_balance(read_table(spark, data_dir, "frozen_split"))


def band_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the frozen bands against bands recomputed from the current target to measure label staleness."""
    current = with_fixed_band(read_table(spark, data_dir, "papers")).select(
        "id", col("band").alias("current_band")
    )
    frozen = read_table(spark, data_dir, "frozen_split").select(
        "id", col("band").alias("frozen_band")
    )
    pair_counts = checkpoint_to_table(
        frozen.join(current, "id")
        .groupBy("frozen_band", "current_band")
        .agg(count("*").alias("n_papers"))
    )
    n_matching = sum_where(col("frozen_band") == col("current_band"), "n_papers")
    return pair_counts.withColumn(
        "agreement", pair_counts.agg(n_matching / F.sum("n_papers")).scalar()
    )


def assign_folds(
    spark: SparkSession, data_dir: str, n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Assign the training and validation papers to cross-validation folds, stratified by band and year."""
    dev_df = read_dataset(spark, data_dir).dev.select("id", "band", "year")
    return sampling.stratified_folds(dev_df, n_folds=n_folds, seed=seed)


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training paper a class weight so that all bands contribute equally to training."""
    train_df = read_dataset(spark, data_dir).train.select("id", "band")
    sizes = balance.band_sizes(train_df)
    weights = [
        (band, sizes[band], weight)
        for band, weight in balance.balanced_weights(sizes).items()
    ]
    weights_df = create_local_df(
        spark, weights, "band int, band_size bigint, weight double"
    )
    return train_df.join(broadcast(weights_df), "band").select(
        "id", "band", "band_size", "weight"
    )
