"""Compute band distributions across splits and class weights that correct for imbalance."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    first,
    inline,
    struct,
)

from impactband.runtime import checkpoint_to_table
from impactband.settings import BANDS


def band_sizes(papers: DataFrame) -> dict[int, int]:
    """Count the papers in each of the study's bands, omitting empty bands."""
    sizes = papers.agg(*[count_if(col("band") == band) for band in BANDS]).first()
    return {band: size for band, size in zip(BANDS, sizes) if size}


def majority_band(sizes: Mapping[int, int]) -> int:
    """Return the most frequent band, breaking ties by lowest band index."""
    return min(sizes, key=lambda band: (-sizes[band], band))


def balanced_weights(sizes: Mapping[int, int]) -> dict[int, float]:
    """Return class weights that give every band the same total weight and preserve the overall total."""
    return {
        band: sum(sizes.values()) / (len(sizes) * size) for band, size in sizes.items()
    }


def split_balance(split_df: DataFrame) -> DataFrame:
    """Return the row count and share of each observed band per split, with the split size and overall band share."""
    counts_df = checkpoint_to_table(
        split_df.groupBy("split", "band").agg(count("*").alias("n_rows"))
    )
    overall_share = F.sum("n_rows") / first("all_rows")
    band_shares_df = (
        counts_df.withColumn("all_rows", counts_df.agg(F.sum("n_rows")).scalar())
        .groupBy("band")
        .agg(overall_share.alias("overall_share"))
        .agg(collect_list(struct("band", "overall_share")))
    )
    grid_df = (
        counts_df.select("split")
        .distinct()
        .select("split", inline(band_shares_df.scalar()))
    )
    split_rows = F.sum("n_rows").over(Window.partitionBy("split"))
    return (
        grid_df.join(counts_df, ["split", "band"], "left")
        .fillna(0, ["n_rows"])
        .select(
            "split",
            "band",
            "n_rows",
            split_rows.alias("split_rows"),
            (col("n_rows") / split_rows).alias("share"),
            "overall_share",
        )
    )
