"""Dummy baselines that use only the training band distribution. Any useful model should outperform them."""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from impactband.errors import InvalidData
from impactband.functions.draws import random_uniform
from impactband.functions.labels import band_to_label
from impactband.operators.balance import majority_band
from impactband.settings import SEED


def compute_baseline_probabilities(
    band_sizes: Mapping[int, int],
) -> dict[str, dict[int, float]]:
    """Return each baseline's probability of predicting each band."""
    if not band_sizes:
        raise InvalidData("there are no training papers to take band shares from")
    n_papers = sum(band_sizes.values())
    return {
        "majority": {majority_band(band_sizes): 1.0},
        "stratified": {band: size / n_papers for band, size in band_sizes.items()},
        "uniform": {band: 1 / len(band_sizes) for band in band_sizes},
    }


def _sample_band(name: str, probs: Mapping[int, float], seed: int) -> Column:
    draw = random_uniform("id", seed, f"{name} guess")
    choices = [
        when(draw < cumulative_prob, band)
        for band, cumulative_prob in zip(probs, accumulate(probs.values()))
    ]
    return coalesce(*choices, lit(max(probs)))


def as_predictions(papers: DataFrame, band_exprs: Mapping[str, Column]) -> DataFrame:
    """Return ``trial``, ``y_true`` and ``y_pred``, with one row per paper and named band expression."""
    pairs = [
        struct(lit(name).alias("trial"), band_to_label(band).alias("y_pred"))
        for name, band in band_exprs.items()
    ]
    return papers.select(
        band_to_label(col("band")).alias("y_true"), inline(array(*pairs))
    )


def baseline_predictions(
    papers: DataFrame, band_sizes: Mapping[int, int], seed: int = SEED
) -> DataFrame:
    """Return each baseline's prediction for every paper. Sampling is deterministic given the paper id and seed."""
    probs = compute_baseline_probabilities(band_sizes)
    return as_predictions(
        papers, {name: _sample_band(name, probs[name], seed) for name in probs}
    )
