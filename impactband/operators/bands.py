"""Bin citation counts into ordered bands.

About a third of all papers are never cited, so plain quantiles produce duplicate edges at zero and
fewer bands than requested. The strategies differ in how they handle this:

``fixed``
    The study's edges. They are independent of the data, so results stay comparable between tables.
``zero_plus_quantile``
    Uncited papers form their own band; cited papers are binned by quantile.
``quantile``
    Plain quantiles. Bands collapsed by duplicate edges are reported rather than silently dropped.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    col,
    get,
    inline,
    lit,
    struct,
    transform,
)

from impactband.errors import InvalidData, validate_choice
from impactband.functions.labels import value_to_band, band_to_label
from impactband.functions.reporting import safe_divide, sum_where
from impactband.operators import statistics
from impactband.runtime import checkpoint_to_table
from impactband.settings import BAND_EDGES, BAND_LABELS, TARGET
from impactband.sources import storage

log = logging.getLogger(__name__)

STRATEGIES = ("fixed", "zero_plus_quantile", "quantile")

MIN_CITED_PER_BAND = 10

# Labels for the cited bands, keyed by band count. Other counts fall back to numbered labels.
CITED_BAND_LABELS = {
    2: ("Low", "High"),
    3: ("Low", "Medium", "High"),
    4: ("Low", "Medium", "High", "Very high"),
}


@dataclass(frozen=True)
class Banding:
    """A binning scheme. ``edges`` holds the inclusive upper bound of every band but the last, which is unbounded."""

    strategy: str
    edges: tuple[float, ...]
    labels: tuple[str, ...]
    collapsed: bool = False

    def band(self, value: Column) -> Column:
        """Return the band index of ``value``."""
        return value_to_band(value, self.edges)

    def label(self, value: Column) -> Column:
        """Return the band label of ``value``."""
        return band_to_label(self.band(value), self.labels)

    @classmethod
    def from_dict(cls, data: Mapping) -> "Banding":
        """Deserialize the output of ``dataclasses.asdict`` after a JSON round trip."""
        return cls(
            data["strategy"],
            tuple(data["edges"]),
            tuple(data["labels"]),
            data["collapsed"],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the banding as a new version at ``path``."""
        with storage.new_version(spark, path) as version:
            storage.write_json(spark, f"{version.folder}/bands.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Banding":
        """Load the current version written by :meth:`save`."""
        return cls.from_dict(
            storage.read_json(
                spark,
                f"{storage.get_current_version_dir(spark, path, 'banding')}/bands.json",
            )
        )


FIXED_BANDS = Banding("fixed", BAND_EDGES, BAND_LABELS)


def with_fixed_band(papers: DataFrame) -> DataFrame:
    """Filter to papers with a non-negative target and add their fixed ``band``."""
    return papers.filter(col(TARGET) >= 0).withColumn(
        "band", FIXED_BANDS.band(col(TARGET))
    )


def band_counts(edges: Sequence[float]) -> Column:
    """Aggregate value counts into an array with one (``band``, ``n_papers``, ``share``) struct per band."""
    band = value_to_band(col("value"), edges)
    sizes = array(*[sum_where(band == index) for index in range(len(edges) + 1)])
    return transform(
        sizes,
        lambda n, i: struct(
            i.alias("band"),
            n.alias("n_papers"),
            safe_divide(n, F.sum("n")).alias("share"),
        ),
    )


@dataclass(frozen=True)
class TargetDistribution:
    """Value counts of a non-negative target, computed in one scan of the papers and reused across fits."""

    counts: DataFrame
    n_papers: int
    n_cited: int

    @classmethod
    def of(cls, papers: DataFrame) -> "TargetDistribution":
        """Count the papers' target values, raising ``InvalidData`` if any are negative."""
        counts_df = checkpoint_to_table(statistics.value_counts(papers, TARGET))
        value = col("value")
        n_negative, n_zero, n_cited = counts_df.agg(
            sum_where(value < 0), sum_where(value == 0), sum_where(value > 0)
        ).first()
        if n_negative:
            raise InvalidData(
                f"{n_negative} papers have a negative {TARGET}, which no band can hold"
            )
        return cls(counts_df, n_zero + n_cited, n_cited)

    def fit(self, strategy: str = "fixed", n_bands: int = len(BAND_LABELS)) -> Banding:
        """Compute edges and labels for ``n_bands`` bands. The fixed strategy always returns four bands."""
        validate_choice("band strategy", strategy, STRATEGIES)
        if n_bands < 2:
            raise ValueError(f"a banding needs at least 2 bands, not {n_bands}")
        if strategy == "fixed":
            return FIXED_BANDS
        banding = (
            self._at_quantiles(n_bands)
            if strategy == "quantile"
            else self._around_zero(n_bands)
        )
        if banding.collapsed:
            message = "only %d of %d bands remain because edges coincide; %.1f%% of the papers are uncited"
            log.warning(
                message,
                len(banding.labels),
                n_bands,
                100 * (1 - self.n_cited / self.n_papers),
            )
        return banding

    def describe(self, banding: Banding) -> DataFrame:
        """Return the size and share of all bands, including empty ones, with majority and random baseline accuracy."""
        bands_df = self.counts.agg(band_counts(banding.edges).alias("bands"))
        upper_edges = lit([float(edge) for edge in banding.edges])
        return bands_df.select(
            inline("bands"), array_max("bands.share").alias("majority_accuracy")
        ).select(
            "band",
            band_to_label(col("band"), banding.labels).alias("label"),
            get(upper_edges, "band").alias("upper_edge"),
            "n_papers",
            "share",
            lit(banding.collapsed).alias("collapsed"),
            "majority_accuracy",
            lit(1 / len(banding.labels)).alias("random_accuracy"),
        )

    def _at_quantiles(self, n_bands: int) -> Banding:
        if not self.n_papers:
            raise InvalidData("there are no papers to take quantiles of")
        edges = _distinct_quantiles(self.counts, n_bands)
        labels = tuple(f"Q{number}" for number in range(1, len(edges) + 2))
        return Banding("quantile", edges, labels, collapsed=len(labels) < n_bands)

    def _around_zero(self, n_bands: int) -> Banding:
        min_cited = MIN_CITED_PER_BAND * (n_bands - 1)
        if self.n_cited < min_cited:
            raise InvalidData(
                f"{self.n_cited} cited papers are not enough: {n_bands} bands need {min_cited}"
            )
        edges = (
            0.0,
            *_distinct_quantiles(self.counts.filter(col("value") > 0), n_bands - 1),
        )
        fallback_labels = tuple(f"Band {number}" for number in range(1, len(edges) + 1))
        labels = (BAND_LABELS[0], *CITED_BAND_LABELS.get(len(edges), fallback_labels))
        return Banding(
            "zero_plus_quantile", edges, labels, collapsed=len(labels) < n_bands
        )


def _distinct_quantiles(counts_df: DataFrame, n_bins: int) -> tuple[float, ...]:
    """Return the deduplicated exact quantile edges for ``n_bins`` equal-frequency bins, given value counts."""
    if n_bins == 1:
        return ()
    quantiles = [statistics.quantile(Fraction(i, n_bins)) for i in range(1, n_bins)]
    return tuple(
        statistics.with_cumulative_counts(counts_df)
        .agg(array_distinct(array(*quantiles)))
        .first()[0]
    )
