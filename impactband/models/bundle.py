"""Save and load a linear model with all the artifacts needed for inference."""

from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, map_from_arrays

from impactband.errors import InvalidRequest
from impactband.features.space import FeatureSpace
from impactband.models.experiment import Model
from impactband.models.linear import LinearClassifier
from impactband.operators.bands import FIXED_BANDS, Banding
from impactband.runtime import run_concurrently
from impactband.settings import BAND_LABELS
from impactband.sources import storage


def _coefficients(spark: SparkSession, classifier: LinearClassifier) -> DataFrame:
    """Return a DataFrame with ``feature_index`` and one coefficient column per band label."""
    columns = {
        BAND_LABELS[band]: weights
        for band, weights in zip(classifier.bands, classifier.coefficients)
    }
    return spark.createDataFrame(
        pa.table({"feature_index": classifier.columns.astype(np.int32), **columns})
    )


def coefficient_table(spark: SparkSession, model: Model) -> DataFrame:
    """Return a linear model's feature names with ``by_label``, a map from band label to coefficient."""
    coefficients = _coefficients(spark, model.classifier)
    labels = coefficients.columns[1:]
    by_label = map_from_arrays(lit(labels), array(*labels)).alias("by_label")
    return model.space.names(spark).join(
        coefficients.select("feature_index", by_label), "feature_index"
    )


@dataclass(frozen=True)
class Bundle:
    """A feature space and classifier, with band definitions, the feature set name and user-selectable venues.

    Coefficients are stored by band label, so loading does not depend on class order.
    """

    model: Model
    feature_set: str
    venues: tuple[str, ...] = ()
    banding: Banding = FIXED_BANDS

    def save(self, spark: SparkSession, path: str) -> None:
        """Atomically publish the bundle to ``path``, replacing any previous version."""
        classifier = self.model.classifier
        if not isinstance(classifier, LinearClassifier):
            raise InvalidRequest(
                "not_savable",
                f"only linear models can be bundled, not {type(classifier).__name__}",
            )
        manifest = {
            "feature_set": self.feature_set,
            "venues": self.venues,
            "banding": asdict(self.banding),
            "gives_probabilities": classifier.gives_probabilities,
            "intercepts": {
                BAND_LABELS[band]: value
                for band, value in zip(classifier.bands, classifier.intercepts)
            },
        }
        coefficients = _coefficients(spark, classifier).hint("rebalance")
        with storage.new_version(spark, path) as version:
            run_concurrently(
                spark,
                lambda: self.model.space.write(spark, f"{version.folder}/features"),
                lambda: storage.write_parquet(
                    coefficients, f"{version.folder}/coefficients"
                ),
                lambda: storage.write_json(
                    spark, f"{version.folder}/manifest.json", manifest
                ),
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Bundle":
        """Load the latest bundle saved at ``path``. Raise ``FileNotFoundError`` if there is none."""
        version_dir = storage.get_current_version_dir(spark, path, "model bundle")
        manifest = storage.read_json(spark, f"{version_dir}/manifest.json")
        banding = Banding.from_dict(manifest["banding"])
        labels = [label for label in banding.labels if label in manifest["intercepts"]]
        schema = ", ".join(
            ["feature_index int", *(f"`{label}` double" for label in labels)]
        )
        space, table = run_concurrently(
            spark,
            lambda: FeatureSpace.read(spark, f"{version_dir}/features"),
            lambda: spark.read.schema(schema)
            .parquet(f"{version_dir}/coefficients")
            .toArrow()
            .sort_by("feature_index"),
        )
        classifier = LinearClassifier(
            bands=tuple(map(banding.labels.index, labels)),
            columns=np.arange(space.width),
            width=space.width,
            coefficients=np.array([table[label].to_numpy() for label in labels]),
            intercepts=np.array([manifest["intercepts"][label] for label in labels]),
            gives_probabilities=manifest["gives_probabilities"],
        )
        return cls(
            Model(space, classifier),
            manifest["feature_set"],
            tuple(manifest["venues"]),
            banding,
        )
