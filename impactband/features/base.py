"""Base classes and shared helpers for feature blocks.

A *block* defines a group of features. Fitting it on training papers produces an *encoder*, which can
then transform any rows. Blocks are fitted only on training papers, which prevents leakage from scored papers.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, ClassVar

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, col, explode, lit, struct

from impactband.features.pieces import Pieces

# Id of the single training set used without cross-validation. Fold ids start at 1.
FULL_TRAINING_SET = 0


@dataclass(frozen=True)
class TrainingSets:
    """One or more overlapping training sets; set ``k`` contains every row whose ``fold`` is not ``k``.

    Blocks aggregate per fold and sum the partial counts, so a five-fold fit reads each row once instead of four times.
    """

    rows: DataFrame
    sizes: Mapping[int, int]

    @classmethod
    def whole(cls, df: DataFrame, size: int | None = None) -> "TrainingSets":
        """Create a single training set from all rows of ``df``."""
        return cls(
            df.withColumn("fold", lit(FULL_TRAINING_SET - 1)),
            {FULL_TRAINING_SET: df.count() if size is None else size},
        )

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    def totals(self, items_df: DataFrame, key: str, **counts: Column) -> DataFrame:
        """Aggregate additive ``counts`` by ``set`` and ``key``. ``items_df`` must have a ``fold`` column."""
        fold_counts = items_df.groupBy("fold", key).agg(
            *[count.alias(name) for name, count in counts.items()]
        )
        set_ids = array_remove(lit(list(self.sizes)), col("fold"))
        partial_counts = fold_counts.select(explode(set_ids).alias("set"), key, *counts)
        if FULL_TRAINING_SET in self.sizes:
            return partial_counts
        return partial_counts.groupBy("set", key).agg(
            *[F.sum(name).alias(name) for name in counts]
        )


class Block(ABC):
    """An unfitted group of features derived from one ``column``. ``group`` is the feature name prefix."""

    column: str
    group: str
    can_be_negative: ClassVar[bool] = False

    @abstractmethod
    def fit(self, training: TrainingSets) -> dict[int, "Encoder"]:
        """Fit one encoder per training set."""

    def shared_columns(self) -> dict[str, Column]:
        """Return the column expressions common to all fits. Columns already present in the input are reused."""
        return {}

    def restore(self, state: Mapping[str, Any], keys: DataFrame) -> "Encoder":
        """Rebuild an encoder from its saved :meth:`Encoder.state` and :meth:`Encoder.keys`."""
        raise NotImplementedError(f"{type(self).__name__} is not saved with a model")


class Encoder(ABC):
    """A fitted block that produces ``width`` features."""

    block: Block
    width: int

    @abstractmethod
    def prepare(self, df: DataFrame, source: str) -> DataFrame:
        """Add an intermediate column named ``source`` that holds the input to :meth:`entries`."""

    @abstractmethod
    def entries(self, source: Column, offset: int) -> Column:
        """Return a row's features as a struct of ascending ``indices``, shifted by ``offset``, and ``values``."""

    @abstractmethod
    def keys(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature with its ``position`` in the block, its ``name`` and any fitted metadata."""

    def units(self) -> np.ndarray:
        """Return a positive scale factor per feature. Model fitting stores the values with it factored out."""
        return np.ones(self.width)

    def pieces(self) -> Pieces | None:
        """Return the tokens the features are derived from, if any. Model fitting sums each token only once."""
        return None

    def state(self) -> dict[str, Any]:
        """Return the fitted state not covered by :meth:`keys`, as JSON-serialisable values."""
        return {}


def sparse_features_struct(indices: Column, values: Column) -> Column:
    """Build the ``(indices, values)`` struct that represents a sparse feature vector."""
    return struct(indices.alias("indices"), values.alias("values"))
