"""Base model interfaces: a *learner* is fitted on training data and returns *classifiers*."""

import math
import pickle
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrow_udf,
    col,
    element_at,
    lit,
)

from impactband.features.pieces import CommonWords, Pieces
from impactband.functions.draws import random_bits
from impactband.models.matrix import SparseRows
from impactband.operators.balance import balanced_weights
from impactband.runtime import ship_package
from impactband.settings import SEED

# The feature blocks a model uses, as ascending ranges of feature indices.
FeatureView = tuple[range, ...]

# Row count that always justifies a separate task.
_TASK_ROWS = 20_000

# Maximum rows for a task that returns a full gradient on every pass.
_GRADIENT_ROWS = 250_000


def view_columns(view: FeatureView) -> np.ndarray:
    """Return all feature indices in a view."""
    return np.concatenate([np.arange(span.start, span.stop) for span in view])


class Batch(NamedTuple):
    """A few thousand training rows: features, class indices, per-row random values and optional token lists."""

    features: SparseRows
    classes: np.ndarray
    draws: np.ndarray
    pieces: tuple[pa.ListArray, ...] = ()

    @classmethod
    def cut_from(
        cls, rows: pa.RecordBatch, width: int, n_values: int
    ) -> Iterator["Batch"]:
        """Split Arrow rows (features, class, draw, tokens) into batches of about ``n_values`` stored values."""
        n_stored = sum(
            len(array.values)
            for array in (rows["features"].field("values"), *rows.columns[3:])
        )
        n_batches = max(1, round(n_stored / n_values))
        batch_size = max(1, math.ceil(rows.num_rows / n_batches))
        for start in range(0, rows.num_rows, batch_size):
            features, classes, draws, *tokens = rows.slice(start, batch_size).columns
            # Copy the slices, since pickling a slice serializes its entire parent buffer.
            token_copies = tuple(pa.concat_arrays([array]) for array in tokens)
            matrix = SparseRows.from_arrow(features, width)
            yield cls(
                matrix,
                classes.to_numpy(),
                draws.to_numpy().view(np.uint64),
                token_copies,
            )

    @classmethod
    def joined(
        cls, batches: Iterable["Batch"], n_values: int, n_rows: int = _TASK_ROWS
    ) -> Iterator["Batch"]:
        """Concatenate batches well under ``n_values`` values, since each batch adds fixed overhead to every pass."""

        def is_small(parts: list["Batch"]) -> bool:
            n_stored = sum(
                len(array.values)
                for part in parts
                for array in (part.features, *part.pieces)
            )
            return (
                n_stored < n_values / 2
                and sum(len(part.features) for part in parts) < n_rows
            )

        batches = iter(batches)
        for first_batch in batches:
            parts = [first_batch]
            while is_small(parts) and (next_batch := next(batches, None)):
                parts.append(next_batch)
            features, classes, draws, tokens = zip(*parts)
            token_arrays = tuple(map(pa.concat_arrays, zip(*tokens)))
            yield cls(
                SparseRows.stacked(features),
                np.concatenate(classes),
                np.concatenate(draws),
                token_arrays,
            )


@dataclass(frozen=True)
class TrainingData:
    """Training papers with ``id``, ``band`` and ``features``. Classes are zero-based indices of the observed bands.

    ``siblings`` is the number of concurrent fits, including this one. The optional ``validation`` set is used only
    for early stopping in boosting, never for fitting. ``units`` are per-feature scale factors, and ``pieces`` are the
    tokenized columns that some blocks derive their features from; both speed up linear fits without changing results.
    ``pieces`` requires ``unpieced_rows``, whose features exclude those blocks. ``common_words`` returns the requested
    number of frequent words, which help large linear fits converge in fewer passes.
    """

    rows: DataFrame
    width: int
    band_sizes: Mapping[int, int]
    siblings: int = 1
    validation: DataFrame | None = None
    units: np.ndarray | None = None
    pieces: Mapping[range, Pieces] = field(default_factory=dict)
    unpieced_rows: DataFrame | None = None
    common_words: Callable[[int], CommonWords | None] | None = None

    @property
    def bands(self) -> tuple[int, ...]:
        return tuple(sorted(self.band_sizes))

    @property
    def n_rows(self) -> int:
        return sum(self.band_sizes.values())

    def class_number(self) -> Column:
        """Return the class index of each row's band."""
        return (array_position(lit(list(self.bands)), col("band")) - 1).cast("int")

    def class_weights(self, balanced: bool) -> np.ndarray:
        """Return the sample weight for each class."""
        weights = balanced_weights(self.band_sizes)
        return np.array([weights[band] if balanced else 1.0 for band in self.bands])

    def tasks_for(self, n_rows: int) -> int:
        """Return the number of tasks to use for ``n_rows`` rows.

        Each task returns a model-sized aggregate, so small inputs get only enough tasks to keep the cores busy.
        """
        n_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        return max(math.ceil(1.5 * n_cores / self.siblings), n_rows // _TASK_ROWS)

    @property
    def gradient_tasks(self) -> int:
        """The number of tasks per gradient pass, a multiple of this fit's share of the cores.

        Tasks are kept large to amortize the cost of returning a gradient.
        """
        n_cores = math.ceil(
            self.rows.sparkSession.sparkContext.defaultParallelism / self.siblings
        )
        return n_cores * max(1, math.ceil(self.n_rows / (n_cores * _GRADIENT_ROWS)))

    def batches(
        self,
        n_values: int,
        seed: int = SEED,
        n_tasks: int | None = None,
        with_pieces: bool = False,
    ) -> RDD:
        """Return an RDD of batches of about ``n_values`` values, so training passes avoid decoding rows.

        If ``with_pieces`` is set, tokenized blocks supply their tokens instead of their much larger feature vectors.
        """
        width = self.width

        def serialize_batches(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for record_batch in record_batches:
                for batch in Batch.cut_from(record_batch, width, n_values):
                    yield pa.record_batch({"batch": [pickle.dumps(batch)]})

        ship_package(self.rows.sparkSession)
        columns = (
            "features",
            self.class_number().alias("class"),
            random_bits("id", seed, "fit").alias("draw"),
        )
        token_columns = [
            tokenized.of_row for tokenized in self.pieces.values() if with_pieces
        ]
        rows = self.unpieced_rows if token_columns else self.rows
        serialized = (
            rows.select(*columns, *token_columns)
            .mapInArrow(serialize_batches, "batch binary")
            .rdd
        )
        n_tasks = n_tasks or self.tasks_for(self.n_rows)
        if n_tasks < serialized.getNumPartitions():
            serialized = serialized.coalesce(n_tasks)
        return serialized.map(lambda row: pickle.loads(row[0])).mapPartitions(
            partial(Batch.joined, n_values=n_values)
        )


@dataclass(frozen=True, eq=False)
class Classifier(ABC):
    """A fitted model that scores the ``bands`` seen in training, using ``columns`` out of ``width`` features."""

    bands: tuple[int, ...]
    columns: np.ndarray
    width: int

    @abstractmethod
    def add_scores(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add an array column with one score per band in ``bands``; higher means more likely."""

    def best_band(self, scores: Column) -> Column:
        """Return the highest-scoring band, breaking ties in favor of the lowest band."""
        return element_at(
            lit(list(self.bands)), array_position(scores, array_max(scores)).cast("int")
        )

    def score_of(
        self, scores: Column, band: int, absent: float | None = None
    ) -> Column:
        """Return the score for ``band``, or ``absent`` if the band was not seen in training."""
        return (
            scores[self.bands.index(band)]
            if band in self.bands
            else lit(absent).cast("double")
        )


@dataclass(frozen=True, eq=False)
class BatchClassifier(Classifier):
    """A classifier that scores a whole Arrow batch at a time, with no shuffle."""

    @abstractmethod
    def scores(self, features: SparseRows) -> np.ndarray:
        """Return scores of shape (n_classes, n_rows), given features restricted to this classifier's columns."""

    def add_scores(self, rows: DataFrame, output_col: str) -> DataFrame:
        @arrow_udf("array<double>")
        def score_batch(features: pa.Array) -> pa.Array:
            scores = self.scores(
                SparseRows.from_arrow(features, self.width).select(self.columns)
            )
            offsets = pa.array(
                np.arange(0, scores.size + 1, len(self.bands)), pa.int32()
            )
            return pa.ListArray.from_arrays(offsets, scores.T.ravel())

        ship_package(rows.sparkSession)
        return rows.withColumn(output_col, score_batch("features"))


class Learner(ABC):
    """A training algorithm and its hyperparameters."""

    needs_non_negative: ClassVar[bool] = False

    @abstractmethod
    def fit(self, data: TrainingData, views: Sequence[FeatureView]) -> list[Classifier]:
        """Fit one classifier per feature view, sharing computation between views where possible."""
