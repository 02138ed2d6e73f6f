"""Logistic regression and linear support vector machines with an L2 penalty on unscaled features.

Each iteration is one Spark job that aggregates the loss and gradient over the cached batches, for all
feature sets being compared at once.

Spark ML's own solvers standardise every feature internally. With a penalty on the raw scale, that
makes rare title terms so ill-conditioned that the fit does not converge in hundreds of passes. With a
preconditioner built from two cheap passes it converges in a few dozen. The curvature from frequent words
grows with the number of papers, so for large fits the preconditioner also models the terms they generate.
"""

import logging
from abc import abstractmethod
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import ClassVar, NamedTuple

import numpy as np
from pyspark import Broadcast

from impactband.features.pieces import CommonWords
from impactband.models.base import (
    Batch,
    BatchClassifier,
    Learner,
    TrainingData,
    FeatureView,
    view_columns,
)
from impactband.models.descent import DescentOptimizer
from impactband.models.matrix import SparseRows, log_softmax, softmax
from impactband.models.passes import Passes, add_each
from impactband.models.products import (
    DenseRows,
    PatternRows,
    PiecedRows,
    stack_as_columns,
    choose_layout,
)
from impactband.models.search import Minimum, minimise
from impactband.models.word_curvature import WordCurvature

log = logging.getLogger(__name__)

# Maximum number of features whose correlations the preconditioner models.
_DENSE_FEATURES = 512

# Rows per chunk when converting those features to a dense matrix.
_DENSE_ROWS = 16_384

# Minimum paper count for also modelling frequent words, the number of words, and the minimum curvature trust factor.
_WORD_PAPERS = 50_000
_COMMON_WORDS = 8192
_WORD_TRUST = 0.03

# Rows are transferred in small batches and cached in larger ones, because each batch costs a scan over all features.
_BATCH_VALUES = 400_000
_CACHED_VALUES = 4_000_000
_CACHED_ROWS = 50_000


class FitReport(NamedTuple):
    """Convergence summary of a fit. ``loss`` is evaluated at the returned coefficients and includes the penalty."""

    loss: float
    iterations: int
    converged: bool


@dataclass(frozen=True, eq=False)
class LinearClassifier(BatchClassifier):
    """A linear model with one coefficient row and intercept per band. Scores are probabilities or raw margins."""

    coefficients: np.ndarray
    intercepts: np.ndarray
    gives_probabilities: bool
    report: FitReport | None = None

    def scores(self, features: SparseRows) -> np.ndarray:
        margins = features.row_sums(self.coefficients) + self.intercepts[:, None]
        return softmax(margins) if self.gives_probabilities else margins


class _Blocks(NamedTuple):
    """A batch split into feature blocks, so that each model reads only the blocks in its view.

    Values are divided by per-feature scales (``units``). ``full`` lists the blocks whose input stored every entry.
    """

    matrices: dict[range, DenseRows | PatternRows | PiecedRows]
    full: FeatureView
    classes: np.ndarray

    @classmethod
    def cut(
        cls, batch: Batch, spans: FeatureView, units: Broadcast, weighings: Broadcast
    ) -> "_Blocks":
        matrices = {}
        full_spans = ()
        pieces_by_span = dict(zip(weighings.value, batch.pieces))
        for span in spans:
            block_scales = units.value[span.start : span.stop]
            if span in pieces_by_span:
                matrices[span] = PiecedRows.of(
                    pieces_by_span[span], weighings.value[span], block_scales
                )
            else:
                rows = batch.features.select(view_columns((span,)))
                matrices[span] = choose_layout(
                    replace(rows, values=rows.values / block_scales[rows.indices])
                )
                full_spans += (span,) * (len(rows.values) == len(rows) * len(span))
        return cls(matrices, full_spans, batch.classes)

    def moments(self, units: np.ndarray) -> np.ndarray:
        """Return the count, sum and sum of squares of each feature's stored values."""
        sums = np.zeros((3, len(units)))
        for span, matrix in self.matrices.items():
            sums[:, span.start : span.stop] = matrix.power_sums()
        for span in self.full:
            sums[0, span.start : span.stop] = len(self.classes)
        sums[1:] *= [units, units**2]
        return sums

    def products(self, features: np.ndarray) -> np.ndarray:
        """Return the Gram matrix ``X.T @ X`` of the scaled values for the sorted indices ``features``."""
        cols = {
            span: features[(features >= span.start) & (features < span.stop)]
            - span.start
            for span in self.matrices
        }
        gram = np.zeros((len(features), len(features)))
        for start in range(0, len(self.classes), _DENSE_ROWS):
            rows = slice(start, start + _DENSE_ROWS)
            dense = np.hstack(
                [
                    matrix.dense(cols[span], rows)
                    for span, matrix in self.matrices.items()
                ]
            )
            gram += dense.T @ dense
        return gram


@dataclass(frozen=True)
class _Spread:
    """Means and centred sums of squares of all features, and the centred Gram matrix of the ``dense`` ones.

    Large fits on titles also record the frequent ``words`` and each feature's ``typical`` magnitude when present.
    """

    n_rows: int
    means: np.ndarray
    squares: np.ndarray
    dense: np.ndarray
    products: np.ndarray
    words: CommonWords | None = None
    typical: np.ndarray | None = None

    @classmethod
    def measure(
        cls, passes: Passes, data: TrainingData, spans: FeatureView, units: np.ndarray
    ) -> "_Spread":
        counts, sums, raw_squares = passes.total(
            _Blocks.moments, np.add, units, n_numbers=3 * data.width
        )
        means = sums / data.n_rows
        centred_squares = np.maximum(raw_squares - sums * means, 0)
        # Indicator, numeric and vector features qualify for the dense block; infrequent low-weight terms do not.
        priorities = centred_squares * (
            (raw_squares > counts / 2) | (counts > data.n_rows / 2)
        )
        dense = np.sort(
            np.argsort(-priorities, kind="stable")[
                : min(_DENSE_FEATURES, np.count_nonzero(priorities))
            ]
        )
        gram = (
            passes.total(_Blocks.products, np.add, dense, len(dense) ** 2)
            if len(dense)
            else 0
        )
        gram = gram * np.outer(units[dense], units[dense])
        stats = cls(
            data.n_rows,
            means,
            centred_squares,
            dense,
            gram - np.outer(sums[dense], means[dense]),
        )
        words = (
            data.common_words(_COMMON_WORDS)
            if data.common_words and data.n_rows >= _WORD_PAPERS
            else None
        )
        if words is None:
            return stats
        magnitudes = units.copy()
        for block in (slice(span.start, span.stop) for span in spans):
            magnitudes[block] *= np.sqrt(
                np.sum(raw_squares[block] / units[block] ** 2)
                / max(1, counts[block].sum())
            )
        return replace(stats, words=words, typical=magnitudes)


class _Preconditioner:
    """A sparse approximation of the inverse Hessian of a least-squares problem on the same centred features.

    Terms from the same word are correlated, which their variances cannot capture, so plain diagonal scaling
    hurts convergence. Curvature is therefore damped by the ``trust`` factor, leaving just enough to scale the
    dense features, whose curvature is far higher, down to the largest curvature among the rest. When frequent
    words are available, their terms are preconditioned jointly.
    """

    def __init__(self, stats: _Spread, columns: np.ndarray, curvature: float):
        selected = np.isin(stats.dense, columns)
        self.trust = 1 / (
            1
            + curvature
            * stats.squares[np.setdiff1d(columns, stats.dense)].max(initial=0)
        )
        self._words = None
        if stats.words and np.isin(stats.words.features.flatten(), columns).any():
            self.trust = max(self.trust, _WORD_TRUST)
            self._words = WordCurvature(
                stats.words,
                columns,
                stats.typical,
                stats.squares,
                curvature * self.trust,
            )
            selected &= ~np.isin(stats.dense, columns[self._words.places])
        curvature *= self.trust
        self._means = stats.means[columns]
        self._diagonal = np.append(
            1 + curvature * stats.squares[columns], curvature * stats.n_rows
        )
        self._dense = np.searchsorted(columns, stats.dense[selected])
        self._inverse = np.linalg.inv(
            np.eye(len(self._dense))
            + curvature * stats.products[np.ix_(selected, selected)]
        )

    def __call__(self, gradient: np.ndarray) -> np.ndarray:
        centred = gradient.copy()
        centred[:, :-1] -= gradient[:, -1:] * self._means
        step = centred / self._diagonal
        step[:, self._dense] = np.einsum(
            "ij,kj->ik", centred[:, self._dense], self._inverse
        )
        if self._words:
            step[:, self._words.places] = self._words.solve(
                centred[:, self._words.places]
            )
        step[:, -1] -= np.einsum("ij,j->i", step[:, :-1], self._means)
        return step


@dataclass(frozen=True)
class _LinearLearner(Learner):
    """Base learner that minimises ``c`` times the weighted sample losses plus half the sum of squared coefficients.

    The parameter matrix has one column per feature and a final column for the unpenalised intercepts.
    """

    c: float = 1.0
    balanced: bool = True
    max_iterations: int = 2000
    tolerance: float = 1e-9

    gives_probabilities: ClassVar[bool]
    typical_curvature: ClassVar[float]

    @abstractmethod
    def basis(self, n_classes: int) -> np.ndarray:
        """Return an orthonormal basis, as columns, for the subspace of class margins that contains the optimum."""

    @abstractmethod
    def row_losses(
        self, margins: np.ndarray, one_hot_labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's loss and its gradient with respect to the margins."""

    def fit(
        self, data: TrainingData, views: Sequence[FeatureView]
    ) -> list[LinearClassifier]:
        spans = tuple(
            sorted(
                {span for view in views for span in view}, key=lambda span: span.start
            )
        )
        basis = self.basis(len(data.bands))
        class_weights = self.c * data.class_weights(self.balanced)
        param_counts = [basis.shape[1] * (sum(map(len, view)) + 1) for view in views]
        sc = data.rows.sparkSession.sparkContext
        units = sc.broadcast(np.ones(data.width) if data.units is None else data.units)
        weighings = sc.broadcast(
            {span: pieces.weighing for span, pieces in data.pieces.items()}
        )
        batches = data.batches(
            _BATCH_VALUES, n_tasks=data.gradient_tasks, with_pieces=True
        )
        merged_rdd = batches.mapPartitions(
            partial(Batch.joined, n_values=_CACHED_VALUES, n_rows=_CACHED_ROWS)
        )
        with Passes(
            merged_rdd.map(
                partial(_Blocks.cut, spans=spans, units=units, weighings=weighings)
            )
        ) as passes:
            stats = sc.broadcast(_Spread.measure(passes, data, spans, units.value))
            objective = _LinearObjective(
                self, tuple(views), basis, class_weights, stats, units
            )
            results = minimise(
                data.rows.sparkSession,
                passes,
                objective,
                param_counts,
                self.max_iterations,
            )
            stats.destroy()
        return [
            self._classifier(data, view, result, basis)
            for view, result in zip(views, results)
        ]

    def _classifier(
        self, data: TrainingData, view: FeatureView, result: Minimum, basis: np.ndarray
    ) -> LinearClassifier:
        report = FitReport(result.loss, result.evaluations, result.converged)
        log.log(
            logging.INFO if report.converged else logging.WARNING,
            "%s: %s",
            type(self).__name__,
            report,
        )
        solution = np.einsum("ij,jk->ik", basis, result.point)
        columns = view_columns(view)
        coefficients = solution[:, :-1].copy()
        intercepts = solution[:, -1].copy()
        return LinearClassifier(
            data.bands,
            columns,
            data.width,
            coefficients,
            intercepts,
            self.gives_probabilities,
            report,
        )


@dataclass(frozen=True, eq=False)
class _LinearObjective:
    """Objective function of a linear learner, with one model per view. ``weights`` are per-class sample weights."""

    learner: _LinearLearner
    views: tuple[FeatureView, ...]
    basis: np.ndarray
    weights: np.ndarray
    spread: Broadcast
    units: Broadcast

    merge = staticmethod(add_each)

    def start(self, model: int) -> DescentOptimizer:
        # Matrix inversions run in Spark tasks: threaded OpenBLAS can deadlock in a process that has forked a JVM.
        columns = view_columns(self.views[model])
        learner = self.learner
        preconditioner = _Preconditioner(
            self.spread.value, columns, learner.c * learner.typical_curvature
        )
        initial_params = np.zeros((self.basis.shape[1], len(columns) + 1))
        return DescentOptimizer(
            initial_params, preconditioner, learner.tolerance, preconditioner.trust
        )

    def measure(
        self, batches: Iterable[_Blocks], model_params: Mapping[int, np.ndarray]
    ) -> Iterator[tuple[int, tuple]]:
        """Yield each model's loss and gradient. Scans of a block are shared by all models that use it."""
        n_outputs = self.basis.shape[1]
        block_coefs = defaultdict(dict)
        for model, params in model_params.items():
            view = self.views[model]
            for span, coefs in zip(
                view, np.split(params, np.cumsum([len(span) for span in view]), axis=1)
            ):
                block_coefs[span][model] = (
                    coefs * self.units.value[span.start : span.stop]
                )
        stacked_coefs = {
            span: stack_as_columns([*by_model.values()])
            for span, by_model in block_coefs.items()
        }
        coef_grads = {
            span: np.zeros_like(stacked) for span, stacked in stacked_coefs.items()
        }
        losses = dict.fromkeys(model_params, 0.0)
        intercept_grads = {model: np.zeros((n_outputs, 1)) for model in model_params}

        def split_by_model(span: range, stacked: np.ndarray) -> dict[int, np.ndarray]:
            return {
                model: stacked.T[i * n_outputs : (i + 1) * n_outputs]
                for i, model in enumerate(block_coefs[span])
            }

        for batch in batches:
            one_hot_labels, row_weights = (
                batch.classes == np.arange(len(self.basis))[:, None],
                self.weights[batch.classes],
            )
            outputs = {
                model: params[:, -1:].repeat(len(row_weights), axis=1)
                for model, params in model_params.items()
            }
            for span, stacked in stacked_coefs.items():
                for model, block_output in split_by_model(
                    span, batch.matrices[span].row_sums(stacked)
                ).items():
                    outputs[model] += block_output
            deltas = {}
            for model in model_params:
                row_losses, margin_grads = self.learner.row_losses(
                    self.basis @ outputs[model], one_hot_labels
                )
                deltas[model] = self.basis.T @ (margin_grads * row_weights)
                losses[model] += row_losses @ row_weights
                intercept_grads[model] += deltas[model].sum(axis=1, keepdims=True)
            for span, grad in coef_grads.items():
                batch.matrices[span].add_column_sums(
                    stack_as_columns([deltas[model] for model in block_coefs[span]]),
                    grad,
                )
        for span, grad in coef_grads.items():
            grad[:-1] *= self.units.value[span.start : span.stop, None]
        for model in model_params:
            gradients = [
                split_by_model(span, coef_grads[span][:-1])[model]
                for span in self.views[model]
            ]
            yield model, (
                losses[model],
                np.ascontiguousarray(np.hstack([*gradients, intercept_grads[model]])),
            )

    def outcome(
        self, model: int, params: np.ndarray, totals: Sequence
    ) -> tuple[float, np.ndarray]:
        loss, gradient = totals
        gradient[:, :-1] += params[:, :-1]
        return loss + np.square(params[:, :-1]).sum() / 2, gradient


@dataclass(frozen=True)
class LogisticRegression(_LinearLearner):
    """Multinomial logistic regression. Coefficients and intercepts sum to 0 over the bands."""

    gives_probabilities: ClassVar[bool] = True
    typical_curvature: ClassVar[float] = 0.2

    def basis(self, n_classes: int) -> np.ndarray:
        # Softmax is invariant to a constant shift of all margins, so one dimension can be dropped.
        return np.linalg.qr(np.eye(n_classes) - 1 / n_classes).Q[:, :-1]

    def row_losses(
        self, margins: np.ndarray, one_hot_labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        log_probabilities = log_softmax(margins)
        return (
            -(log_probabilities * one_hot_labels).sum(axis=0),
            np.exp(log_probabilities) - one_hot_labels,
        )


@dataclass(frozen=True)
class LinearSvm(_LinearLearner):
    """One-vs-rest linear SVM with squared hinge loss. All bands are fitted in the same passes."""

    max_iterations: int = 5000
    tolerance: float = 1e-6

    gives_probabilities: ClassVar[bool] = False
    typical_curvature: ClassVar[float] = 1.5

    def basis(self, n_classes: int) -> np.ndarray:
        return np.eye(n_classes)

    def row_losses(
        self, margins: np.ndarray, one_hot_labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        signed_labels = np.where(one_hot_labels, 1.0, -1.0)
        hinge = np.maximum(1 - signed_labels * margins, 0)
        return np.square(hinge).sum(axis=0), -2 * signed_labels * hinge
