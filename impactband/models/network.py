"""A small feed-forward network, trained with the same kind of distributed passes as the linear models.

Spark ML's multilayer perceptron supports only sigmoid activations, densifies every input, and counts
iterations rather than passes over the data, of which its line search needs about twice as many.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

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
from impactband.models.passes import Passes
from impactband.models.search import minimise
from impactband.settings import SEED

_BATCH_VALUES = 1_000_000

# The first layer grows with the number of categories, so use float32 weights and a short optimiser history.
_HISTORY_SIZE = 4


def _unflatten_layers(
    params: np.ndarray, layer_sizes: Sequence[int]
) -> list[np.ndarray]:
    """Return views of a flat array as one matrix per layer, with one row per input and a final bias row."""
    shapes = [(fan_in + 1, fan_out) for fan_in, fan_out in pairwise(layer_sizes)]
    parts = np.split(
        params, np.cumsum([n_rows * n_columns for n_rows, n_columns in shapes])[:-1]
    )
    return [part.reshape(shape) for part, shape in zip(parts, shapes)]


class _Slope(NamedTuple):
    """Summed log loss and gradient: ``lines`` has first-layer rows for active ``inputs``, ``rest`` everything else."""

    loss: float
    inputs: np.ndarray
    lines: np.ndarray
    rest: np.ndarray

    def merge(self, other: "_Slope") -> "_Slope":
        active_inputs = np.union1d(self.inputs, other.inputs)
        input_weight_grads = np.zeros(
            (len(active_inputs), self.lines.shape[1]), np.float32
        )
        for part in (self, other):
            input_weight_grads[
                np.searchsorted(active_inputs, part.inputs)
            ] += part.lines
        return _Slope(
            self.loss + other.loss,
            active_inputs,
            input_weight_grads,
            self.rest + other.rest,
        )

    def add_to(self, gradient: np.ndarray) -> None:
        gradient[: -len(self.rest)].reshape(-1, self.lines.shape[1])[
            self.inputs
        ] += self.lines
        gradient[-len(self.rest) :] += self.rest


def _compute_gradient(
    batch: Batch, params: np.ndarray, view: FeatureView, layer_sizes: Sequence[int]
) -> _Slope:
    """Compute the loss and gradient by backpropagation, using only the inputs that are active in the batch."""
    features = batch.features.select(view_columns(view))
    active_inputs = np.unique(features.indices).astype(np.intp)
    first_layer, *remaining_layers = _unflatten_layers(params, layer_sizes)
    layers = [first_layer[np.append(active_inputs, -1)], *remaining_layers]
    loss = 0.0
    gradient = np.zeros(sum(layer.size for layer in layers))
    layer_gradients = _unflatten_layers(
        gradient, (len(active_inputs), *layer_sizes[1:])
    )
    for rows, active_columns, inputs in features.select(active_inputs).dense_pieces():
        weight_indices = [active_columns] + [slice(-1)] * (len(layers) - 1)
        activations = [inputs]
        for layer, indices in zip(layers, weight_indices):
            pre_activations = activations[-1] @ layer[indices] + layer[-1]
            activations.append(np.maximum(pre_activations, 0))
        one_hot_labels = batch.classes[rows, None] == np.arange(layer_sizes[-1])
        log_probabilities = log_softmax(pre_activations.T).T
        loss -= float(log_probabilities[one_hot_labels].sum(dtype=np.float64))

        deltas = np.exp(log_probabilities) - one_hot_labels
        for depth in reversed(range(len(layers))):
            layer_gradients[depth][weight_indices[depth]] += (
                activations[depth].T @ deltas
            )
            layer_gradients[depth][-1] += deltas.sum(axis=0)
            if depth:
                deltas = (deltas @ layers[depth][:-1].T) * (activations[depth] > 0)
    input_weight_grads = layer_gradients[0][:-1]
    return _Slope(
        loss,
        active_inputs,
        input_weight_grads.astype(np.float32),
        gradient[input_weight_grads.size :],
    )


@dataclass(frozen=True, eq=False)
class NetworkClassifier(BatchClassifier):
    """A fitted feed-forward network that predicts band probabilities."""

    layers: tuple[np.ndarray, ...]

    def scores(self, features: SparseRows) -> np.ndarray:
        # Unlike a blocked matrix product, row-wise summation gives identical rows exactly the same scores.
        first_layer, *remaining_layers = self.layers
        pre_activations = (
            np.ascontiguousarray(features.row_sums(first_layer[:-1].T).T)
            + first_layer[-1]
        )
        for layer in remaining_layers:
            pre_activations = (
                np.einsum("ij,jk->ik", np.maximum(pre_activations, 0), layer[:-1])
                + layer[-1]
            )
        return softmax(pre_activations.T)


@dataclass(frozen=True)
class NeuralNetwork(Learner):
    """Multilayer perceptron with ReLU activations. ``decay`` is the L2 weight penalty added to the summed log loss.

    Samples are unweighted, so take class imbalance between bands into account when interpreting macro F1.
    """

    hidden_layers: tuple[int, ...] = (128, 64)
    max_passes: int = 60
    decay: float = 10.0
    tolerance: float = 1e-6
    seed: int = SEED

    def fit(
        self, data: TrainingData, views: Sequence[FeatureView]
    ) -> list[NetworkClassifier]:
        with Passes(data.batches(_BATCH_VALUES, n_tasks=data.gradient_tasks)) as passes:
            return [self._fit_view(passes, data, view) for view in views]

    def _fit_view(
        self, passes: Passes, data: TrainingData, view: FeatureView
    ) -> NetworkClassifier:
        columns = view_columns(view)
        layer_sizes = (len(columns), *self.hidden_layers, len(data.bands))
        objective = _NetworkObjective(self, view, layer_sizes, data.n_rows)
        (result,) = minimise(
            data.rows.sparkSession,
            passes,
            objective,
            [objective.n_weights],
            self.max_passes,
        )
        return NetworkClassifier(
            data.bands,
            columns,
            data.width,
            tuple(_unflatten_layers(result.point, layer_sizes)),
        )


@dataclass(frozen=True)
class _NetworkObjective:
    """Objective function of a single network with the given layer ``sizes``."""

    learner: NeuralNetwork
    view: FeatureView
    sizes: tuple[int, ...]
    n_rows: int

    merge = staticmethod(_Slope.merge)

    @property
    def n_weights(self) -> int:
        return sum((fan_in + 1) * fan_out for fan_in, fan_out in pairwise(self.sizes))

    def start(self, model: int) -> DescentOptimizer:
        initial_params = np.zeros(self.n_weights, np.float32)
        rng = np.random.default_rng(self.learner.seed)
        for layer in _unflatten_layers(initial_params, self.sizes):
            layer[:-1] = rng.uniform(-1, 1, layer[:-1].shape) * np.sqrt(
                6 / sum(layer.shape)
            )
        return DescentOptimizer(
            initial_params,
            np.asarray,
            self.learner.tolerance,
            1 / self.n_rows,
            _HISTORY_SIZE,
        )

    def measure(
        self, batches: Iterable[Batch], model_params: Mapping[int, np.ndarray]
    ) -> Iterator[tuple[int, _Slope]]:
        return (
            (0, _compute_gradient(batch, model_params[0], self.view, self.sizes))
            for batch in batches
        )

    def outcome(
        self, model: int, params: np.ndarray, totals: _Slope
    ) -> tuple[float, np.ndarray]:
        gradient = params * self.learner.decay
        for layer in _unflatten_layers(gradient, self.sizes):
            layer[-1] = 0
        penalty = float(np.einsum("i,i->", gradient, params, dtype=np.float64)) / 2
        totals.add_to(gradient)
        return totals.loss + penalty, gradient
