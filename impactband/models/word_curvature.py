"""Approximate a linear model's Hessian for the correlated terms of frequent words.

This is the part of the Hessian that grows fastest with the number of papers.
"""

import math

import numpy as np
import pyarrow as pa

from impactband.features.pieces import CommonWords
from impactband.models.products import PatternRows, stack_as_columns

# Fraction of a term's sum of squares assumed to vary independently of its words, because titles differ in length.
_OWN_SHARE = 0.02

_BOUND_ITERATIONS = 8


class WordCurvature:
    """Approximates ``I + curvature * X.T @ X`` over the terms of the given words, ignoring word co-occurrence.

    ``places`` holds the positions of the covered features in the model's ascending ``columns``. ``values`` and
    ``sum_squares`` hold each feature's typical value and sum of squares.
    """

    def __init__(
        self,
        words: CommonWords,
        columns: np.ndarray,
        values: np.ndarray,
        sum_squares: np.ndarray,
        curvature: float,
    ):
        features = words.features.flatten().to_numpy()
        matched_indices = np.flatnonzero(np.isin(features, columns))
        covered, inverse_indices = np.unique(
            features[matched_indices], return_inverse=True
        )
        offsets = np.searchsorted(
            matched_indices, np.append(0, np.cumsum(words.features.value_lengths()))
        )
        word_features = pa.ListArray.from_arrays(offsets, inverse_indices)
        self.places = np.searchsorted(columns, covered)
        self._words = PatternRows.of_lists(
            np.sqrt(curvature * words.counts), word_features, len(covered)
        )
        # Scaling by the diagonal term ensures that all eigenvalues are at least 1.
        self._scales = np.append(
            1 / np.sqrt(1 + _OWN_SHARE * curvature * sum_squares[covered]), 0
        )[:, None]
        self._values = np.append(values[covered], 0)[:, None] * self._scales
        self._steepest = self._eigenvalue_bound()

    def solve(self, gradient: np.ndarray) -> np.ndarray:
        """Apply the approximate inverse to each row of ``gradient``.

        Uses Chebyshev iteration, which keeps the operator linear and positive definite.
        """
        centre = (self._steepest + 1) / 2
        radius = (self._steepest - 1) / 2
        residual = stack_as_columns([gradient]) * self._scales
        step, ratio = residual / centre, radius / centre
        solution = step.copy()
        for _ in range(math.isqrt(int(self._steepest))):
            residual -= self._times(step)
            divisor = 2 * centre - radius * ratio
            step *= radius * ratio / divisor
            step += 2 / divisor * residual
            solution += step
            ratio = radius / divisor
        return (solution * self._scales)[:-1, : len(gradient)].T

    def _times(self, vectors: np.ndarray) -> np.ndarray:
        product = np.zeros_like(vectors)
        self._words.add_column_sums(
            np.vstack([self._words.row_sums(vectors * self._values), product[-1]]),
            product,
        )
        product *= self._values
        product += vectors
        return product

    def _eigenvalue_bound(self) -> float:
        """Return an upper bound on the largest eigenvalue using power iteration.

        The matrix is non-negative, so no eigenvalue exceeds ``max((A @ x) / x)`` for positive ``x`` (Collatz, 1942).
        """
        vector = np.ones((len(self._values), 1))
        for _ in range(_BOUND_ITERATIONS):
            vector = self._times(vector)
        return float((self._times(vector) / vector).max())
