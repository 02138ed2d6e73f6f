"""The optimizer for the gradient-based models: preconditioned L-BFGS (Nocedal, 1980).

Every loss evaluation is a pass over all training papers, so the optimizer has an ask-and-tell interface: a
:class:`DescentOptimizer` proposes a point and the caller evaluates it. This lets several optimizers share each pass.
"""

from collections import deque
from collections.abc import Callable

import numpy as np

_SUFFICIENT_DECREASE = 1e-4


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    return float(np.einsum("i,i->", left.ravel(), right.ravel(), dtype=np.float64))


class DescentOptimizer:
    """Minimises a smooth loss until a step's expected decrease is at most ``tolerance`` times the loss.

    ``precondition`` should apply an approximate inverse Hessian; ``first_step`` is its initial scale. The history
    holds up to ``history_size`` steps, each of which stores two arrays the size of ``start``.
    """

    def __init__(
        self,
        start: np.ndarray,
        precondition: Callable[[np.ndarray], np.ndarray],
        tolerance: float,
        first_step: float,
        history_size: int = 10,
    ):
        self.point = self.proposal = start
        self.loss = np.inf
        self.converged = False
        self.evaluations = 0
        self._precondition = precondition
        self._tolerance = tolerance
        self._scale = first_step
        self._gradient = np.zeros_like(start)
        self.history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(
            maxlen=history_size
        )

    def observe(self, loss: float, gradient: np.ndarray) -> None:
        """Accept or reject ``proposal`` given its loss and gradient, then compute the next proposal."""
        self.evaluations += 1
        step = self.proposal - self.point
        expected_decrease = -_dot(self._gradient, step)
        if loss <= self.loss - _SUFFICIENT_DECREASE * expected_decrease:
            self._remember(step, gradient - self._gradient)
            self.point, self.loss, self._gradient = self.proposal, loss, gradient
            step = -self._newton_direction()
        else:
            # Backtrack by quadratic interpolation, shrinking the step by at most a factor of ten.
            step = step * max(
                0.1, expected_decrease / (2 * (loss - self.loss + expected_decrease))
            )
        self.proposal = self.point + step
        self.converged = -_dot(self._gradient, step) <= self._tolerance * self.loss

    def _remember(self, step: np.ndarray, gradient_delta: np.ndarray) -> None:
        curvature = _dot(step, gradient_delta)
        if curvature > 0:
            self.history.append((step, gradient_delta, curvature))
            self._scale = curvature / _dot(
                gradient_delta, self._precondition(gradient_delta)
            )

    def _newton_direction(self) -> np.ndarray:
        direction, alphas = self._gradient.copy(), []
        for step, gradient_delta, curvature in reversed(self.history):
            alphas.append(_dot(step, direction) / curvature)
            direction -= alphas[-1] * gradient_delta
        direction = self._scale * self._precondition(direction)
        for step, gradient_delta, curvature in self.history:
            direction += (
                alphas.pop() - _dot(gradient_delta, direction) / curvature
            ) * step
        return direction
