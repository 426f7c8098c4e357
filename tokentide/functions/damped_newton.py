"""Levenberg-Marquardt optimiser for objectives where each evaluation runs a Spark job."""

import numpy as np


class DampedNewton:
    """An ask-and-tell optimiser that proposes a `trial` point and tracks the `best` point so far.

    Each step minimises a damped quadratic model of the objective. Damping decreases when the model predicts
    the reduction well and increases when a trial fails to improve. No line search is used, avoiding extra data passes.
    """

    def __init__(self, start: np.ndarray, damping: float = 0.01):
        self.trial = self.best = start
        self._damping = damping
        self._value = np.inf
        self._foretold = np.inf
        self._gradient = np.zeros_like(start)
        self._curvature = np.zeros((len(start), len(start)))

    def tell(self, value: float, gradient: np.ndarray, curvature: np.ndarray) -> bool:
        """Update with the objective, gradient and semidefinite curvature at `trial`. Return whether it improved on `best`."""
        actual_reduction = self._value - value
        if actual_reduction > 0:
            self.best, self._value, self._gradient, self._curvature = (
                self.trial,
                value,
                gradient,
                curvature,
            )
            self._damping /= 3 if actual_reduction > self._foretold / 2 else 1
        else:
            self._damping *= 3
        step = -np.linalg.solve(
            self._curvature + self._damping * np.eye(len(self.best)), self._gradient
        )
        self.trial, self._foretold = self.best + step, -step @ (
            self._gradient + self._curvature @ step / 2
        )
        return actual_reduction > 0
