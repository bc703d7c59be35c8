"""L2-regularised linear models with an unpenalised intercept, fitted to convergence by L-BFGS.

Models trained on different subsets of the samples share each pass over the data. The optimiser is
preconditioned by each feature's curvature, including the penalty, so rare features do not slow
convergence.
"""

from collections import deque
from collections.abc import Callable, Generator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.operators.passes import ArrowBlocks, SparseRows
from wardline.workspace import scratch_scope

MAX_PASSES = 5000
LBFGS_HISTORY_SIZE = 40
SUFFICIENT_DECREASE = 1e-4

Optimizer = Generator[np.ndarray, tuple[float, np.ndarray], np.ndarray]


class Loss(NamedTuple):
    """A loss function of the label-signed margin.

    ``evaluate`` returns the loss values and derivatives, and ``curvature`` is a typical second
    derivative. A fit stops when the expected relative decrease in its objective falls below
    ``tolerance``.
    """

    evaluate: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
    curvature: float
    tolerance: float


def _log_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.logaddexp(0, -margins), 0.5 * np.tanh(0.5 * margins) - 0.5


def _squared_hinge(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    slack = np.maximum(1 - margins, 0)
    return slack**2, -2 * slack


LOG_LOSS = Loss(_log_loss, curvature=0.08, tolerance=1e-9)
SQUARED_HINGE = Loss(_squared_hinge, curvature=0.6, tolerance=1e-6)


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque, scales: np.ndarray
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ gradient / (step @ grad_diff))
        gradient = gradient - alphas[-1] * grad_diff
    gradient = gradient / scales
    if history:
        step, grad_diff = history[-1]
        gradient *= step @ grad_diff / (grad_diff @ (grad_diff / scales))
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        gradient += (alpha - grad_diff @ gradient / (step @ grad_diff)) * step
    return gradient


def _minimize_lbfgs(scales: np.ndarray, tolerance: float) -> Optimizer:
    """Run L-BFGS as a generator and return the minimiser.

    Yields each point to evaluate and receives its ``(objective, gradient)`` through ``send``.
    """
    point = np.zeros(len(scales))
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    objective, gradient = yield point
    while True:
        step = -_apply_inverse_hessian(gradient, history, scales)
        if -(gradient @ step) <= tolerance * max(objective, 1):
            return point
        new_objective, new_gradient = yield point + step
        while not new_objective <= objective + SUFFICIENT_DECREASE * (
            slope := gradient @ step
        ):
            step = step * np.fmax(
                0.01, -slope / (2 * (new_objective - objective - slope))
            )
            new_objective, new_gradient = yield point + step
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        point = point + step
        objective = new_objective
        gradient = new_gradient


def _membership_masks(batch: pa.RecordBatch) -> np.ndarray:
    return (
        batch["members"]
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(batch), -1)
        .T
    )


def _sum_squared_features(width: int, batch: pa.RecordBatch) -> np.ndarray:
    x = SparseRows.of(batch["features"])
    sums = [
        np.append(x.weighted_sum(mask, width, power=2), mask.sum())
        for mask in _membership_masks(batch)
    ]
    return np.array(sums)


def _compute_gradients_and_losses(
    loss: Loss, points: dict[int, np.ndarray], batch: pa.RecordBatch
) -> np.ndarray:
    """Return one row per model: the weight gradients, the intercept gradient and the total loss."""
    x = SparseRows.of(batch["features"])
    masks = _membership_masks(batch)
    signed_labels = 2.0 * batch["label"].to_numpy() - 1
    sums = []
    for model_idx, point in points.items():
        losses, derivatives = loss.evaluate(
            signed_labels * (x.times(point) + point[-1])
        )
        score_gradients = derivatives * signed_labels * masks[model_idx]
        totals = [score_gradients.sum(), losses[masks[model_idx]].sum()]
        sums.append(np.append(x.weighted_sum(score_gradients, len(point) - 1), totals))
    return np.array(sums)


def fit_linear_models(
    samples: DataFrame,
    predicates: Sequence[Column],
    width: int,
    loss: Loss,
    c: float = 1.0,
    max_passes: int = MAX_PASSES,
) -> np.ndarray:
    """Fit one model per predicate on the samples it selects.

    Each fit minimises ``c`` times the total loss plus half the squared L2 norm of the weights.
    Returns one row per predicate: the weights followed by the intercept. Raises
    ``ArithmeticError`` if a fit has not converged after ``max_passes``.
    """
    members = F.array(*[predicate.eqNullSafe(True) for predicate in predicates]).alias(
        "members"
    )
    penalty_mask = np.append(np.ones(width), 0)
    with scratch_scope(samples.sparkSession):
        blocks = ArrowBlocks(samples.select("label", "features", members))
        sum_squares = np.zeros((len(predicates), width + 1))
        if blocks.count:
            sum_squares = blocks.sum(partial(_sum_squared_features, width)).reshape(
                sum_squares.shape
            )
        if not sum_squares[:, -1].all():
            raise ValueError("There are no samples to fit a classifier on")

        optimizers = [
            _minimize_lbfgs(penalty_mask + c * loss.curvature * s, loss.tolerance)
            for s in sum_squares
        ]
        points = dict(enumerate(map(next, optimizers)))
        coefficients = np.empty_like(sum_squares)
        for _ in range(max_passes):
            sums = c * blocks.sum(
                partial(_compute_gradients_and_losses, loss, points)
            ).reshape(len(points), -1)
            for (model_idx, point), row in zip(list(points.items()), sums):
                weights = penalty_mask * point
                try:
                    objective = row[-1] + weights @ weights / 2
                    points[model_idx] = optimizers[model_idx].send(
                        (objective, row[:-1] + weights)
                    )
                except StopIteration as stop:
                    coefficients[model_idx] = stop.value
                    del points[model_idx]
            if not points:
                return coefficients
    raise ArithmeticError(f"The fit has not settled after {max_passes} passes")
