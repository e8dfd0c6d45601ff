"""Shared utilities for the text classifiers: training data sampling, optimization and probability calibration."""

from collections import deque
from collections.abc import Callable, Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.draws import random_sort_key

# Each (id, label) row takes about 32 bytes in a broadcast table.
_MAX_BROADCAST_LABELS = 1_000_000

_NEWTON_STEPS = 100
_MAX_EVALUATIONS, _REMEMBERED_STEPS = 300, 15


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, seed: int = 0
) -> DataFrame:
    """Return the distinct (`text`, `label`) pairs from a random sample of at most `max_rows` labelled documents.

    Labels other than 0 and 1, labels with a null id and blank texts are dropped. The sample is drawn from the
    labels table so that the corpus can be filtered without a shuffle.
    """
    valid_labels = labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
    valid_labels = valid_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    # Pre-filter to an oversampled fraction so the task that merges each partition's top rows stays small.
    sort_key = random_sort_key(seed, "doc_id")
    fraction = (2 * max_rows + 100) / max(valid_labels.count(), 1)
    sampled = (
        valid_labels.filter(sort_key / 2.0**64 + 0.5 <= fraction)
        .orderBy(sort_key, "label")
        .limit(max_rows)
    )
    if max_rows <= _MAX_BROADCAST_LABELS:
        sampled = F.broadcast(sampled)
    texts = docs.select("doc_id", "text").filter(F.col("text").rlike(r"\S"))
    return texts.join(sampled, "doc_id").select("text", "label").distinct()


def sigmoid(margin: np.ndarray | float) -> np.ndarray | float:
    """Convert log odds to a probability."""
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, prior: Sequence[float], penalty: float
) -> np.ndarray:
    """Return the intercept and slopes of a logistic regression on a few features, L2-regularized towards `prior`."""
    design = np.column_stack([np.ones(len(targets)), features])
    coefficients = np.array(prior, dtype=float)

    def loss(candidate: np.ndarray) -> float:
        margins = design @ candidate
        return np.sum(
            np.logaddexp(0, margins) - targets * margins
        ) + penalty / 2 * np.sum((candidate - prior) ** 2)

    for _ in range(_NEWTON_STEPS):
        p = sigmoid(design @ coefficients)
        gradient = design.T @ (p - targets) + penalty * (coefficients - prior)
        step = np.linalg.solve(
            (design.T * (p * (1 - p))) @ design + penalty * np.eye(len(prior)), gradient
        )
        while loss(coefficients - step) > loss(coefficients):
            step /= 2
        coefficients -= step
        if np.abs(step).max() < 1e-9:
            break
    return coefficients


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_params: int,
    tolerance: float,
) -> np.ndarray:
    """Minimize a strictly convex function with L-BFGS (Nocedal, 1980), starting from zero.

    `objective` returns the value and gradient at a point. Stops once the gradient norm is at most `tolerance`.
    """
    point = np.zeros(n_params)
    history = deque(maxlen=_REMEMBERED_STEPS)
    value, gradient = objective(point)
    step = -gradient
    for _ in range(_MAX_EVALUATIONS):
        if np.linalg.norm(gradient) <= tolerance:
            return point
        new_value, new_gradient = objective(point + step)
        if new_value > value + 1e-4 * gradient @ step:
            step = step / 2
            continue
        history.append(
            (step.astype(np.float32), (new_gradient - gradient).astype(np.float32))
        )
        point = point + step
        value = new_value
        gradient = new_gradient
        step = -_apply_inverse_hessian(gradient, list(history))
    raise ArithmeticError(
        f"no minimum within {tolerance} after {_MAX_EVALUATIONS} passes; raise it or the penalty"
    )


def _apply_inverse_hessian(
    vector: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    vector *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        vector += (alpha - grad_diff @ vector / (step @ grad_diff)) * step
    return vector


def fit_isotonic(
    bins: Iterable[tuple[float, int, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the knots of an isotonic regression on (score, positives, rows) bins, by pooling adjacent violators."""
    pools: list[np.ndarray] = []
    for score, n_positives, n_rows in sorted(bins):
        pool = np.array([score * n_rows, n_positives, n_rows], dtype=float)
        while pools and pools[-1][1] * pool[2] >= pool[1] * pools[-1][2]:
            pool += pools.pop()
        pools.append(pool)
    score_sums, n_positives, n_rows = np.array(pools).T
    return score_sums / n_rows, n_positives / n_rows
