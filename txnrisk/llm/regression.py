"""Cumulative-link (proportional odds) regression on a bounded sample; with two grades it is logistic regression."""

from __future__ import annotations

import logging
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

log = logging.getLogger(__name__)

MAX_STEPS = 200

_LBFGS_HISTORY_SIZE = 10
_CONVERGENCE_TOLERANCE = 1e-5


@dataclass(frozen=True)
class SparseRows:
    """CSR-style matrix: row i holds the next `lengths[i]` entries of `columns` and `values`. Rows must be non-empty."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            weights[self.columns] * self.values, self.lengths.cumsum() - self.lengths
        )

    def transposed_times(self, row_weights: np.ndarray, num_columns: int) -> np.ndarray:
        return np.bincount(
            self.columns,
            np.repeat(row_weights, self.lengths) * self.values,
            num_columns,
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_cumulative_link(
    features: SparseRows,
    ranks: np.ndarray,
    num_features: int,
    penalty: float,
    max_steps: int = MAX_STEPS,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and increasing thresholds for P(rank > k) = sigmoid(x . weights - thresholds[k]) (McCullagh, 1980).

    `ranks` must be contiguous from 0 with at least two distinct values. `penalty` is the L2 regularisation strength
    for the weights. If the fit has not converged after `max_steps`, log a warning and return the last iterate.
    """
    cumulative_probs = np.bincount(ranks).cumsum()[:-1] / len(ranks)
    base_logits = np.log(cumulative_probs / (1 - cumulative_probs))
    initial_params = np.r_[
        np.zeros(num_features), base_logits[0], np.log(np.diff(base_logits))
    ]
    solution = _minimise_lbfgs(
        lambda params: cumulative_link_loss(
            params, features, ranks, num_features, penalty
        ),
        initial_params,
        max_steps,
    )
    return (
        solution[:num_features],
        _compute_threshold_gaps(solution[num_features:]).cumsum(),
    )


def cumulative_link_loss(
    params: np.ndarray,
    features: SparseRows,
    ranks: np.ndarray,
    num_features: int,
    penalty: float,
) -> tuple[float, np.ndarray]:
    """Return the penalised negative log-likelihood and its gradient.

    `params` holds the weights, the first threshold, and the log gaps between thresholds, which keeps them ordered.
    """
    weights = params[:num_features]
    gaps = _compute_threshold_gaps(params[num_features:])
    bounds = np.r_[-np.inf, gaps.cumsum(), np.inf]
    margins = features.times(weights)
    lower = bounds[ranks] - margins
    upper = bounds[ranks + 1] - margins
    gap_factor = -np.expm1(lower - upper)
    loss = (
        np.sum(np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor))
        + penalty / 2 * weights @ weights
    )

    gap_term = 1 / gap_factor - 1
    grad_lower = sigmoid(lower) + gap_term
    grad_upper = -sigmoid(-upper) - gap_term
    grad_thresholds = (
        np.bincount(ranks, grad_upper)[:-1] + np.bincount(ranks, grad_lower)[1:]
    )
    grad_gaps = grad_thresholds[::-1].cumsum()[::-1] * np.r_[1, gaps[1:]]
    return (
        float(loss),
        np.r_[
            penalty * weights
            - features.transposed_times(grad_lower + grad_upper, num_features),
            grad_gaps,
        ],
    )


def _compute_threshold_gaps(threshold_params: np.ndarray) -> np.ndarray:
    return np.r_[threshold_params[0], np.exp(threshold_params[1:])]


def _minimise_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Minimise `loss_fn` using limited-memory BFGS with a backtracking line search."""
    loss, gradient = loss_fn(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_steps):
        step = -_compute_search_direction(gradient, history)
        with np.errstate(all="ignore"):
            while (
                not (trial := loss_fn(params + step))[0]
                <= loss + 1e-4 * gradient @ step
            ):
                step /= 2
        params = params + step
        improvement = loss - trial[0]
        grad_delta = trial[1] - gradient
        loss, gradient = trial
        if improvement <= _CONVERGENCE_TOLERANCE * loss:
            return params
        if step @ grad_delta > 0:
            history.append((step, grad_delta))
    log.warning(
        "the fit has not converged in %d steps; its loss is %g", max_steps, loss
    )
    return params


def _compute_search_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction
