"""Cumulative-link regression on sparse binary features, fitted in numpy.

A row's latent score is the sum of its feature weights, and the odds that its grade lies above
threshold k are exp(score - threshold[k]). Weights are shared across grades. L1 regularisation
selects the few informative features from a large number of irrelevant ones.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

from tillhouse.llm.arrays import iter_segment_blocks, segment_sums

_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-5


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def fit_cumulative_link(
    columns: np.ndarray,
    offsets: np.ndarray,
    levels: np.ndarray,
    penalty: float,
    iterations: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and ascending thresholds by minimising the penalised negative log likelihood.

    Row `i` has the features `columns[offsets[i]:offsets[i + 1]]` and the grade index `levels[i]`.
    Every level from 0 to the maximum must occur, and there must be at least two levels.
    """
    n_features = int(columns.max(initial=-1)) + 1
    n_thresholds = int(levels.max())
    blocks = list(iter_segment_blocks(columns, offsets))

    def decode_thresholds(params: np.ndarray) -> np.ndarray:
        # Increments are stored in log space, which keeps the thresholds ascending.
        return np.cumsum(
            np.append(params[n_features], np.exp(params[n_features + 1 :]))
        )

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        scores = np.concatenate(
            [segment_sums(params.take(cols), indptr) for _, cols, indptr in blocks]
        )
        edges = np.concatenate(([-np.inf], decode_thresholds(params), [np.inf]))
        upper = edges[levels + 1] - scores
        lower = edges[levels] - scores
        # Compute sigmoid(upper) - sigmoid(lower) as a product of three factors.
        gap = -np.expm1(lower - upper)
        loss = (np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap)).sum()
        grad_upper = 1 - 1 / gap - sigmoid(-upper)
        grad_lower = sigmoid(lower) + 1 / gap - 1
        grad_scores = -grad_upper - grad_lower
        grad_weights = np.zeros(n_features)
        for rows, cols, indptr in blocks:
            grad_weights += np.bincount(
                cols, np.repeat(grad_scores[rows], np.diff(indptr)), n_features
            )
        grad_edges = np.bincount(
            np.append(levels + 1, levels), np.append(grad_upper, grad_lower)
        )
        grad_steps = np.cumsum(grad_edges[n_thresholds:0:-1])[::-1] * np.append(
            1, np.exp(params[n_features + 1 :])
        )
        return loss, np.append(grad_weights, grad_steps)

    cum_probs = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    log_odds = np.log(cum_probs / (1 - cum_probs))
    initial_params = np.concatenate(
        (np.zeros(n_features), log_odds[:1], np.log(np.diff(log_odds)))
    )
    penalties = np.append(np.full(n_features, penalty), np.zeros(n_thresholds))
    feature_counts = sum(
        np.bincount(cols, minlength=n_features) for _, cols, _ in blocks
    )
    scales = 1 / np.sqrt(np.append(feature_counts + 1, [len(levels)] * n_thresholds))
    best_params = _minimise(
        loss_and_grad, initial_params, penalties, scales, iterations
    )
    return best_params[:n_features], decode_thresholds(best_params)


def _minimise(
    loss: Callable,
    params: np.ndarray,
    penalties: np.ndarray,
    scales: np.ndarray,
    iterations: int,
) -> np.ndarray:
    """Run orthant-wise L-BFGS (Andrew and Gao, 2007); `scales` is a diagonal preconditioner."""
    objective, grad = loss(params)
    history: deque = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(iterations):
        soft_thresholded = np.sign(grad) * np.maximum(np.abs(grad) - penalties, 0)
        pseudo_grad = np.where(
            params == 0, soft_thresholded, grad + penalties * np.sign(params)
        )
        direction = -_apply_inverse_hessian(pseudo_grad, history, scales)
        orthant = np.where(params == 0, -np.sign(pseudo_grad), np.sign(params))
        for step_size in 0.5 ** np.arange(30):
            trial = params + step_size * direction
            trial[(penalties > 0) & (np.sign(trial) != orthant)] = 0
            trial_loss, trial_grad = loss(trial)
            trial_objective = trial_loss + penalties @ np.abs(trial)
            if trial_objective < objective + 1e-4 * min(
                pseudo_grad @ (trial - params), 0
            ):
                break
        else:
            return params
        param_delta = trial - params
        grad_delta = np.where(param_delta == 0, 0, trial_grad - grad)
        if param_delta @ grad_delta > 0:
            history.append((param_delta, grad_delta, param_delta @ grad_delta))
        improvement = objective - trial_objective
        params = trial
        objective = trial_objective
        grad = trial_grad
        if improvement < _TOLERANCE * objective:
            break
    return params


def _apply_inverse_hessian(
    grad: np.ndarray, history: deque, scales: np.ndarray
) -> np.ndarray:
    if not history:
        return scales * grad / max(np.linalg.norm(scales * grad), 1)
    direction, alphas = grad.copy(), []
    for param_delta, grad_delta, curvature in reversed(history):
        alphas.append(param_delta @ direction / curvature)
        direction -= alphas[-1] * grad_delta
    _, grad_delta, curvature = history[-1]
    direction *= scales * curvature / (grad_delta @ (scales * grad_delta))
    for param_delta, grad_delta, curvature in history:
        direction += (alphas.pop() - grad_delta @ direction / curvature) * param_delta
    return direction
