"""A tree-structured conditional random field that labels nodes as content (1) or boilerplate (0).

The potential between a parent and a child depends on the child's features. Two weight vectors give
the transition log odds of content starting or continuing at the child. A third gives the child's
unary score, scaled by its share of the page to normalize for page length.
Sum-product message passing, with an upward and a downward pass, gives exact marginals.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """A batch of trees, flattened so that message passing is vectorized level by level."""

    parents: np.ndarray
    # Node indices at each depth, starting with the roots.
    levels: list[np.ndarray]
    features: np.ndarray
    shares: np.ndarray


def compute_log_potentials(forest: Forest, weights: np.ndarray) -> np.ndarray:
    """Return log potentials indexed by (node, parent state, state). Roots have parent state 0."""
    scores = forest.features @ weights
    log_odds = scores[:, :2]
    unary_scores = scores[:, 2:] * forest.shares[:, None]
    log_p_boilerplate = -np.logaddexp(0, log_odds)
    return np.stack(
        [log_p_boilerplate, log_p_boilerplate + log_odds + unary_scores], axis=2
    )


def sum_product(forest: Forest, log_potentials: np.ndarray) -> tuple[np.ndarray, float]:
    """Return marginals indexed by (node, parent state, state) and the log partition function."""
    child_messages = np.zeros((len(forest.parents), 2))
    marginals = np.empty_like(log_potentials)
    for depth, nodes in reversed(list(enumerate(forest.levels))):
        beliefs = log_potentials[nodes] + child_messages[nodes, None, :]
        messages = np.logaddexp(beliefs[:, :, 0], beliefs[:, :, 1])
        marginals[nodes] = np.exp(beliefs - messages[:, :, None])
        for state in (0, 1) if depth else ():
            np.add.at(
                child_messages[:, state], forest.parents[nodes], messages[:, state]
            )

    marginals[forest.levels[0], 1] = 0
    for nodes in forest.levels[1:]:
        parent_marginals = marginals[forest.parents[nodes]]
        marginals[nodes] *= (parent_marginals[:, 0] + parent_marginals[:, 1])[
            :, :, None
        ]
    return marginals, float(messages[:, 0].sum())


def content_marginals(forest: Forest, weights: np.ndarray) -> np.ndarray:
    """Return the marginal probability that each node is main content."""
    return sum_product(forest, compute_log_potentials(forest, weights))[0][:, :, 1].sum(
        axis=1
    )


def log_loss(
    forest: Forest, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the negative log-likelihood of the labels and its gradient."""
    log_potentials = compute_log_potentials(forest, weights)
    residuals, log_partition = sum_product(forest, log_potentials)
    parent_labels = np.where(forest.parents >= 0, labels[forest.parents], 0)
    observed = np.arange(len(labels)), parent_labels, labels
    residuals[observed] -= 1
    d_boilerplate = residuals[:, :, 0]
    d_content = residuals[:, :, 1]
    d_log_odds = (d_boilerplate + d_content) * np.exp(
        log_potentials[:, :, 0]
    ) - d_boilerplate
    d_scores = np.column_stack(
        [d_log_odds, (d_content[:, 0] + d_content[:, 1]) * forest.shares]
    )
    return log_partition - log_potentials[observed].sum(), forest.features.T @ d_scores


def fit_weights(
    forest: Forest,
    labels: np.ndarray,
    l2_penalty: float = 0.02,
    num_iterations: int = 100,
) -> np.ndarray:
    """Fit the weights by maximum likelihood with L2 regularization."""

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = log_loss(forest, labels, params.reshape(-1, 3))
        return (
            loss + l2_penalty * (params @ params) / 2,
            gradient.ravel() + l2_penalty * params,
        )

    return _minimise_lbfgs(
        objective, np.zeros(3 * forest.features.shape[1]), num_iterations
    ).reshape(-1, 3)


def _minimise_lbfgs(
    objective: Callable, params: np.ndarray, num_iterations: int
) -> np.ndarray:
    """Minimize ``objective`` using L-BFGS with a backtracking line search."""
    (loss, gradient), history = objective(params), deque(maxlen=30)
    for _ in range(num_iterations):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        else:
            direction = direction / max(np.linalg.norm(gradient), 1)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = direction + step * (
                alpha - grad_diff @ direction / (step @ grad_diff)
            )

        while (trial := objective(params + direction))[0] > loss + 1e-4 * (
            gradient @ direction
        ):
            direction = direction / 2
        if direction @ (trial[1] - gradient) > 1e-10:
            history.append((direction, trial[1] - gradient))
        params, (loss, gradient) = params + direction, trial
    return params
