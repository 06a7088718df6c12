"""Fit an L1-regularized cumulative logit model to a small dataset of binary features."""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Per outer iteration: maximum features added to the active set, and gradient steps on that set.
_ADMITTED, _STEPS = 96, 60
# The weights have converged once an iteration lowers the penalized loss by less than this fraction.
_CONVERGENCE_TOLERANCE = 1e-4


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _is_strictly_increasing(thresholds: np.ndarray) -> bool:
    return bool((np.diff(thresholds) > 0).all())


@dataclass(frozen=True)
class Design:
    """Sparse binary design matrix, stored as its nonzero (``example``, ``feature``) coordinates.

    ``level`` holds each example's zero-based ordinal label.
    """

    example: np.ndarray
    feature: np.ndarray
    level: np.ndarray
    features: int

    @cached_property
    def shares_below(self) -> np.ndarray:
        """The fraction of examples below each threshold."""
        return np.cumsum(np.bincount(self.level))[:-1] / len(self.level)

    def narrowed(self, feature_mask: np.ndarray) -> "Design":
        """Return a design with the same examples and only the features in ``feature_mask``."""
        entry_mask = feature_mask[self.feature]
        feature_ids = (np.cumsum(feature_mask) - 1)[self.feature[entry_mask]]
        return Design(
            self.example[entry_mask], feature_ids, self.level, feature_mask.sum()
        )

    def leanings(self) -> np.ndarray:
        """Return each feature's largest absolute log ratio of rates below and above a threshold."""
        n_levels = len(self.shares_below) + 1
        cells = self.feature * n_levels + self.level[self.example]
        cum_counts = (
            np.bincount(cells, minlength=self.features * n_levels)
            .reshape(-1, n_levels)
            .cumsum(1)
        )
        below = cum_counts[:, :-1]
        above = cum_counts[:, -1:] - cum_counts[:, :-1]
        ratios = (below / self.shares_below + 1) / (above / (1 - self.shares_below) + 1)
        return np.abs(np.log(ratios)).max(axis=1, initial=1e-3)

    def loss(self, weights: np.ndarray, thresholds: np.ndarray) -> tuple:
        """Return the negative log-likelihood and its gradients for the weights and thresholds."""
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        n_levels = len(thresholds) + 1
        score = np.bincount(self.example, weights[self.feature], len(self.level))
        p_at_least, p_above = (
            sigmoid(score - cutpoints[self.level + offset]) for offset in (0, 1)
        )
        likelihood = np.maximum(p_at_least - p_above, 1e-300)
        weight_grad = np.bincount(
            self.feature, (p_at_least + p_above - 1)[self.example], self.features
        )
        threshold_grad = np.bincount(
            self.level, p_at_least * (1 - p_at_least) / likelihood, n_levels
        )[1:]
        threshold_grad -= np.bincount(
            self.level, p_above * (1 - p_above) / likelihood, n_levels
        )[:-1]
        return -np.log(likelihood).sum(), weight_grad, threshold_grad


def _run_proximal_gradient(
    design: Design, penalties: np.ndarray, weights: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Refine weights and thresholds using accelerated proximal gradient descent with backtracking.

    Features are centered and scaled so that one step size suits both rare and common features.
    """
    n_examples = len(design.level)
    n_features = design.features
    means = np.bincount(design.feature, minlength=n_features) / n_examples
    scale = 1 / np.sqrt(
        np.append(
            n_examples * means * (1 - means) + 1, np.full(len(thresholds), n_examples)
        )
    )
    shrinkage = np.append(penalties, np.zeros(len(thresholds))) * scale

    def unpack_params(point: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights, centered_thresholds = np.split(point * scale, [n_features])
        return weights, centered_thresholds + means @ weights

    def compute_loss(point: np.ndarray) -> float:
        return (
            design.loss(*unpack_params(point))[0]
            if _is_strictly_increasing(point[n_features:])
            else math.inf
        )

    current = lookahead = np.append(weights, thresholds - means @ weights) / scale
    step = 1.0
    for iteration in range(_STEPS):
        loss, weight_grad, threshold_grad = design.loss(*unpack_params(lookahead))
        grad = (
            np.append(weight_grad + means * threshold_grad.sum(), threshold_grad)
            * scale
        )
        step *= 1.25
        while True:
            delta = -step * grad - (lookahead - step * grad).clip(
                -step * shrinkage, step * shrinkage
            )
            if (
                compute_loss(lookahead + delta)
                <= loss + grad @ delta + delta @ delta / (2 * step) + 1e-9
            ):
                break
            step /= 2
        current, previous = lookahead + delta, current
        lookahead = current + iteration / (iteration + 3) * (current - previous)
        lookahead = (
            lookahead if _is_strictly_increasing(lookahead[n_features:]) else current
        )
    return unpack_params(current)


def fit_ordinal_regression(
    design: Design, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model with an active-set method and return its weights and ordered thresholds.

    A feature becomes active when its gradient magnitude exceeds its penalty. As in the adaptive
    lasso, features more weakly associated with the label are penalized more. Fitting stops only
    when no feature is left to activate and the weights have converged.
    """
    penalties = penalty / design.leanings()
    weights = np.zeros(design.features)
    thresholds = np.log(design.shares_below / (1 - design.shares_below))
    feature_norms = np.sqrt(np.bincount(design.feature, minlength=design.features) + 1)
    active = np.zeros(design.features, bool)
    prev_loss = math.inf
    while True:
        loss, weight_grad, _ = design.loss(weights, thresholds)
        loss += penalties @ np.abs(weights)
        kkt_violation = (np.abs(weight_grad) - penalties) / feature_norms * ~active
        if not (
            kkt_violation > 0
        ).any() and prev_loss - loss <= _CONVERGENCE_TOLERANCE * max(loss, 1):
            return weights, thresholds
        top_features = np.argsort(-kkt_violation, kind="stable")[:_ADMITTED]
        prev_loss = loss
        active[top_features[kkt_violation[top_features] > 0]] = True
        solver_args = penalties[active], weights[active], thresholds
        weights[active], thresholds = _run_proximal_gradient(
            design.narrowed(active), *solver_args
        )
