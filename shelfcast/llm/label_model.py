"""A generative label model for weak supervision, and a linear classifier for its soft labels.

The model follows data programming (Ratner et al., 2016). The true label is latent. Given the label,
each labelling function (LF) fires with its own probability, which may also depend on one other LF.
Modelling that dependence prevents highly correlated LFs from counting as independent evidence.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Two LFs are modelled as dependent when their absolute within-class correlation exceeds this.
DEPENDENCE_THRESHOLD = 0.3

_SMOOTHING = 0.05
_TOLERANCE = 1e-6
_MAX_ITERATIONS = 1000
_STRUCTURE_PASSES = 2


class LabelModel(NamedTuple):
    """Fitted label model parameters.

    `fire_rates` is indexed by `[LF, label, parent fired]`. `parents` is -1 for LFs with no parent.
    """

    prior: float
    parents: np.ndarray
    fire_rates: np.ndarray
    precisions: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of a boolean vote matrix."""
        lf_indices = np.arange(votes.shape[1])
        rates = self.fire_rates[lf_indices, :, _get_parent_votes(votes, self.parents)]
        log_likelihood = np.log(np.where(votes[:, :, None], rates, 1 - rates)).sum(
            axis=1
        )
        return sigmoid(
            np.log(self.prior / (1 - self.prior))
            + log_likelihood[:, 1]
            - log_likelihood[:, 0]
        )


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    is_positive_lf: np.ndarray,
) -> LabelModel:
    """Fit the model to distinct vote patterns and their counts by expectation maximisation.

    `labels` is NaN for unlabelled patterns. Known labels are held fixed and upweighted to at least
    the total weight of the unlabelled data, so they anchor the classes at any corpus size.
    `is_positive_lf` marks the LFs that vote for label 1 and is used to initialise the posterior.
    """
    is_labelled = ~np.isnan(labels)
    labelled_weight = max(
        1.0, counts[~is_labelled].sum() / max(1, counts[is_labelled].sum())
    )
    weights = counts * np.where(is_labelled, labelled_weight, 1.0)
    posterior = np.where(
        is_labelled, labels, 1 - 0.3 ** votes[:, is_positive_lf].sum(axis=1)
    )
    # Model dependencies from the first iteration. Otherwise the latent label would converge to
    # whatever two highly correlated LFs agree on.
    model = _estimate_parameters(
        votes,
        np.stack([1 - posterior, posterior]) * weights,
        np.full(len(is_positive_lf), -1),
    )
    for _ in range(_STRUCTURE_PASSES):
        parents = _build_dependency_forest(np.abs(model.correlations))
        for _ in range(_MAX_ITERATIONS):
            model = _estimate_parameters(
                votes, np.stack([1 - posterior, posterior]) * weights, parents
            )
            prev_posterior = posterior
            posterior = np.where(is_labelled, labels, model.posterior(votes))
            if np.abs(posterior - prev_posterior).max(initial=0) < _TOLERANCE:
                break
    return model


def fit_logistic(
    matvec: Callable[[np.ndarray], np.ndarray],
    rmatvec: Callable[[np.ndarray], np.ndarray],
    targets: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Fit L2-regularised logistic regression to soft targets using Newton-CG.

    For the feature matrix X, `matvec` computes `X @ weights` and `rmatvec` `X.T @ residuals`.
    """

    def compute_loss(weights: np.ndarray) -> float:
        margins = matvec(weights)
        return (
            np.logaddexp(0, margins) - targets * margins
        ).sum() + penalties @ weights**2 / 2

    weights = np.zeros(len(penalties))
    for _ in range(_MAX_ITERATIONS):
        probabilities = sigmoid(matvec(weights))
        gradient = rmatvec(probabilities - targets) + penalties * weights
        variances = probabilities * (1 - probabilities)
        step = _solve_conjugate_gradient(
            lambda v, w=variances: rmatvec(w * matvec(v)) + penalties * v, gradient
        )
        if gradient @ step < 1e-3:
            break
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -margins))


def _get_parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return (votes[:, parents] & (parents >= 0)).astype(int)


def _estimate_parameters(
    votes: np.ndarray, pattern_weights: np.ndarray, parents: np.ndarray
) -> LabelModel:
    """Estimate maximum-likelihood parameters from each pattern's weight per class (the M-step)."""
    fired = votes.astype(float)
    parent_state = np.eye(2)[_get_parent_votes(votes, parents)]
    trial_counts = np.einsum("cp,pvs->vcs", pattern_weights, parent_state)
    fire_counts = np.einsum(
        "cp,pvs->vcs", pattern_weights, parent_state * fired[:, :, None]
    )
    class_totals = pattern_weights.sum(axis=1) + _SMOOTHING
    # Smooth in proportion to class size so that an LF that never fires favours neither class.
    pseudocounts = (_SMOOTHING * class_totals / class_totals.sum())[:, None]

    covariance = np.zeros((votes.shape[1],) * 2)
    for weights, total in zip(pattern_weights, class_totals, strict=True):
        deviations = fired - weights @ fired / total
        covariance += deviations.T @ (deviations * weights[:, None])
    std_dev = np.sqrt(covariance.diagonal() + _SMOOTHING)
    return LabelModel(
        prior=class_totals[1] / class_totals.sum(),
        parents=parents,
        fire_rates=(fire_counts + pseudocounts) / (trial_counts + 2 * pseudocounts),
        precisions=(pattern_weights[1] @ fired + pseudocounts[1])
        / (pattern_weights.sum(axis=0) @ fired + _SMOOTHING),
        correlations=covariance / np.outer(std_dev, std_dev),
    )


def _build_dependency_forest(edge_weights: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum spanning forest of correlations (Prim's algorithm)."""
    parents = np.full(len(edge_weights), -1)
    best_weights = np.full(len(edge_weights), DEPENDENCE_THRESHOLD)
    is_unvisited = np.ones(len(edge_weights), bool)
    while is_unvisited.any():
        node = np.where(is_unvisited, best_weights, -1).argmax()
        is_unvisited[node] = False
        is_improved = is_unvisited & (edge_weights[node] > best_weights)
        parents[is_improved], best_weights[is_improved] = (
            node,
            edge_weights[node, is_improved],
        )
    return parents


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve `matvec(x) = rhs` by conjugate gradients, to the loose tolerance a Newton step needs."""
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = rhs.copy()
    squared_norm = initial_squared_norm = residual @ residual
    while squared_norm > 1e-3 * initial_squared_norm:
        product = matvec(direction)
        step_size = squared_norm / (direction @ product)
        solution += step_size * direction
        residual -= step_size * product
        squared_norm, prev_squared_norm = residual @ residual, squared_norm
        direction = residual + squared_norm / prev_squared_norm * direction
    return solution
