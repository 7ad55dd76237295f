"""L2-regularized logistic regression on a pattern table, fitted with Newton's method."""

from dataclasses import dataclass
from functools import cache

import numpy as np

from signalframe.models.arrays import log_softmax

MAX_ITERATIONS = 100
STEP_TOLERANCE = 1e-7


@dataclass(frozen=True)
class Logistic:
    """Minimizes ``C`` times the summed cross-entropy plus half the squared weights; intercepts are not penalized.

    With two directions, fits a binary model with a single weight vector unless ``multinomial`` is set. The parameter
    matrix has one row per direction seen in training: direction, intercept and weights. Each coefficient column sums
    to zero.
    """

    C: float = 1.0
    multinomial: bool = False

    def fit(self, patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
        observed_classes = np.flatnonzero(counts.sum(axis=0))
        # The binary model equals a two-class softmax with half the weights on each class and twice the penalty.
        l2_strength = (
            2 if len(observed_classes) == 2 and not self.multinomial else 1
        ) / self.C
        design = np.column_stack([np.ones(len(patterns)), patterns])
        penalty = np.r_[0.0, np.full(patterns.shape[1], l2_strength)]
        return np.column_stack(
            [
                observed_classes - 1,
                _minimize_loss(design, counts[:, observed_classes], penalty),
            ]
        )

    def probabilities(self, parameters: np.ndarray, patterns: np.ndarray) -> np.ndarray:
        """Return the probabilities of a down, flat and up day. A direction not seen in training gets exactly 0."""
        probs = np.zeros((len(patterns), 3))
        scores = parameters[:, 1] + patterns @ parameters[:, 2:].T
        probs[:, parameters[:, 0].astype(int) + 1] = np.exp(log_softmax(scores))
        return probs

    def predict(self, parameters: np.ndarray, patterns: np.ndarray) -> np.ndarray:
        return self.probabilities(parameters, patterns).argmax(axis=1) - 1


@cache
def _hessian_masks(classes: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for the weight pairs that share a class and for those that share a design matrix column."""
    return np.kron(np.eye(classes), np.ones((width, width))), np.tile(
        np.eye(width), (classes, classes)
    )


def _minimize_loss(
    design: np.ndarray, counts: np.ndarray, penalty: np.ndarray
) -> np.ndarray:
    n_classes = counts.shape[1]
    width = design.shape[1]
    row_totals = counts.sum(axis=1, keepdims=True)
    same_class, same_column = _hessian_masks(n_classes, width)
    # Softmax is invariant to shifting all classes equally. Adding curvature along that shift keeps the Hessian invertible.
    fixed_curvature = (
        np.diag(np.tile(penalty, n_classes)) + row_totals.sum() * same_column
    )
    tiled_design = np.tile(design, n_classes)

    def evaluate(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_probs = log_softmax(design @ weights.T)
        return (penalty * weights**2).sum() / 2 - (counts * log_probs).sum(), np.exp(
            log_probs
        )

    weights = np.zeros((n_classes, width))
    log_priors = np.log(counts.sum(axis=0))
    weights[:, 0] = log_priors - log_priors.mean()
    loss, probs = evaluate(weights)
    for _ in range(MAX_ITERATIONS):
        gradient = (probs * row_totals - counts).T @ design + penalty * weights
        expected = np.repeat(probs, width, axis=1) * tiled_design
        weighted = (expected * row_totals).T
        hessian = (
            weighted @ tiled_design * same_class - weighted @ expected + fixed_curvature
        )
        step = np.linalg.solve(hessian, gradient.ravel()).reshape(n_classes, width)
        while (
            np.abs(step).max() > STEP_TOLERANCE
            and (trial := evaluate(weights - step))[0] > loss
        ):
            step /= 2
        weights -= step
        if np.abs(step).max() <= STEP_TOLERANCE:
            break
        loss, probs = trial
    return weights
