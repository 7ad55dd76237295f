"""Reference classifiers that fit daily rows instead of pattern counts and use independent numerical methods.

Solvers agree only up to a tolerance, so each classifier returns the acceptable directions for each day: a boolean
matrix with columns for down, flat and up.
"""

from collections.abc import Iterable, Mapping
from itertools import combinations, product

import numpy as np
import pandas as pd

from signalframe.operators.features import BIN_COLUMNS

DIRECTIONS = np.array([-1, 0, 1])
CHANCE_LEEWAY, DECISION_LEEWAY = 1e-4, 5e-3


def can_be_fitted(train: pd.DataFrame, bins: list[str] = BIN_COLUMNS) -> bool:
    return train["direction"].nunique() > 1 and len(train[bins].drop_duplicates()) > 1


def logistic_probabilities(
    x: np.ndarray, y: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Return class probabilities from a logistic regression fitted by preconditioned gradient descent.

    In the binary case, the weights of the first class are fixed at zero.
    """
    classes = np.unique(y)
    design = np.c_[np.ones(len(x)), x]
    targets = (y[:, None] == classes).astype(float)
    penalty = np.diag([0.0] + [1.0] * x.shape[1])
    free_classes = range(1, 2) if len(classes) == 2 else range(3)
    weights = np.zeros((design.shape[1], len(classes)))

    def softmax(features: np.ndarray) -> np.ndarray:
        exp_logits = np.exp(features @ weights)
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    for _ in range(100_000):
        probs = softmax(design)
        gradient = design.T @ (probs - targets) + penalty @ weights
        if np.abs(gradient[:, free_classes]).max() < 1e-6:
            break
        for k in free_classes:
            weights[:, k] -= np.linalg.solve(
                (design.T * probs[:, k]) @ design + penalty, gradient[:, k]
            )
        if len(classes) == 3:
            weights -= weights.mean(axis=1, keepdims=True)
    result = np.zeros((len(queries), 3))
    result[:, classes + 1] = softmax(np.c_[np.ones(len(queries)), queries])
    return result


def logistic_choices(x: np.ndarray, y: np.ndarray, queries: np.ndarray) -> np.ndarray:
    probs = logistic_probabilities(x, y, queries)
    return probs >= probs.max(axis=1, keepdims=True) - CHANCE_LEEWAY


def naive_bayes_choices(
    x: np.ndarray, y: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    scores = np.full((len(queries), 3), -np.inf)
    for direction in np.unique(y):
        class_rows = x[y == direction]
        variance = class_rows.var(axis=0) + 1e-9 * x.var(axis=0).max()
        deviance = (
            np.log(2 * np.pi * variance)
            + (queries - class_rows.mean(axis=0)) ** 2 / variance
        )
        scores[:, direction + 1] = (
            np.log(len(class_rows) / len(x)) - deviance.sum(axis=1) / 2
        )
    best = scores.max(axis=1, keepdims=True)
    return np.eye(3, dtype=bool)[(scores >= best - 1e-12 * np.abs(best)).argmax(axis=1)]


def svm_decision_values(
    x: np.ndarray, y: np.ndarray, queries: np.ndarray
) -> dict[tuple[int, int], np.ndarray]:
    """Return one-vs-one decision values from an interior-point solution of the dual with one variable per day."""
    gamma, decisions = 1 / (x.shape[1] * x.var()), {}

    def rbf_kernel(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.exp(
            -gamma * sum(np.subtract.outer(a, b) ** 2 for a, b in zip(left.T, right.T))
        )

    for low, high in combinations(np.unique(y).tolist(), 2):
        rows = x[np.isin(y, [low, high])]
        signs = np.where(y[np.isin(y, [low, high])] == high, 1.0, -1.0)
        coefficients = signs * _solve_svm_dual(
            rbf_kernel(rows, rows) * np.outer(signs, signs), signs
        )
        outputs = rbf_kernel(rows, rows) @ coefficients
        intercepts = signs - outputs
        hinge_loss = np.maximum(0, 1 - signs * (outputs + intercepts[:, None])).sum(
            axis=1
        )
        optimal = intercepts[hinge_loss <= hinge_loss.min() + 1e-7]
        decisions[low, high] = (
            rbf_kernel(queries, rows) @ coefficients
            + (optimal.min() + optimal.max()) / 2
        )
    return decisions


def svm_choices(x: np.ndarray, y: np.ndarray, queries: np.ndarray) -> np.ndarray:
    decisions = svm_decision_values(x, y, queries)
    acceptable = np.zeros((len(queries), 3), dtype=bool)
    for perturbations in product(
        [-DECISION_LEEWAY, DECISION_LEEWAY], repeat=len(decisions)
    ):
        winners = [
            np.where(decisions[pair] + delta <= 0, *pair)
            for pair, delta in zip(decisions, perturbations)
        ]
        votes = (np.array(winners)[:, :, None] == DIRECTIONS).sum(axis=0)
        acceptable[np.arange(len(queries)), votes.argmax(axis=1)] = True
    return acceptable


CHOICES = {
    "log_reg": logistic_choices,
    "gauss_nb": naive_bayes_choices,
    "svm": svm_choices,
}


def get_acceptable_positions(
    model: str, train: pd.DataFrame, test: pd.DataFrame, bins: list[str] = BIN_COLUMNS
) -> np.ndarray:
    return CHOICES[model](
        train[bins].to_numpy(float),
        train["direction"].to_numpy(int),
        test[bins].to_numpy(float),
    )


def assert_performances(
    actual: Mapping[str, float],
    train: pd.DataFrame,
    test: pd.DataFrame,
    bins: list[str] = BIN_COLUMNS,
    prefix: str = "",
    models: Iterable[str] = tuple(CHOICES),
) -> None:
    """Assert that market performance matches and each model's is bounded by its worst and best acceptable positions."""
    returns = test["log_return"].to_numpy()
    np.testing.assert_allclose(
        np.log(actual[f"{prefix}market"]), returns.sum(), atol=1e-9
    )
    for model in models:
        payoffs = np.ma.array(
            np.outer(returns, DIRECTIONS),
            mask=~get_acceptable_positions(model, train, test, bins),
        )
        worst = payoffs.min(axis=1).sum()
        best = payoffs.max(axis=1).sum()
        assert worst - 1e-9 <= np.log(actual[prefix + model]) <= best + 1e-9, (
            model,
            actual,
        )


def _solve_svm_dual(quadratic: np.ndarray, signs: np.ndarray) -> np.ndarray:
    n = len(signs)
    alpha = np.full(n, 0.5)
    slack = np.full(n, 0.5)
    lower = np.ones(n)
    upper = np.ones(n)
    intercept = 0.0
    while (gap := (alpha @ lower + slack @ upper) / (2 * n)) > 1e-11:
        target_gap = gap / 10
        kkt_matrix = np.block(
            [
                [quadratic + np.diag(lower / alpha + upper / slack), signs[:, None]],
                [signs, 0],
            ]
        )
        residual = (
            1
            - quadratic @ alpha
            - intercept * signs
            + target_gap / alpha
            - target_gap / slack
        )
        *step, intercept_step = np.linalg.solve(
            kkt_matrix, np.r_[residual, -signs @ alpha]
        )
        step = np.array(step)
        steps = [
            step,
            -step,
            (target_gap - lower * step) / alpha - lower,
            (target_gap + upper * step) / slack - upper,
        ]
        values = [alpha, slack, lower, upper]
        step_size = 0.99 / max(
            0.99, *((-delta / value).max() for delta, value in zip(steps, values))
        )
        alpha, slack, lower, upper = (
            value + step_size * delta for delta, value in zip(steps, values)
        )
        intercept += step_size * intercept_step
    return alpha
