"""Tests for the solvers that run inside Spark tasks, using synthetic patterns with known solutions."""

import numpy as np
import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from signalframe.functions.trading import accuracy
from signalframe.models.logistic import Logistic
from signalframe.models.svm import KernelSvm
from tests.brute_force import (
    DECISION_LEEWAY,
    logistic_probabilities,
    svm_decision_values,
)

XOR_PATTERNS = np.array([[0.0, 0], [0, 1], [1, 0], [1, 1]])
XOR_COUNTS = np.array([[25.0, 0, 0], [0, 0, 25], [0, 0, 25], [25, 0, 0]])
DAYS = st.lists(
    st.tuples(
        st.integers(0, 3), st.integers(0, 2), st.integers(0, 1), st.integers(-1, 1)
    ),
    max_size=60,
)


def counted(samples):
    """Return per-sample features and labels, plus the distinct patterns and their class counts."""
    assume(
        len({sample[:-1] for sample in samples}) > 1
        and len({sample[-1] for sample in samples}) > 1
    )
    x = np.array(samples, dtype=float)[:, :-1]
    y = np.array(samples)[:, -1]
    patterns, pattern_indices = np.unique(x, axis=0, return_inverse=True)
    counts = np.zeros((len(patterns), 3))
    np.add.at(counts, (pattern_indices, y + 1), 1)
    return x, y, patterns, counts


@settings(deadline=None, database=None, derandomize=True)
@given(DAYS)
def test_logistic_fit_on_counts_matches_fit_on_samples(samples):
    x, y, patterns, counts = counted(samples)
    probabilities = Logistic().probabilities(
        Logistic().fit(patterns, counts), patterns + 1
    )
    np.testing.assert_allclose(
        probabilities, logistic_probabilities(x, y, patterns + 1), atol=1e-5
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(DAYS)
def test_svm_fit_on_counts_matches_fit_on_samples(samples):
    x, y, patterns, counts = counted(samples)
    query_points = np.vstack([patterns, patterns + 1])
    actual = KernelSvm().decisions(KernelSvm().fit(patterns, counts), query_points)
    expected = svm_decision_values(x, y, query_points)
    assert actual.keys() == expected.keys()
    np.testing.assert_allclose(
        list(actual.values()), list(expected.values()), atol=DECISION_LEEWAY
    )


def test_logistic_fit_matches_mllib(spark):
    counts = np.array([[9.0, 1, 4], [3, 0, 8], [5, 2, 5], [1, 1, 12]])
    rows = [
        (*XOR_PATTERNS[i].tolist(), float(label), float(n))
        for (i, label), n in np.ndenumerate(counts)
    ]
    train_df = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(
        spark.createDataFrame(
            rows, "a double, b double, label double, n double"
        ).coalesce(1)
    )
    model = LogisticRegression(
        regParam=1 / counts.sum(), standardization=False, weightCol="n", tol=1e-10
    ).fit(train_df)
    np.testing.assert_allclose(
        Logistic().fit(XOR_PATTERNS, counts)[:, 2:],
        model.coefficientMatrix.toArray(),
        atol=1e-4,
    )


def test_logistic_fit_is_stable_on_trillions_of_samples():
    true_params = np.array([[0.5, 1.0, -0.3], [-2.0, 0.0, 0.1], [1.5, -1.0, 0.2]])
    odds = np.exp(true_params[:, 0] + XOR_PATTERNS @ true_params[:, 1:].T)
    np.testing.assert_allclose(
        Logistic().fit(XOR_PATTERNS, np.rint(1e12 * odds))[:, 1:],
        true_params,
        atol=1e-5,
    )
