"""Tests that logistic fits reuse computations that do not depend on the counts. The counts are synthetic."""

import numpy as np
import pytest

from signalframe.models.arrays import log_softmax
from signalframe.models.logistic import Logistic


def test_fits_reuse_cached_hessian_structure_without_mutating_it(monkeypatch):
    patterns = np.array([[0.0, 0], [0, 1], [1, 0], [1, 1]])
    counts = np.array([[9.0, 1, 4], [3, 0, 8], [5, 2, 5], [1, 1, 12]])
    first_fit = Logistic().fit(patterns, counts)
    kron_calls, original_kron = [], np.kron
    monkeypatch.setattr(
        np,
        "kron",
        lambda *factors: kron_calls.append(factors) or original_kron(*factors),
    )
    Logistic(C=0.1).fit(patterns, 7 * counts)
    np.testing.assert_array_equal(Logistic().fit(patterns, counts), first_fit)
    assert not kron_calls


@pytest.mark.parametrize("classes", [1, 2, 3])
def test_log_softmax_matches_row_wise_reference(classes):
    scores = 500 * np.random.default_rng(0).normal(size=(50, classes))
    np.testing.assert_allclose(
        log_softmax(scores),
        scores - np.logaddexp.reduce(scores, axis=1)[:, None],
        atol=1e-12,
    )
