"""Batched SVM fits match individual fits. The pattern counts are synthetic."""

import numpy as np
import pytest

from signalframe.models import svm


def generate_random_tables(n_tables):
    rng = np.random.default_rng(0)
    for size in rng.integers(5, 120, n_tables):
        patterns = np.unique(rng.integers(0, 4, (size, 4)), axis=0).astype(float)
        counts = rng.poisson([1.5, 0.3 * (size % 2), 1.5], (len(patterns), 3)).astype(
            float
        )
        counts[::2, 0] += 1
        counts[1::2, 2] += 1
        yield patterns, counts


@pytest.mark.parametrize(
    "C, held_distances", [(1.0, svm.HELD_DISTANCES), (0.3, 60_000)]
)
def test_fit_many_matches_individual_fits(monkeypatch, C, held_distances):
    monkeypatch.setattr(svm, "HELD_DISTANCES", held_distances)
    model = svm.KernelSvm(C)
    tables = list(generate_random_tables(40))
    for params, table in zip(model.fit_many(tables), tables, strict=True):
        np.testing.assert_array_equal(params, model.fit(*table))


def test_duals_are_solved_individually_only_below_min_batch_size(monkeypatch):
    finish_calls = []
    monkeypatch.setattr(svm, "_finish", lambda *args: finish_calls.append(args))
    svm.KernelSvm().fit_many(list(generate_random_tables(40)))
    assert len(finish_calls) < svm.MIN_BATCH_SIZE
