"""Tests that series are batched for solvers that support batch fitting."""

import numpy as np

from signalframe.models.classifiers import fit_models


def test_fittable_series_in_partition_are_batched_into_one_solver_call(spark):
    class CountingSolver:
        def fit_many(self, tables):
            return [np.array([[len(tables), counts.sum()]]) for _, counts in tables]

    rows = [(str(n), level, n % 3, 0, n) for n in range(1, 6) for level in (0, 1)]
    patterns = spark.createDataFrame(
        rows, "symbol string, bin_1 int, n_down long, n_flat long, n_up long"
    ).coalesce(1)
    fits = dict(
        fit_models(patterns, ["bin_1"], models={"tally": CountingSolver()})
        .select("symbol", "parameters")
        .collect()
    )
    assert fits == {
        "1": [[4, 4]],
        "2": [[4, 8]],
        "3": None,
        "4": [[4, 10]],
        "5": [[4, 14]],
    }
