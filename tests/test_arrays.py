"""Tests for converting solver results to Arrow arrays."""

import tracemalloc

import numpy as np
import pyarrow as pa

from signalframe.models.arrays import to_list_array

MATRIX_TYPE = pa.list_(pa.list_(pa.float64()))


def test_to_list_array_preserves_vectors_matrices_and_nulls():
    assert to_list_array(
        [np.array([1, -1]), None], pa.list_(pa.int32())
    ).to_pylist() == [[1, -1], None]
    matrices = [None, np.arange(6).reshape(2, 3).T, np.empty((0, 2))]
    assert to_list_array(matrices, MATRIX_TYPE).to_pylist() == [
        None,
        [[0, 3], [1, 4], [2, 5]],
        [],
    ]


def test_to_list_array_avoids_allocating_python_scalars():
    parameters = np.ones((100_000, 10))
    to_list_array([parameters[:1]], MATRIX_TYPE)
    tracemalloc.start()
    try:
        to_list_array([parameters], MATRIX_TYPE)
        assert tracemalloc.get_traced_memory()[1] < parameters.nbytes
    finally:
        tracemalloc.stop()
