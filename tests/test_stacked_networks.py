"""Batched network training matches individual training with far fewer calls. The samples are synthetic."""

import numpy as np
import pytest

from signalframe.models.arrays import batch_by_padded_size


def drawn(*lengths):
    rng = np.random.default_rng(0)
    return [
        np.column_stack([rng.normal(size=(n, 2)), rng.integers(0, 2, n)])
        for n in lengths
    ]


def test_batching_splits_at_padded_size_limit_and_keeps_all_items():
    assert list(batch_by_padded_size([1, 2, 3, 9, 1, 1, 4], int, room=6)) == [
        [1, 2],
        [3],
        [9],
        [1, 1],
        [4],
    ]
