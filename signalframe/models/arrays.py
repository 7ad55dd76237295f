"""Arrow and NumPy conversion helpers shared by the solvers."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa

T = TypeVar("T")


def to_matrix(table: pa.Table | pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Convert the given columns to a float matrix with one row per table row."""
    return np.column_stack([table[name].to_numpy() for name in columns]).astype(
        np.float64, copy=False
    )


def lists_to_matrices(columns: Sequence[pa.ListArray]) -> list[np.ndarray]:
    """Build one float matrix per row, using that row's equal-length lists as columns."""
    values = np.column_stack(
        [column.flatten().to_numpy() for column in columns]
    ).astype(np.float64)
    return np.split(values, columns[0].value_lengths().to_numpy().cumsum())[:-1]


def nested_to_matrices(nested: pa.ListArray) -> list[np.ndarray | None]:
    """Convert an ``array<array<double>>`` column to one matrix per row, or None for null rows."""
    return [
        row.values.flatten().to_numpy().reshape(len(row), -1) if row.is_valid else None
        for row in nested
    ]


def to_list_array(
    arrays: Iterable[np.ndarray | None], arrow_type: pa.DataType
) -> pa.Array:
    """Build a list column with one vector or matrix per row. Rows are converted one at a time to limit memory use."""
    return pa.concat_arrays(
        [
            (
                pa.nulls(1, arrow_type)
                if array is None
                else _to_nested_array(array[None], arrow_type)
            )
            for array in arrays
        ]
    )


def batch_by_padded_size(
    items: Iterable[T], size_fn: Callable[[T], int], room: int
) -> Iterator[list[T]]:
    """Yield consecutive batches that fit in ``room`` when padded to their largest item. Oversized items go alone."""
    batch, max_size = [], 0
    for item in items:
        max_size = max(max_size, size_fn(item))
        if batch and max_size * (len(batch) + 1) > room:
            yield batch
            batch, max_size = [], size_fn(item)
        batch.append(item)
    if batch:
        yield batch


def log_softmax(scores: np.ndarray) -> np.ndarray:
    """Compute the row-wise log-softmax. With few classes, combining whole columns is faster than reducing each row."""
    shifted = scores - reduce(np.maximum, scores.T)[:, None]
    return shifted - np.log(reduce(np.add, np.exp(shifted).T))[:, None]


def _to_nested_array(values: np.ndarray, arrow_type: pa.DataType) -> pa.Array:
    """Convert to Arrow with the first axis as rows and the rest as nested lists, without boxing the values."""
    if values.ndim == 1:
        return pa.array(values, arrow_type)
    n_rows, width, *inner_shape = values.shape
    items = _to_nested_array(
        values.reshape(n_rows * width, *inner_shape), arrow_type.value_type
    )
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, items, arrow_type
    )
