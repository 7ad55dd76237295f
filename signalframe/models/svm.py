"""An RBF-kernel support vector classifier on a pattern table.

The dual is solved by sequential minimal optimization (SMO; Platt, 1998) with second-order working set selection (Fan,
Chen and Lin, 2005). All days with the same pattern share one coefficient, so the kernel matrix is at most patterns by
patterns. A single step is too small to amortize NumPy call overhead, so steps are vectorized across many independent
duals, without changing the steps any of them takes.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import combinations
from typing import NamedTuple

import numpy as np

from signalframe.models.arrays import batch_by_padded_size

# Decision values this small are zero up to rounding error, and count as votes for the lower direction.
TIE_TOLERANCE = 1e-9
# Limits on the pairwise distances held in memory and on the coefficients per SMO batch, which should fit in CPU cache.
HELD_DISTANCES = 2**25
COEFFICIENTS_PER_BATCH = 2**15
# A batched step costs as much as several unbatched ones, so below this size duals are solved individually.
MIN_BATCH_SIZE = 10


class DualProblem(NamedTuple):
    """The dual problem for one pair of directions. ``levels`` holds the kernel values indexed by squared distance."""

    distances: np.ndarray
    levels: np.ndarray
    negatives: np.ndarray
    positives: np.ndarray


@dataclass(frozen=True)
class KernelSvm:
    """Soft-margin SVM with one-vs-one voting between directions. Ties go to the lowest direction.

    The kernel's gamma is 1 / (bin columns x variance of all training bins). The parameter matrix has one row per pair
    and support vector: lower direction, higher direction, gamma, the pair's intercept, dual coefficient, and pattern.
    """

    C: float = 1.0
    tolerance: float = 1e-3

    def fit(self, patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self.fit_many([(patterns, counts)])[0]

    def fit_many(
        self, tables: Sequence[tuple[np.ndarray, np.ndarray]]
    ) -> list[np.ndarray]:
        """Return the result of :meth:`fit` for each (patterns, counts) table, batching tables of similar size."""
        fits = {}
        by_size = sorted(range(len(tables)), key=lambda index: len(tables[index][0]))
        for indices in batch_by_padded_size(
            by_size, lambda index: len(tables[index][0]) ** 2, HELD_DISTANCES
        ):
            fits.update(
                zip(indices, self._fit_together(tables[index] for index in indices))
            )
        return [fits[index] for index in range(len(tables))]

    def decisions(
        self, parameters: np.ndarray, patterns: np.ndarray
    ) -> dict[tuple[int, int], np.ndarray]:
        """Return the decision values for each pair of directions. Positive values favour the higher direction."""
        values = {}
        for low, high in combinations((-1, 0, 1), 2):
            pair_model = parameters[
                (parameters[:, 0] == low) & (parameters[:, 1] == high)
            ]
            if len(pair_model):
                gamma, intercept = pair_model[0, 2:4]
                values[low, high] = (
                    _rbf_kernel(patterns, pair_model[:, 5:], gamma) @ pair_model[:, 4]
                    + intercept
                )
        return values

    def predict(self, parameters: np.ndarray, patterns: np.ndarray) -> np.ndarray:
        votes = np.zeros((len(patterns), 3), dtype=int)
        for (low, high), values in self.decisions(parameters, patterns).items():
            votes[:, high + 1] += values > TIE_TOLERANCE
            votes[:, low + 1] += values <= TIE_TOLERANCE
        return votes.argmax(axis=1) - 1

    def _fit_together(
        self, tables: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> Iterator[np.ndarray]:
        problems_by_series = [list(_one_vs_one_problems(*table)) for table in tables]
        duals = [dual for problems in problems_by_series for _, _, dual in problems]
        # Minority class size drives the step count. Sort by it so that duals converge together and batches stay full.
        order = np.argsort(
            [min(dual.negatives.sum(), dual.positives.sum()) for dual in duals]
        )
        solved = {}
        for indices in batch_by_padded_size(
            order, lambda index: len(duals[index].distances), COEFFICIENTS_PER_BATCH
        ):
            solved.update(
                zip(
                    indices,
                    _solve_duals(
                        [duals[index] for index in indices], self.C, self.tolerance
                    ),
                )
            )
        solutions = (solved[index] for index in range(len(duals)))
        for problems in problems_by_series:
            pair_models = []
            for (header, patterns, dual), (coefficients, outputs) in zip(
                problems, solutions
            ):
                support = coefficients != 0
                support[0] = (
                    True  # Keep a row to store the intercept even if every coefficient is zero.
                )
                shared_columns = np.tile(
                    [*header, _fit_intercept(outputs, dual.negatives, dual.positives)],
                    (support.sum(), 1),
                )
                pair_models.append(
                    np.column_stack(
                        [shared_columns, coefficients[support], patterns[support]]
                    )
                )
            yield np.vstack(pair_models)


def _one_vs_one_problems(
    patterns: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[list[float], np.ndarray, DualProblem]]:
    """For each pair of directions, yield ``[low, high, gamma]``, the patterns seen with either, and the dual problem."""
    weights = counts.sum(axis=1) / counts.sum()
    gamma = 1 / (weights @ (patterns - (weights @ patterns).mean()) ** 2).sum()
    distances = _squared_distances(patterns, patterns)
    max_distance = int(distances.max())
    distances = distances.astype(np.min_scalar_type(max_distance))
    kernel_values = np.exp(-gamma * np.arange(max_distance + 1))
    for low, high in combinations(np.flatnonzero(counts.sum(axis=0)), 2):
        indices = np.flatnonzero(counts[:, low] + counts[:, high])
        dual = DualProblem(
            distances[indices].T[indices],
            kernel_values,
            counts[indices, low],
            counts[indices, high],
        )
        yield [low - 1, high - 1, gamma], patterns[indices], dual


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    augmented_left = np.column_stack(
        [-2 * left, (left**2).sum(axis=1), np.ones(len(left))]
    )
    return augmented_left @ np.vstack(
        [right.T, np.ones(len(right)), (right**2).sum(axis=1)]
    )


def _rbf_kernel(left: np.ndarray, right: np.ndarray, gamma: float) -> np.ndarray:
    # Bins are small integers, so squared distances are too, and a lookup table avoids exponentiating the full matrix.
    distances = _squared_distances(left, right).astype(np.intp)
    return np.exp(-gamma * np.arange(distances.max(initial=0) + 1)).take(
        distances, mode="wrap"
    )


def _solve_duals(
    duals: Sequence[DualProblem], C: float, tolerance: float
) -> list[np.ndarray]:
    """Solve each dual and return two rows for it: signed coefficients that sum to zero, and ``kernel @ coefficients``.

    In units of ``C``, a coefficient lies between ``-negatives`` and ``positives``. The objective's linear term has
    slope 1 up to the breakpoint ``positives - negatives`` and slope -1 beyond it. Smaller duals are padded with
    coefficients fixed at zero.
    """
    width = max(len(dual.distances) for dual in duals)
    kernel_values = np.concatenate([dual.levels for dual in duals])
    kernel_indices = np.zeros(
        (len(duals), width, width), np.min_scalar_type(len(kernel_values))
    )
    bounds = np.zeros((3, len(duals), width))
    kernel_offset = 0
    for row, (distances, dual_kernel_values, negatives, positives) in enumerate(duals):
        size = len(distances)
        kernel_indices[row, :size, :size] = distances + kernel_indices.dtype.type(
            kernel_offset
        )
        bounds[:, row, :size] = (
            -C * negatives,
            C * positives - C * negatives,
            C * positives,
        )
        kernel_offset += len(dual_kernel_values)
    solutions = np.zeros((2, len(duals), width))
    active_rows = np.arange(len(duals))
    while len(active_rows) >= MIN_BATCH_SIZE:
        state = solutions.take(active_rows, axis=1)
        converged = _run_smo_steps(
            state,
            bounds.take(active_rows, axis=1),
            kernel_values,
            kernel_indices,
            active_rows,
            tolerance,
        )
        solutions[:, active_rows] = state
        active_rows = active_rows[~converged]
    for row in active_rows:
        _finish(
            solutions[:, row],
            bounds[:, row],
            kernel_values,
            kernel_indices[row],
            tolerance,
        )
    return [solutions[:, row, : len(dual.distances)] for row, dual in enumerate(duals)]


def _run_smo_steps(
    state: np.ndarray,
    bounds: np.ndarray,
    kernel_values: np.ndarray,
    kernel_indices: np.ndarray,
    active_rows: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Update ``state`` in place until at least a fifth of its duals converge, and return the convergence mask.

    Each step moves weight from a coefficient with a low gradient to the one with the highest. The kernel matrix of
    the n-th dual is ``kernel_values[kernel_indices[active_rows[n]]]``.
    """
    coefficients, outputs = state
    slope_above, slope_below = _one_sided_gradients(coefficients, *bounds)
    bounds = bounds.reshape(3, -1)
    inv_distances = _inverse_kernel_distances(kernel_values)
    row_offsets = np.arange(len(active_rows)) * outputs.shape[1]
    gaps, scratch = np.empty_like(state)
    lookup_indices = np.empty(outputs.shape, np.intp)
    while True:
        i = np.subtract(slope_above, outputs, out=scratch).argmax(axis=1)
        np.subtract(outputs, slope_below, out=gaps)
        gaps += scratch.take(row_offsets + i)[:, None]
        lookup_indices[:] = kernel_indices[active_rows, i]
        j = np.multiply(
            inv_distances.take(lookup_indices, out=scratch, mode="wrap"),
            gaps,
            out=scratch,
        ).argmax(axis=1)
        pair = row_offsets + (i, j)
        gap = gaps.take(pair[1])
        if (converged := gap < tolerance).any():
            converged[converged] = gaps[converged].max(axis=1) < tolerance
            if 5 * np.count_nonzero(converged) >= len(active_rows):
                return converged
        values = coefficients.take(pair)
        lower_bounds, breakpoints, upper_bounds = bounds.take(pair, axis=1)
        limits = np.where(
            (values[0] < breakpoints[0], values[1] > breakpoints[1]),
            breakpoints,
            (upper_bounds[0], lower_bounds[1]),
        )
        max_steps = np.abs(limits - values)
        step = np.minimum(
            gap * inv_distances.take(lookup_indices.take(pair[1])) ** 2,
            np.minimum(max_steps[0], max_steps[1]),
        )
        step[converged] = 0
        values = np.where(step == max_steps, limits, values + (step, -step))
        above, below = _one_sided_gradients(
            values, lower_bounds, breakpoints, upper_bounds
        )
        coefficients.put(pair, values)
        slope_above.put(pair, above)
        slope_below.put(pair, below)
        kernel_values.take(lookup_indices, out=scratch, mode="wrap")
        lookup_indices[:] = kernel_indices[active_rows, j]
        scratch -= kernel_values.take(lookup_indices, out=gaps, mode="wrap")
        scratch *= step[:, None]
        outputs += scratch


def _finish(
    state: np.ndarray,
    bounds: np.ndarray,
    kernel_values: np.ndarray,
    kernel_indices: np.ndarray,
    tolerance: float,
) -> None:
    """Run the same steps as :func:`_run_smo_steps` on a single dual until it converges."""
    coefficients = state[0].tolist()
    outputs = state[1]
    slope_above, slope_below = _one_sided_gradients(state[0], *bounds)
    lower_bounds, breakpoints, upper_bounds = bounds.tolist()
    lookup_table = np.stack([kernel_values, _inverse_kernel_distances(kernel_values)])

    @cache
    def get_kernel_and_inv_distances(index: int) -> tuple[np.ndarray, np.ndarray]:
        rows = lookup_table.take(kernel_indices[index], axis=1)
        return rows[0], rows[1]

    def set_coefficient(index: int, value: float) -> None:
        coefficients[index] = value
        slope_above[index] = (
            1
            if value < breakpoints[index]
            else -1 if value < upper_bounds[index] else -np.inf
        )
        slope_below[index] = (
            -1
            if value > breakpoints[index]
            else 1 if value > lower_bounds[index] else np.inf
        )

    while True:
        gradients = slope_above - outputs
        i = int(gradients.argmax())
        kernel, inv_distances = get_kernel_and_inv_distances(i)
        gaps = outputs - slope_below + gradients[i]
        j = int((gaps * inv_distances).argmax())
        if gaps[j] < tolerance and gaps.max() < tolerance:
            break
        upper_limit = (
            breakpoints[i] if coefficients[i] < breakpoints[i] else upper_bounds[i]
        )
        lower_limit = (
            breakpoints[j] if coefficients[j] > breakpoints[j] else lower_bounds[j]
        )
        max_increase = upper_limit - coefficients[i]
        max_decrease = coefficients[j] - lower_limit
        step = min(
            gaps.item(j) * (inv_distances.item(j) * inv_distances.item(j)),
            max_increase,
            max_decrease,
        )
        set_coefficient(
            i, upper_limit if step == max_increase else coefficients[i] + step
        )
        set_coefficient(
            j, lower_limit if step == max_decrease else coefficients[j] - step
        )
        outputs += step * (kernel - get_kernel_and_inv_distances(j)[0])
    state[0] = coefficients


def _inverse_kernel_distances(kernel_values: np.ndarray) -> np.ndarray:
    """Return the inverse feature-space distance between two patterns for each kernel value."""
    return 1 / np.sqrt(np.maximum(2 - 2 * kernel_values, 1e-12))


def _one_sided_gradients(
    values: np.ndarray,
    lower_bounds: np.ndarray,
    breakpoints: np.ndarray,
    upper_bounds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the right and left derivatives of the objective's linear term; infinite where a bound blocks the move."""
    above = np.where(
        values < breakpoints, 1.0, np.where(values < upper_bounds, -1.0, -np.inf)
    )
    return above, np.where(
        values > breakpoints, -1.0, np.where(values > lower_bounds, 1.0, np.inf)
    )


def _fit_intercept(
    outputs: np.ndarray, negatives: np.ndarray, positives: np.ndarray
) -> float:
    """Return the intercept that minimizes hinge loss, or the midpoint of the optimal range if it is not unique.

    The loss decreases until the intercept exceeds as many margin points as there are positive samples, then increases.
    """
    margins = np.concatenate([-1 - outputs, 1 - outputs])
    order = margins.argsort()
    cumulative_counts = np.concatenate([negatives, positives])[order].cumsum()
    return margins[
        order[cumulative_counts.searchsorted([positives.sum(), positives.sum() + 1])]
    ].mean()
