"""Gaussian naive Bayes on a pattern table, implemented entirely as Spark expressions."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalframe.operators.patterns import COUNT_COLUMNS, COUNT_COLUMN_BY_DIRECTION

# Relative tolerance for treating a score as tied with the best score.
TIE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class GaussianNB:
    """Gaussian naive Bayes with empirical priors, and a mean and population variance per direction and bin column.

    ``smoothing`` times the largest column variance is added to every variance, so that a direction seen only once
    still has a density. The parameter matrix has one row each for down, flat and up: the joint log-likelihood at the
    means, then the means, then the variances. The values are null for a direction not seen in training.
    """

    smoothing: float = 1e-9

    def moments(self, bins: Sequence[str]) -> Column:
        """Aggregate a series' patterns into day counts, sums and sums of squares, ``by_direction`` and ``overall``."""
        by_direction = ", ".join(
            _moments_sql(count_col, bins) for count_col in COUNT_COLUMNS
        )
        overall = _moments_sql(f"({' + '.join(COUNT_COLUMNS)})", bins)
        return F.expr(
            f"named_struct('by_direction', array({by_direction}), 'overall', {overall})"
        )

    def parameters(self, moments: Column) -> Column:
        """Compute the model parameters from a :meth:`moments` column."""
        overall = moments["overall"]
        epsilon = self.smoothing * F.array_max(_variances(overall))

        def fit_class(class_moments: Column) -> Column:
            means = F.transform(
                class_moments["sums"],
                lambda total: F.try_divide(total, class_moments["days"]),
            )
            variances = F.transform(
                _variances(class_moments), lambda variance: variance + epsilon
            )
            log_prior = F.log(F.try_divide(class_moments["days"], overall["days"]))
            score_at_mean = F.aggregate(
                variances,
                log_prior,
                lambda acc, variance: acc - F.log(math.tau * variance) / 2,
            )
            return F.concat(F.array(score_at_mean), means, variances)

        return F.transform(moments["by_direction"], fit_class)

    def predict(
        self,
        df: DataFrame,
        bins: Sequence[str],
        parameters_col: str,
        output_col: str = "position",
    ) -> DataFrame:
        """Add each row's most likely direction under the model in ``parameters_col``. Ties go to the lowest direction."""
        scores = {
            f"score_{index}": F.expr(
                _joint_log_likelihood_sql(f"get({parameters_col}, {index})", bins)
            )
            for index in range(len(COUNT_COLUMNS))
        }
        best = f"greatest({', '.join(scores)})"
        cases = " ".join(
            f"WHEN {score} >= {best} - {TIE_TOLERANCE} * abs({best}) THEN {direction}"
            for score, direction in zip(scores, COUNT_COLUMN_BY_DIRECTION)
        )
        return (
            df.withColumns(scores)
            .withColumn(output_col, F.expr(f"CASE {cases} END"))
            .drop(*scores)
        )


def _moments_sql(count_expr: str, bins: Sequence[str]) -> str:
    sums = ", ".join(f"sum({count_expr} * {name})" for name in bins)
    squares = ", ".join(f"sum({count_expr} * {name} * {name})" for name in bins)
    return f"named_struct('days', sum({count_expr}), 'sums', array({sums}), 'squares', array({squares}))"


def _variances(moments: Column) -> Column:
    """Compute each bin column's population variance. The sums are integers, so a constant column gives exactly zero."""
    n_days = moments["days"]

    def compute_variance(total: Column, squares: Column) -> Column:
        return F.try_divide(n_days * squares - total * total, n_days * n_days)

    return F.zip_with(moments["sums"], moments["squares"], compute_variance)


def _joint_log_likelihood_sql(class_parameters: str, bins: Sequence[str]) -> str:
    """Build the SQL for ``log(prior * density)`` from one direction's row of parameters."""
    squared_z_scores = [
        f"try_divide(pow({name} - get({class_parameters}, {index}), 2), get({class_parameters}, {index + len(bins)}))"
        for index, name in enumerate(bins, start=1)
    ]
    return f"get({class_parameters}, 0) - ({' + '.join(squared_z_scores)}) / 2"
