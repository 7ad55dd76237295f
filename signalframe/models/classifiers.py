"""One classifier per series and model: fitting, positions and performance on pattern tables.

A series' patterns are gathered into one row, so a fit is a function of that row and many series reach a solver in
each Arrow batch. A model's predicted direction is its position, so 0, no position, can occur.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import compress, islice, starmap
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from signalframe.functions.trading import gross_performance
from signalframe.models.arrays import (
    lists_to_matrices,
    nested_to_matrices,
    to_list_array,
)
from signalframe.models.logistic import Logistic
from signalframe.models.naive_bayes import GaussianNB
from signalframe.models.svm import KernelSvm
from signalframe.operators.patterns import (
    COUNT_COLUMNS,
    IS_FITTED,
    collect_patterns,
    build_pattern_table,
    explode_patterns,
)
from signalframe.operators.windows import SYMBOL_KEYS


class Solver(Protocol):
    """A classifier that is fitted inside a task, on one series' pattern table.

    If it also has ``fit_many``, that is given a list of such tables at a time and returns the parameters of each.
    """

    def fit(self, patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """A matrix of parameters, from the bins of each pattern and its down, flat and up days."""

    def predict(self, parameters: np.ndarray, patterns: np.ndarray) -> np.ndarray:
        """The direction of each pattern, whether or not it occurred in training."""


Models = Mapping[str, Solver | GaussianNB]

DEFAULT_MODELS: Models = {
    "log_reg": Logistic(),
    "gauss_nb": GaussianNB(),
    "svm": KernelSvm(),
}
PROBABILITY_COLUMNS = ("p_down", "p_flat", "p_up")
# Series that a solver is given at a time: enough to sort into like sizes, while their parameters stay small.
SERIES_PER_BATCH = 1_024

# The patterns and counts of one series after another.
PatternTables = Iterator[list[np.ndarray]]

_POSITIONS_TYPE = pa.list_(pa.int32())
_MATRIX_TYPE = pa.list_(pa.list_(pa.float64()))


def classify(
    patterns: DataFrame,
    bins: Sequence[str],
    keys: Sequence[str] = SYMBOL_KEYS,
    models: Models = DEFAULT_MODELS,
) -> DataFrame:
    """Fit every model per series and add its position for each pattern as ``pos_<model>``, in one pass.

    The fit status is added too. Positions mean nothing unless it is 'fitted'.
    """
    positions = {
        f"pos_{name}": _fit_per_series(solver, bins, solver.predict, _POSITIONS_TYPE)
        for name, solver in _solvers(models)
    }
    return _explode_positions(
        _collect_model_inputs(patterns, bins, keys, models).withColumns(positions),
        bins,
        models,
    )


def with_logistic_probabilities(
    patterns: DataFrame,
    bins: Sequence[str],
    keys: Sequence[str] = SYMBOL_KEYS,
    model: Logistic = DEFAULT_MODELS["log_reg"],
) -> DataFrame:
    """Fit a logistic regression per series and add each pattern's three chances and ``position``."""
    series = collect_patterns(patterns, keys).withColumn(
        "chances", _fit_per_series(model, bins, model.probabilities, _MATRIX_TYPE)
    )
    chances = [
        f"chances[{index}] AS {name}" for index, name in enumerate(PROBABILITY_COLUMNS)
    ]
    position = "int(array_position(chances, array_max(chances))) - 2 AS position"
    return (
        explode_patterns(series, ["chances"])
        .selectExpr("*", *chances, position)
        .drop("chances")
    )


def performance_columns(
    models: Iterable[str], period: str = "test", prefix: str = ""
) -> list[Column]:
    """Aggregates over classified patterns: the growth of buy-and-hold and of each model in one period."""
    earnings = {
        "market": f"return_{period}",
        **{name: f"pos_{name} * return_{period}" for name in models},
    }
    return [
        gross_performance(F.expr(earned)).alias(prefix + name)
        for name, earned in earnings.items()
    ]


def backtest_classifiers(
    days: DataFrame,
    bins: Sequence[str],
    keys: Sequence[str] = SYMBOL_KEYS,
    models: Models = DEFAULT_MODELS,
) -> DataFrame:
    """Per split series: ``status``, ``n_train``, ``n_test``, and the test performance of ``market`` and each model."""
    scored = classify(
        build_pattern_table(days, bins, keys, train="is_train", periods=["test"]),
        bins,
        keys,
        models,
    )
    return scored.groupBy(*keys, "status", "n_train").agg(
        F.sum("n_test").alias("n_test"), *performance_columns(models)
    )


def fit_models(
    patterns: DataFrame,
    bins: Sequence[str],
    keys: Sequence[str] = SYMBOL_KEYS,
    models: Models = DEFAULT_MODELS,
) -> DataFrame:
    """A row per series and ``model_name``, with the fit status and, if that is 'fitted', the ``parameters``."""
    solved = {
        name: _fit_per_series(
            solver, bins, lambda parameters, _: parameters, _MATRIX_TYPE
        )
        for name, solver in _solvers(models)
    }
    by_model = ", ".join(f"'{name}', if({IS_FITTED}, {name}, NULL)" for name in models)
    series = _collect_model_inputs(patterns, bins, keys, models).withColumns(solved)
    return series.selectExpr(
        "*", f"explode(map({by_model})) AS (model_name, parameters)"
    ).drop("patterns", *models)


def predict_positions(
    patterns: DataFrame,
    fitted: DataFrame,
    bins: Sequence[str],
    keys: Sequence[str] = SYMBOL_KEYS,
    models: Models = DEFAULT_MODELS,
) -> DataFrame:
    """Add ``pos_<model>`` to the patterns of each series that has parameters in the output of :func:`fit_models`."""
    by_model = F.expr(
        "map_from_entries(collect_list(struct(model_name, parameters))) AS by_model"
    )
    parameters = fitted.where(IS_FITTED).groupBy(*keys).agg(by_model)
    listed = patterns.groupBy(*keys).agg(
        F.collect_list(F.struct(*patterns.drop(*keys).columns)).alias("patterns")
    )
    series = listed.join(
        parameters.selectExpr(*keys, *[f"by_model['{n}'] AS {n}" for n in models]),
        list(keys),
    )
    positions = {
        f"pos_{name}": _predict(solver, bins, name) for name, solver in _solvers(models)
    }
    return _explode_positions(series.withColumns(positions), bins, models)


def fit_pooled_logistic(
    days: DataFrame, bins: Sequence[str], C: float = 1.0
) -> DataFrame:
    """One multinomial model for all series: a row per direction with its days, coefficients and the mean loss."""
    model = Logistic(C, multinomial=True)

    def describe(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
        parameters = model.fit(*training_set(patterns, counts))
        totals = counts.sum(axis=0)
        seen = counts > 0
        loss = (
            -counts[seen]
            @ np.log(model.probabilities(parameters, patterns)[seen])
            / totals.sum()
        )
        return np.column_stack(
            [parameters, totals[totals > 0], np.full(len(parameters), loss)]
        )

    weights = ["intercept", *(f"coef_{k + 1}" for k in range(len(bins)))]
    market = collect_patterns(build_pattern_table(days, bins, keys=()), keys=())
    fit = _apply_per_series(
        lambda tables: starmap(describe, tables), bins, _MATRIX_TYPE, "n_directions > 1"
    )
    return market.select(F.explode(fit).alias("fit")).selectExpr(
        "int(fit[0]) AS direction",
        "bigint(element_at(fit, -2)) AS n_rows",
        *[f"fit[{index}] AS {name}" for index, name in enumerate(weights, start=1)],
        "element_at(fit, -1) AS log_loss",
    )


def training_set(
    patterns: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The patterns that have training days, and their counts, in a fixed order so that fits are repeatable."""
    order = np.lexsort(patterns.T)
    order = order[counts[order].any(axis=1)]
    return patterns[order], counts[order]


def _solvers(models: Models) -> list[tuple[str, Solver]]:
    return [
        (name, model)
        for name, model in models.items()
        if not isinstance(model, GaussianNB)
    ]


def _bayes_models(models: Models) -> list[tuple[str, GaussianNB]]:
    return [
        (name, model) for name, model in models.items() if isinstance(model, GaussianNB)
    ]


def _collect_model_inputs(
    patterns: DataFrame, bins: Sequence[str], keys: Sequence[str], models: Models
) -> DataFrame:
    """One row per series, with its patterns and, under the model's name, the parameters of naive Bayes."""
    bayes = _bayes_models(models)
    series = collect_patterns(
        patterns, keys, [model.moments(bins).alias(name) for name, model in bayes]
    )
    return series.withColumns(
        {name: model.parameters(F.col(name)) for name, model in bayes}
    )


def _explode_positions(
    series: DataFrame, bins: Sequence[str], models: Models
) -> DataFrame:
    patterns = explode_patterns(series, [f"pos_{name}" for name, _ in _solvers(models)])
    for name, model in _bayes_models(models):
        patterns = model.predict(patterns, bins, name, f"pos_{name}")
    return patterns.drop(*models)


def _fit_per_series(
    solver: Solver,
    bins: Sequence[str],
    use: Callable[..., np.ndarray],
    kind: pa.DataType,
) -> Column:
    """Fit ``solver`` to each gathered series, and return what ``use`` makes of the parameters and all its patterns."""

    def fit(tables: PatternTables) -> Iterator[np.ndarray]:
        while some := list(islice(tables, SERIES_PER_BATCH)):
            training = list(starmap(training_set, some))
            fits = (
                solver.fit_many(training)
                if hasattr(solver, "fit_many")
                else starmap(solver.fit, training)
            )
            yield from (
                use(parameters, patterns)
                for parameters, (patterns, _) in zip(fits, some)
            )

    return _apply_per_series(fit, bins, kind)


def _apply_per_series(
    compute: Callable[[PatternTables], Iterator[np.ndarray]],
    bins: Sequence[str],
    kind: pa.DataType,
    condition: str = IS_FITTED,
) -> Column:
    """What ``compute`` yields for the table of each gathered series that meets ``condition``; null for the others."""

    @F.arrow_udf(from_arrow_type(kind))
    def fit_series(usable: pa.Array, *lists: pa.Array) -> pa.Array:
        wanted = usable.to_pylist()
        results = compute(
            np.hsplit(table, [len(bins)])
            for table in compress(lists_to_matrices(lists), wanted)
        )
        return to_list_array(
            (next(results) if is_wanted else None for is_wanted in wanted), kind
        )

    return fit_series(
        F.expr(condition), *[f"patterns.{name}" for name in [*bins, *COUNT_COLUMNS]]
    )


def _predict(solver: Solver, bins: Sequence[str], parameters: str) -> Column:
    @F.arrow_udf(from_arrow_type(_POSITIONS_TYPE))
    def predict_series(stored: pa.Array, *lists: pa.Array) -> pa.Array:
        series = zip(nested_to_matrices(stored), lists_to_matrices(lists))
        return to_list_array(
            (
                None if fit is None else solver.predict(fit, rows)
                for fit, rows in series
            ),
            _POSITIONS_TYPE,
        )

    return predict_series(parameters, *[f"patterns.{name}" for name in bins])
